"""Writers: exact-byte text files, delimited partitioned tables, report files,
key-value hashes and SQL upserts, each with a read-back for checking."""
