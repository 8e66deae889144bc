"""Web archives (WARC) compressed with Zstandard: one frame per record.

An archive file starts with a skippable frame that holds the dictionary of its
records, followed by a frame for each record, so any record can be decoded on
its own. Files are written by Spark's text writer, which puts a separator
after every row: an empty skippable frame, so the file stays a valid archive,
and any file system that Spark writes to can hold it.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Magic number of the leading frame with the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: An empty skippable frame: all its bytes are ASCII characters.
SEPARATOR = "P*M\x18\0\0\0\0"
DICTIONARY_BYTES = 32_768
#: Record bytes that a file's dictionary is trained on, about.
SAMPLE_BYTES = 1_000_000
#: Compressed bytes read at a time.
READ_BYTES = 16_384
#: Payloads from this size on are stored once; shorter ones aren't worth a reference.
MIN_SHARED_BYTES = 1000

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, "
           "record_type string, refers_to bigint, payload binary, problem string")


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def encode_record(page_id: int | None, url: str | None, payload: bytes, digest: str,
                  refers_to: int | None) -> bytes:
    """One WARC record. A revisit keeps the response's headers, not its payload; a page may lack an id."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    # Header lines end at line breaks, so a URL can't hold any.
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or _record_id(page_id)[1:-1])
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {_record_id(page_id)}", f"WARC-Target-URI: {target}",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {_record_id(refers_to)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(raw: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = raw.decode("utf-8", "replace").split("\r\n")
    return first, {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def _page(record_id: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(found[1]) if found else None


def decode_record(raw: bytes) -> dict:
    """A record's fields, with the first ``problem`` found in its headers, lengths or digest."""
    head, gap, rest = raw.partition(b"\r\n\r\n")
    version, fields = _headers(head)
    out = {"page_id": _page(fields.get("warc-record-id")), "url": fields.get("warc-target-uri"),
           "record_type": fields.get("warc-type"), "refers_to": _page(fields.get("warc-refers-to")),
           "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"),
           "payload_bytes": None, "payload": None, "problem": None}
    length = fields.get("content-length", "")
    if not gap or not re.fullmatch(r"WARC/1\.[01]", version):
        return out | {"problem": "no WARC header"}
    named = out["page_id"] is not None or fields.get("warc-record-id") == _record_id(None)
    if not named or out["record_type"] not in ("response", "revisit"):
        return out | {"problem": "unknown record id or type"}
    if not length.isdecimal() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        return out | {"problem": "length differs from Content-Length"}
    http, gap, payload = rest[:-4].partition(b"\r\n\r\n")
    stated = _headers(http)[1].get("content-length", "")
    if not gap or not stated.isdecimal():
        return out | {"problem": "no HTTP header"}
    out["payload_bytes"] = int(stated)
    if out["record_type"] == "revisit":
        return out | {"problem": None if out["refers_to"] is not None else "revisit without reference"}
    if len(payload) != int(stated) or hashlib.sha1(payload).hexdigest() != out["payload_digest"]:
        return out | {"problem": "payload differs from its length or digest"}
    return out | {"payload": payload}


def _trained(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:  # too few or too uniform samples for a dictionary
        return None


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Frames of one file: the dictionary's, then one for each record."""
    waiting: list[bytes] = []
    size, compressor = 0, None

    def begin() -> list[bytes]:
        nonlocal compressor
        trained = _trained(waiting)
        # The frame header states the record's length, which the reader checks.
        compressor = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True)
        raw = trained.as_bytes() if trained else b""
        lead = [struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw] if trained else []
        return lead + [compressor.compress(r) for r in waiting]

    for batch in batches:
        frames: list[bytes] = []
        for row in batch.to_pylist():
            record = encode_record(row["page_id"], row["url"], row["payload"], row["digest"],
                                   row["refers_to"])
            if compressor:
                frames.append(compressor.compress(record))
                continue
            waiting.append(record)
            size += len(record)
            if size >= SAMPLE_BYTES:
                frames += begin()
                waiting = []
        yield pa.RecordBatch.from_pydict({"frame": pa.array(frames, pa.binary())})
    if waiting:
        yield pa.RecordBatch.from_pydict({"frame": pa.array(begin(), pa.binary())})


def frames(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, each decoded from its own frame.

    Raises ``zstandard.ZstdError`` or ``struct.error`` where the file is damaged.
    """
    at, decompressor = 0, zstandard.ZstdDecompressor()
    while at < len(archive):
        magic, length = struct.unpack_from("<II", archive, at)
        if magic >> 4 == 0x184D2A5:
            if magic == DICTIONARY_FRAME and at == 0:
                trained = zstandard.ZstdCompressionDict(archive[8:8 + length])
                decompressor = zstandard.ZstdDecompressor(dict_data=trained)
            at += 8 + length
            continue
        reader, parts = decompressor.decompressobj(), []
        # Small steps, since what follows a frame is copied when it ends.
        while not reader.eof:
            if at >= len(archive):
                raise zstandard.ZstdError("a record's frame is cut short")
            step = archive[at:at + READ_BYTES]
            parts.append(reader.decompress(step))
            at += len(step)
        at -= len(reader.unused_data)
        yield b"".join(parts)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload", pa.binary()), ("problem", pa.string())])
    for batch in batches:
        for archive in batch.column("content"):
            rows: list[dict] = []
            for record in frames(archive.as_py()):
                rows.append(decode_record(record))
                if len(rows) == 1000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)


def write_archives(pages: DataFrame, path: str, min_shared_bytes: int = MIN_SHARED_BYTES) -> None:
    """Write a record per page to Zstandard WARC files in the new folder ``path``.

    ``pages`` has ``page_id`` (unique), ``url`` and ``html``; null html is an
    empty payload, and a null url is written as the page's own name. Of equal
    payloads of at least ``min_shared_bytes``, that with the largest page id is
    stored and the others refer to it.
    """
    payload = F.coalesce(F.encode("html", "utf-8"), F.lit(b""))
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "digest", F.sha1("payload"))
    # Only digests are grouped; short payloads need no partner and no shuffle of their own.
    large = F.octet_length("payload") >= min_shared_bytes
    stored = (hashed.filter(large).groupBy("digest").agg(F.max("page_id").alias("stored"),
                                                         F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") > 1).select(F.col("digest").alias("_digest"), "stored"))
    rows = hashed.join(stored, large & (F.col("digest") == F.col("_digest")), "left").select(
        "page_id", "url", "payload", "digest",
        F.when(F.col("stored") != F.col("page_id"), F.col("stored")).alias("refers_to"))
    (rows.mapInArrow(_compressed, "frame binary").select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", SEPARATOR).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``, checked.

    Columns: ``page_id, url, payload_bytes, payload_digest, record_type,
    refers_to, payload, problem``. ``problem`` says what is wrong with a
    record's headers, lengths or digest and is null for a sound one. A damaged
    file, whose later records can't be found, is an error.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_read, RECORDS)


def sound(records: DataFrame) -> DataFrame:
    """The records, raising an error at the first one with a problem."""
    failed: Column = F.raise_error(F.concat(F.lit("damaged record: "), "problem"))
    return records.withColumn("record_type", F.when(F.col("problem").isNull(), F.col("record_type"))
                              .otherwise(failed))
