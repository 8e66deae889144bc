"""Named jobs: each binds operators to the input tables of a data folder.

Every job is a function ``(spark, data_dir) -> DataFrame`` reading the
Parquet tables ``<data_dir>/<table>.parquet``. Jobs that write outputs put
them under a fresh folder of the session's checkpoint root and return what
they read back.
"""
