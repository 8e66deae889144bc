"""Fixed schemas of the input tables and their batch and stream readers.

Schemas are always given, never inferred, so a reader's columns do not
depend on the data it happens to see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: One reading per row, in arrival order (``seq``).
SENSOR_READINGS = ("seq bigint, id string, ts bigint, temperature double, "
                   "arrived_at timestamp")
#: Readings with the input partition that each arrived on.
PARTITION_READINGS = ("seq bigint, source_partition int, id string, ts bigint, temperature double, "
                      "arrived_at timestamp")
#: Raw topic messages with their topic, partition and offset.
READING_LINES = ("arrival_seq bigint, topic string, kafka_partition int, msg_offset bigint, "
                 "msg_key string, value string, arrived_at timestamp")
#: Lines of text files, one row per line.
TEXT_LINES = "line_id bigint, file_name string, line_no int, value string"
#: User orders as an order stream delivers them.
ORDER_EVENTS = "order_id bigint, user_id string, amount double, ts timestamp"
#: Per-tag report settings.
REPORT_RULES = "tag string, row_delimiter string, field_delimiter string"

SCHEMAS = {
    "sensor_readings": SENSOR_READINGS,
    "partition_readings": PARTITION_READINGS,
    "reading_lines": READING_LINES,
    "text_lines": TEXT_LINES,
    "order_events": ORDER_EVENTS,
    "report_rules": REPORT_RULES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream: every file under its path is new input once."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(watch_pattern(table_path(data_dir, name)))


def watch_pattern(path: str) -> str:
    """A path the streaming file source can watch.

    The source lists a folder or a glob; a table stored as a single file is
    turned into a glob that matches exactly that file.
    """
    if path.endswith(".parquet"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def literal_rows(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A typed table from literal rows, for small fixed inputs such as rule lists."""
    return spark.createDataFrame(rows, schema)
