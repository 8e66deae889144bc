"""Text files as one row per line, in batch or as a watched folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line: ``file_name``, ``value`` (the line without its break)."""
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"), "value")


def read_text_stream(spark: SparkSession, folder: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of files appearing in ``folder``, as an unbounded stream of ``value``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)
