"""Inputs shared by the jobs, and SQL fragments for their reference queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.readings import is_valid_reading
from telemetra.sources.tables import read_table


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with id, ts and a number temperature, ts near its arrival."""
    df = readings(spark, data_dir)
    return df.filter(is_valid_reading(F.col("id"), F.col("ts"), F.col("temperature"),
                                      F.col("arrived_at")))


def keyed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with an id and a number temperature (ts may be null)."""
    df = readings(spark, data_dir)
    return df.filter(F.col("id").isNotNull() & F.col("temperature").isNotNull()
                     & ~F.isnan("temperature"))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_lines")


#: Valid readings, as a DuckDB common table expression.
VALID_READINGS_CTE = """valid AS (
  SELECT * FROM sensor_readings
  WHERE id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
    AND ts::HUGEINT * 1000000 BETWEEN epoch_us(arrived_at)::HUGEINT - 86400000000
                                  AND epoch_us(arrived_at)::HUGEINT + 3600000000)"""


def java_text_sql(x: str) -> str:
    """DuckDB text of a double in Java's layout (NaN detected from its text)."""
    return (f"(CASE WHEN lower(CAST({x} AS VARCHAR)) IN ('nan', '-nan') THEN 'NaN'::VARCHAR "
            f"WHEN {x} <> 0 AND (abs({x}) >= 1e7 OR abs({x}) < 1e-3) THEN "
            f"regexp_replace(printf('%.15e', {x}), '\\.?0*e\\+?(-?)0*([0-9])', '.0E\\1\\2') "
            f"ELSE CAST({x} AS VARCHAR) END)")


def seconds_ts_sql(x: str) -> str:
    """DuckDB UTC timestamp of epoch seconds."""
    return f"make_timestamp(({x})::BIGINT * 1000000)"
