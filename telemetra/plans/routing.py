"""Jobs that tag, split and merge reading streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators import routing
from telemetra.plans.common import java_text_sql, readings

#: The sensor and exact temperature kept by the union filter job.
UNION_FILTER_SENSOR = "sensor_000_00001"
UNION_FILTER_TEMPERATURE = 20.0
#: Tagging parameters: threshold and the sensor that also gets ``first``.
TAG_THRESHOLD = 30.0
NAMED_SENSOR = "sensor_000_00001"
REQUESTED_TAGS = ("high", "first")


def union_filter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Even and odd arrivals as two streams, united, then one sensor at one temperature."""
    df = readings(spark, data_dir).select("seq", "id", "ts", "temperature")
    even = df.filter(F.pmod(F.col("seq"), F.lit(2)) == 0)
    odd = df.filter(F.pmod(F.col("seq"), F.lit(2)) == 1)
    united = routing.union_streams(even, odd)
    return united.filter((F.col("id") == UNION_FILTER_SENSOR)
                         & (F.col("temperature") == F.lit(UNION_FILTER_TEMPERATURE))
                         & ~F.isnan("temperature"))


def split_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings tagged ``high`` above 100, ``low`` otherwise."""
    df = readings(spark, data_dir).select("seq", "id", "ts", "temperature")
    return routing.split_by_threshold(df, 100.0)


def _tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    df = readings(spark, data_dir).select("seq", "id", "ts", "temperature")
    return routing.tag_readings(df, TAG_THRESHOLD, NAMED_SENSOR)


def tag_multi_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's tag set: high or low at 30, plus first for the named sensor."""
    return _tagged(spark, data_dir).select("seq", "id", "temperature", "tags")


def select_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings tagged high or first, each once."""
    return routing.select_tags(_tagged(spark, data_dir), REQUESTED_TAGS).select("seq", "id", "temperature")


def side_output_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings routed to ``main`` above 30 and to the ``low`` side output otherwise."""
    df = readings(spark, data_dir).select("seq", "id", "ts", "temperature")
    routed = routing.route_side_output(df, TAG_THRESHOLD)
    return routed.select("seq", "output", "id", "ts", "temperature")


def connect_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warnings for high readings and health lines for low ones, in one stream."""
    return routing.status_lines(readings(spark, data_dir), TAG_THRESHOLD)


def labelled_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged readings as labelled record lines, one per branch they belong to."""
    return routing.labelled_lines(_tagged(spark, data_dir))


_T = java_text_sql("temperature")

UNION_FILTER_READINGS_SQL = """SELECT seq, id, ts, temperature FROM sensor_readings
WHERE id = 'sensor_000_00001' AND temperature = 20.0 AND NOT isnan(temperature)"""

SPLIT_BY_THRESHOLD_SQL = """SELECT seq, id, ts, temperature,
  CASE WHEN temperature > 100 THEN 'high' ELSE 'low' END AS tag
FROM sensor_readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)"""

_TAGS_SQL = """tagged AS (
  SELECT seq, id, ts, temperature,
    list_sort(list_distinct(list_filter(
      [CASE WHEN temperature > 30 THEN 'high' ELSE 'low' END,
       CASE WHEN id = 'sensor_000_00001' THEN 'first' END], lambda x: x IS NOT NULL))) AS tags
  FROM sensor_readings
  WHERE id IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature))"""

TAG_MULTI_LABEL_SQL = f"WITH {_TAGS_SQL} SELECT seq, id, temperature, tags FROM tagged"

SELECT_TAGS_SQL = f"""WITH {_TAGS_SQL} SELECT seq, id, temperature FROM tagged
WHERE list_contains(tags, 'high') OR list_contains(tags, 'first')"""

SIDE_OUTPUT_LOW_SQL = """SELECT seq, CASE WHEN temperature > 30 THEN 'main' ELSE 'low' END AS output,
  id, ts, temperature
FROM sensor_readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)"""

CONNECT_STATUS_SQL = f"""SELECT seq, id || ' ' || {_T} || CASE WHEN temperature > 30 THEN ' warning' ELSE ' health' END AS line
FROM sensor_readings WHERE id IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)"""

LABELLED_OUTPUT_SQL = f"""WITH {_TAGS_SQL},
labels AS (
  SELECT *, unnest(list_filter(['high', 'low', 'all', 'first'],
      lambda b: list_contains(tags, b) OR (b = 'all' AND (list_contains(tags, 'high') OR list_contains(tags, 'low')))))
    AS label FROM tagged)
SELECT seq, label, label || '> Sensor(id=' || id || ', timestamp=' || coalesce(CAST(ts AS VARCHAR), 'null')
  || ', temperature=' || {_T} || ')' AS line
FROM labels"""
