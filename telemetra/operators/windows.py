"""Time windows over readings: tumbling, offset, sliding, session and hourly.

Event time is epoch seconds (``ts``); windows are ``[start, end)`` aligned
to the epoch plus an optional offset. Where a sensor has few readings in a
window or second, they are dealt out by it before they are combined, so a hot
sensor is spread over many tasks. Other aggregations combine before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.operators.carry import spread


def seconds_window(ts: Column, size_s: int, slide_s: int | None = None,
                   offset_s: int = 0) -> Column:
    """Spark's time window over an epoch-seconds column (a struct of start, end)."""
    slide = f"{slide_s or size_s} seconds"
    return F.window(F.timestamp_seconds(ts), f"{size_s} seconds", slide, f"{offset_s} seconds")


def tumbling_start(ts: Column, size_s: int, offset_s: int = 0) -> Column:
    """Start (epoch seconds) of the tumbling window holding ``ts``."""
    return ts - F.pmod(ts - F.lit(offset_s), F.lit(size_s))


def tumbling_min_last(df: DataFrame, size_s: int = 15, key: str = "id") -> DataFrame:
    """Minimum temperature and the ts of the last reading to arrive, per key and window."""
    start = tumbling_start(F.col("ts"), size_s)
    out = (df.withColumn("_start", start).groupBy(key, "_start")
           .agg(F.min("temperature").alias("min_temperature"),
                F.max_by("ts", "seq").alias("last_ts")))
    return out.select(key, F.timestamp_seconds("_start").alias("window_start"),
                      F.timestamp_seconds(F.col("_start") + size_s).alias("window_end"),
                      "min_temperature", "last_ts")


def tumbling_min_max_ts(df: DataFrame, size_s: int = 15, key: str = "id") -> DataFrame:
    """Minimum temperature and the largest ts, per key and window."""
    start = tumbling_start(F.col("ts"), size_s)
    out = (df.withColumn("_start", start).groupBy(key, "_start")
           .agg(F.min("temperature").alias("min_temperature"), F.max("ts").alias("max_ts")))
    return out.select(key, F.timestamp_seconds("_start").alias("window_start"),
                      F.timestamp_seconds(F.col("_start") + size_s).alias("window_end"),
                      "min_temperature", "max_ts")


def window_min_count(df: DataFrame, size_s: int, slide_s: int | None = None,
                     offset_s: int = 0, key: str = "id", with_count: bool = True) -> DataFrame:
    """Minimum temperature (and reading count) per key and event-time window.

    Covers tumbling (``slide = size``), offset and sliding windows; a reading
    falls in every window that contains its ts. Readings are dealt out by window
    first, so no task holds the windows of a whole input file.
    """
    aggs = [F.min("temperature").alias("min_temperature")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("readings"))
    rows = df.select(key, seconds_window(F.col("ts"), size_s, slide_s, offset_s).alias("_w"), "temperature")
    out = spread(rows, key, "_w").groupBy(key, "_w").agg(*aggs)
    return out.select(key, F.col("_w.start").alias("window_start"), *[a for a in
                      (["min_temperature", "readings"] if with_count else ["min_temperature"])])


def processing_time_windows(df: DataFrame, size_s: int = 10, key: str = "id",
                            clock: str = "arrived_at") -> DataFrame:
    """Minimum temperature and row count per key and window of the arrival clock."""
    out = (df.groupBy(key, F.window(F.col(clock), f"{size_s} seconds").alias("_w"))
           .agg(F.min("temperature").alias("min_temperature"),
                F.count(F.lit(1)).alias("readings")))
    return out.select(key, F.col("_w.start").alias("window_start"), "min_temperature", "readings")


def sessions(df: DataFrame, gap_s: int = 10, key: str = "id") -> DataFrame:
    """Sessions per key closed by a gap of more than ``gap_s`` seconds.

    Readings are first combined per (key, second), so a hot sensor reaches
    the session merge as at most one row per second of event time rather
    than one row per reading. Readings exactly ``gap_s`` apart share a session.
    """
    per_second = (spread(df.select(key, "ts", "temperature"), key, "ts").groupBy(key, "ts")
                  .agg(F.count(F.lit(1)).alias("_n"), F.min("temperature").alias("_min")))
    out = (spread(per_second, key)
           .groupBy(key, F.session_window(F.timestamp_seconds("ts"), f"{gap_s} seconds").alias("_s"))
           .agg(F.sum("_n").alias("readings"), F.min("_min").alias("min_temperature")))
    return out.select(key, F.col("_s.start").alias("session_start"),
                      F.col("_s.end").alias("session_end"), "readings", "min_temperature")


def hourly_extremes(df: DataFrame, key: str = "id") -> DataFrame:
    """Per key and UTC hour of event time: count, min, max and last-arrived temperature."""
    start = tumbling_start(F.col("ts"), 3600)
    out = (df.withColumn("_start", start).groupBy(key, "_start")
           .agg(F.count(F.lit(1)).alias("readings"),
                F.min("temperature").alias("min_temperature"),
                F.max("temperature").alias("max_temperature"),
                F.max_by("temperature", "seq").alias("last_temperature")))
    return out.select(key, F.timestamp_seconds("_start").alias("hour_start"), "readings",
                      "min_temperature", "max_temperature", "last_temperature")


def restated_windows(df: DataFrame, size_s: int = 3600, publish_after_s: int = 60, key: str = "id") -> DataFrame:
    """Windows whose figures changed after they were published, as published and as now known.

    A window is published ``publish_after_s`` after its end by the arrival
    clock, from what has arrived before. Both versions come from one
    aggregation. Output: ``key, window_start, published_readings,
    published_min, published_max, readings, min_temperature, max_temperature,
    restated_at``; windows with nothing late are left out.
    """
    start = tumbling_start(F.col("ts"), size_s)
    published_at = (start + F.lit(size_s + publish_after_s)) * 1_000_000
    in_time = F.unix_micros("arrived_at") < published_at
    rows = df.select(key, start.alias("_start"), "temperature", "arrived_at",
                     F.when(in_time, F.col("temperature")).alias("_published"))
    figures = rows.groupBy(key, "_start").agg(
        F.count("_published").alias("published_readings"), F.min("_published").alias("published_min"),
        F.max("_published").alias("published_max"), F.count("temperature").alias("readings"),
        F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"),
        F.max("arrived_at").alias("restated_at"))
    return figures.filter(F.col("readings") > F.col("published_readings")).withColumn(
        "window_start", F.timestamp_seconds("_start")).select(
            key, "window_start", "published_readings", "published_min", "published_max", "readings",
            "min_temperature", "max_temperature", "restated_at")
