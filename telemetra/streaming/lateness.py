"""Event-time windows with allowed lateness and a late output, on a stream.

Each micro-batch goes through the same operators as a whole table does in
:mod:`telemetra.operators.lateness`. What they need to know of earlier
batches, the largest event time and the windows still open, is read from what
the batch before wrote. So the results do not depend on how the readings are
cut into batches, as long as batches bring them in arrival order.

A batch writes everything to a folder of its own, ``<base>/batch=<id>``, and
replaces it when it is run again after a failure. One column, ``table``, tells
the kinds of rows apart:

``firing``      a window's result: once when its end has passed (``on_time``), and
                again with each late reading that it still accepts (``late``)
``closed``      the final result of a window past its allowed lateness
``open``        the results so far of windows that still accept readings
``late``        readings too late for their window, unchanged
``quarantine``  invalid readings, with the first failing check in ``kind``
``clock``       the largest event time so far
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemetra.functions.readings import rejection_reason
from telemetra.operators.carry import spread
from telemetra.operators.lateness import LATE_OK, ON_TIME, TOO_LATE, classify_lateness

#: Rows of all kinds. For windows, ``seq`` and ``ts`` are those of the last accepted reading,
#: ``temperature`` is the minimum and ``start`` the window's start in epoch seconds.
ROWS = ("id string, start bigint, seq bigint, ts bigint, temperature double, accepted bigint, "
        "fired boolean, kind string, table string")
_COLUMNS = [column.split()[0] for column in ROWS.split(", ")]
#: The kinds of rows, each in files of its own.
TABLES = ("firing", "closed", "open", "late", "quarantine", "clock")


def _aligned(rows: DataFrame, **columns: Column) -> DataFrame:
    """``rows`` with the columns of ``ROWS``, null where they have none."""
    rows = rows.withColumns(columns)
    return rows.select(*[F.col(c) if c in rows.columns else F.lit(None).alias(c) for c in _COLUMNS])


def advance_windows(classified: DataFrame, open_windows: DataFrame, watermark: int | None,
                    size_s: int, lateness_s: int) -> DataFrame:
    """Firings, closed windows, open windows and late readings after a batch of classified readings.

    ``open_windows`` are those before the batch, ``watermark`` is the one after
    it. A window's rows are its state before the batch, then its on-time, its
    accepted late and its too late readings, in this order of arrival. So one
    pass in that order gives every result: readings are dealt out by window,
    and sorted, once.
    """
    columns = ["id", "start", "seq", "ts", "temperature", "accepted", "class"]
    arrived = classified.withColumnRenamed("_start", "start").withColumn("accepted", F.lit(1).cast("bigint"))
    before = open_windows.withColumn("class", F.when(F.col("fired"), "fired").otherwise(ON_TIME))
    rows = spread(before.select(columns).union(arrived.select(columns)), "id", "start")

    in_order = Window.partitionBy("id", "start").orderBy("seq")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("*", F.lead("class", 1, TOO_LATE).over(in_order).alias("_next"),
                       F.min("temperature").over(so_far).alias("_min"), F.sum("accepted").over(so_far).alias("_accepted"))
    ended = F.lit(watermark) >= F.col("start") + size_s
    closed = F.lit(watermark) >= F.col("start") + size_s + lateness_s
    too_late = F.col("class") == TOO_LATE
    kind = (F.when((F.col("class") == ON_TIME) & (F.col("_next") != ON_TIME), "on_time")
            .when(F.col("class") == LATE_OK, "late"))
    tables = F.array_compact(F.array(
        F.when(too_late, "late"),
        F.when(kind.isNotNull() & ended, "firing"),
        F.when(~too_late & (F.col("_next") == TOO_LATE), F.when(closed, "closed").otherwise("open"))))
    return _aligned(rows.select(
        "id", F.when(~too_late, F.col("start")).alias("start"), "seq", "ts",
        F.when(too_late, F.col("temperature")).otherwise(F.col("_min")).alias("temperature"),
        F.when(~too_late, F.col("_accepted")).alias("accepted"), F.when(~too_late, ended).alias("fired"),
        kind.alias("kind"), F.explode(tables).alias("table")))


def windows_with_lateness(readings: DataFrame, base: str, checkpoint: str, size_s: int = 15,
                          delay_s: int = 3, lateness_s: int = 60, available_now: bool = False,
                          trigger_seconds: int | None = None) -> StreamingQuery:
    """Keep windows over a stream of readings in ``base``, a folder that all workers share.

    ``readings`` has ``seq, id, ts, temperature, arrived_at``. After a restart
    from ``checkpoint``, open windows and the watermark continue where they were.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession  # the stream's own, so the setting ends with it
        # A task writes its rows to one file of each kind as they come, instead of sorting them by kind first.
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", len(TABLES))
        before = (spark.read.schema(ROWS).parquet(f"{base}/batch={batch_id - 1}") if batch_id
                  else spark.createDataFrame([], ROWS))
        checked = batch.withColumn("kind", rejection_reason(*map(F.col, (
            "id", "ts", "temperature", "arrived_at")))).persist()
        try:
            valid = checked.filter("kind = 'ok'").select("seq", "id", "ts", "temperature")
            known = before.filter("table = 'clock'").agg(F.max("ts")).first()[0]
            latest = valid.agg(F.max("ts")).first()[0]
            reached = max((t for t in (known, latest) if t is not None), default=None)
            classified = classify_lateness(valid, size_s, delay_s, lateness_s, reached=known)
            windows = advance_windows(classified, before.filter("table = 'open'"),
                                      None if reached is None else reached - delay_s, size_s, lateness_s)
            rejected = _aligned(checked.filter("kind != 'ok'"), table=F.lit("quarantine"))
            clock = _aligned(spark.range(1).drop("id"), ts=F.lit(reached).cast("bigint"), table=F.lit("clock"))
            (windows.union(rejected).union(clock)
             .write.mode("overwrite").partitionBy("table").parquet(f"{base}/batch={batch_id}"))
        finally:
            checked.unpersist()

    writer = readings.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def _written(spark: SparkSession, base: str) -> tuple[DataFrame, Column]:
    """All rows under ``base``, and whether a row is a window still open after the last batch."""
    rows = spark.read.schema(f"{ROWS}, batch bigint").parquet(base)
    last = rows.filter("table = 'clock'").agg(F.max("batch")).first()[0]
    return rows, (F.col("table") == "open") & (F.col("batch") == last)


def window_firings(spark: SparkSession, base: str) -> DataFrame:
    """Every firing so far; windows whose end has not passed yet fire with what they hold."""
    rows, still_open = _written(spark, base)
    return rows.filter((F.col("table") == "firing") | (still_open & ~F.coalesce("fired", F.lit(False)))).select(
        "id", F.timestamp_seconds("start").alias("window_start"), F.col("seq").alias("through_seq"), "kind",
        F.col("temperature").alias("min_temperature"), F.col("ts").alias("last_ts"))


def window_results(spark: SparkSession, base: str, size_s: int = 15) -> DataFrame:
    """The latest result of every window, closed or still open."""
    rows, still_open = _written(spark, base)
    return rows.filter((F.col("table") == "closed") | still_open).select(
        "id", F.timestamp_seconds("start").alias("window_start"),
        F.timestamp_seconds(F.col("start") + size_s).alias("window_end"),
        F.col("temperature").alias("min_temperature"), F.col("ts").alias("last_ts"), "accepted")
