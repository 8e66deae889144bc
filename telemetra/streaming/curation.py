"""Raw topic messages to one clean readings table that holds each reading once.

Each micro-batch is checked, cleaned and written in one go to a folder of its own,
``<base>/batch=<id>``, which it replaces when it is run again after a failure:
so no reading is lost or repeated. Below it, rows lie by ``table`` and by day (``dt``):

``readings``    clean readings, by their own UTC date
``copies``      readings that repeat an earlier one, by their own date
``quarantine``  rejected messages with raw value and reason, by arrival date

What was delivered before is looked up in these folders, not in a state of its
own. A message's offset and a reading's day narrow each look-up to the files
that can hold them, and days older than the retention are not read at all, so
the memory of deliveries expires by event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemetra.functions.readings import ts_in_range
from telemetra.operators.dedupe import first_arrival
from telemetra.operators.parsing import OK, classify_messages

ROWS = ("arrival_seq bigint, topic string, kafka_partition int, msg_offset bigint, id string, ts bigint, "
        "temperature double, value string, reason string, table string, dt string")
_COLUMNS = [column.split()[0] for column in ROWS.split(", ")]
MESSAGE = ["topic", "kafka_partition", "msg_offset"]
READING = ["id", "ts", "temperature"]


def checked_readings(messages: DataFrame) -> DataFrame:
    """Messages as readings with a ``reason``: ``ok`` or the first check that fails.

    After the parser's checks: ``empty_id``, ``nan_temperature`` and
    ``ts_out_of_range``. A time near the arrival only when read as
    milliseconds is turned into seconds. ``dt`` is the reading's UTC date, or the
    arrival's for a rejected message, whose raw ``value`` is kept.
    """
    parsed = classify_messages(messages)
    ts, thousandth = F.col("ts"), F.expr("ts div 1000")
    near = F.when(ts_in_range(ts, F.col("arrived_at")), ts).when(
        ts_in_range(thousandth, F.col("arrived_at")), thousandth)
    reason = (F.when(F.col("outcome") != OK, F.col("outcome")).when(F.col("id") == "", "empty_id")
              .when(F.isnan("temperature"), "nan_temperature").when(F.col("_near").isNull(), "ts_out_of_range")
              .otherwise(OK))
    clean = F.col("reason") == OK
    day = F.date_format(F.when(clean, F.timestamp_seconds("ts")).otherwise(F.col("arrived_at")), "yyyy-MM-dd")
    return (parsed.withColumn("_near", near).withColumn("reason", reason)
            .withColumn("ts", F.when(clean, F.col("_near")))
            .withColumn("value", F.when(~clean, F.col("value"))).withColumn("dt", day)
            .select("arrival_seq", *MESSAGE, *READING, "value", "reason", "dt"))


def curated_batch(checked: DataFrame, before: DataFrame, retention_days: int) -> DataFrame:
    """Rows of all tables for a batch of checked messages, given the rows ``before`` it."""
    clean = F.col("reason") == OK
    bounds = checked.agg(
        F.min("msg_offset").alias("low"), F.max("msg_offset").alias("high"),
        F.date_sub(F.min(F.to_date("dt")), retention_days).cast("string").alias("oldest"),
        F.min(F.when(clean, F.col("dt"))).alias("first"), F.max(F.when(clean, F.col("dt"))).alias("last")).first()
    delivered = before.filter((F.col("dt") >= F.lit(bounds.oldest))
                              & F.col("msg_offset").between(F.lit(bounds.low), F.lit(bounds.high)))
    fresh = checked.join(delivered.select(MESSAGE), MESSAGE, "left_anti")
    known = before.filter((F.col("table") == "readings") & F.col("dt").between(F.lit(bounds.first), F.lit(bounds.last)))
    kept = (first_arrival(fresh.filter(clean).select("arrival_seq", *READING), READING, "arrival_seq")
            .join(known.select(READING), READING, "left_anti")
            .select("arrival_seq", F.lit("readings").alias("_kept")))
    table = F.coalesce("_kept", F.when(clean, F.lit("copies")).otherwise(F.lit("quarantine")))
    return fresh.join(kept, "arrival_seq", "left").withColumn("table", table).select(_COLUMNS)


def nothing_before(spark: SparkSession) -> DataFrame:
    """What comes before the first batch.

    The limit tells the optimizer that there are no rows. It then leaves out all
    look-ups, for which it would otherwise shuffle the batch.
    """
    return spark.createDataFrame([], ROWS).limit(0)


def curate_readings(messages: DataFrame, base: str, checkpoint: str, retention_days: int = 7,
                    available_now: bool = False, trigger_seconds: int | None = None) -> StreamingQuery:
    """Keep clean readings of a message stream under ``base``, a folder that all workers share.

    ``messages`` has ``arrival_seq, topic, kafka_partition, msg_offset, value,
    arrived_at``; batches must bring them in arrival order. Of a message's
    deliveries, and of equal readings, the first one counts. Repeats are
    recognised for ``retention_days`` of event time at least.
    """
    columns = ["arrival_seq", *MESSAGE, "value", "arrived_at"]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _written(spark, base).filter(F.col("batch") < batch_id) if batch_id else nothing_before(spark)
        checked = checked_readings(first_arrival(batch.select(columns), MESSAGE, "arrival_seq")).persist()
        try:
            (curated_batch(checked, before, retention_days).hint("rebalance", "table", "dt")
             .write.mode("overwrite").partitionBy("table", "dt").parquet(f"{base}/batch={batch_id}"))
        finally:
            checked.unpersist()

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def _written(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(f"{ROWS}, batch bigint").parquet(base)


def curated_readings(spark: SparkSession, base: str) -> DataFrame:
    """The table of clean readings."""
    return _written(spark, base).filter("table = 'readings'").select("arrival_seq", *READING, "dt")


def rejected_messages(spark: SparkSession, base: str) -> DataFrame:
    """The quarantine: raw values and the reasons for which they were rejected."""
    return _written(spark, base).filter("table = 'quarantine'").select("arrival_seq", "value", "reason", "dt")
