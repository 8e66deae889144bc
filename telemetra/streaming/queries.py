"""Streaming queries built from the batch operators.

Stateless transformations are shared as they are; stateful ones use
Spark's stateful aggregation, de-duplication within a watermark, or a
``transformWithStateInPandas`` processor that keeps per-key state in the
checkpointed state store. Every query takes a checkpoint folder, so a
restart resumes from committed offsets and state without losing or
repeating output.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemetra.functions.text import record_text
from telemetra.operators.parsing import relay_values
from telemetra.operators.wordcount import word_counts
from telemetra.sinks.rolling import RollingFiles


def _trigger(writer, available_now: bool, trigger_seconds: int | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if trigger_seconds:
        return writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer


#: The order stream as table rows, in SQL over a view of the stream.
ORDER_ROWS_SQL = """SELECT user_id, amount AS order_amount,
  DATE_FORMAT(ts, 'yyyy-MM-dd') AS dt, DATE_FORMAT(ts, 'HH') AS h, DATE_FORMAT(ts, 'mm') AS m
FROM {view}"""


def hour_bucket(clock: str = "arrived_at") -> F.Column:
    """``yyyy-MM-dd--HH`` of the arrival clock in UTC."""
    return F.date_format(F.col(clock), "yyyy-MM-dd--HH")


def rolling_files(stream: DataFrame, folder: str, checkpoint: str, available_now: bool = False,
                  trigger_seconds: int | None = 60, files: RollingFiles | None = None) -> StreamingQuery:
    """Append record-text lines to part files under one folder per arrival hour.

    The file sink's log in ``folder`` lists committed files, so a restart
    never duplicates a line and readers of ``folder`` see only committed ones.
    ``files`` gives them names of one's own; it then takes the place of ``folder``.
    A file is closed with its trigger, so ``trigger_seconds`` rolls files by time.
    """
    rows = stream.select(hour_bucket().alias("bucket"),
                         record_text(F.col("id"), F.col("ts"), F.col("temperature")).alias("value"))
    if files:
        named = rows.writeStream.foreachBatch(files.append).option("checkpointLocation", checkpoint)
        return _trigger(named, available_now, trigger_seconds).start()
    writer = (rows.writeStream.format("text").partitionBy("bucket")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, available_now, trigger_seconds).start(folder)


def relay(messages: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
          topic: str = "telemetry.raw", available_now: bool = False,
          trigger_seconds: int | None = None) -> StreamingQuery:
    """Relay a topic's messages as tuple text to ``sink(batch, batch_id)``.

    Messages need ``arrival_seq`` (or Kafka's ``offset``) and ``value``.
    """
    seq = "arrival_seq" if "arrival_seq" in messages.columns else "offset"
    rows = relay_values(messages.filter(F.col("topic") == topic), seq=seq)
    writer = rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, trigger_seconds).start()


def kafka_sink(brokers: str, topic: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink publishing ``value`` to a topic (needs the Kafka connector)."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.select(F.col("value").cast("string")).write.format("kafka")
         .option("kafka.bootstrap.servers", brokers).option("topic", topic).save())
    return publish


def word_count_updates(lines: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                       available_now: bool = False, trigger_seconds: int | None = None) -> StreamingQuery:
    """Updated counts of non-blank words, emitted per trigger (update mode)."""
    counts = word_counts(lines, drop_blank=True)
    writer = counts.writeStream.outputMode("update").foreachBatch(sink) \
        .option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, trigger_seconds).start()


def dedupe_within(stream: DataFrame, identity: list[str], event_time: str,
                  retention: str = "1 day") -> DataFrame:
    """Drop copies of a message seen within ``retention`` of event time.

    State for an identity expires once the watermark passes it, so the
    state store stays bounded on an unbounded stream.
    """
    return stream.withWatermark(event_time, retention).dropDuplicatesWithinWatermark(identity)


def drain(query: StreamingQuery, input_rows: int, extra_batches: int = 2, timeout_s: float = 120.0) -> None:
    """Run a bounded replay to its end, then stop the query.

    Waits until ``input_rows`` rows have been consumed and ``extra_batches``
    further batches have run (so the last watermark and timeouts take
    effect). Raises if no batch ends for ``timeout_s``. For queries that keep
    scheduling batches, such as those serving processing-time timeouts, where
    ``processAllAvailable`` would not return.
    """
    import time

    consumed, seen, done_at = 0, -1, None
    deadline = time.monotonic() + timeout_s
    try:
        while time.monotonic() < deadline:
            if query.exception() is not None:
                raise query.exception()
            # Only recent batches are listed, so each is counted once, when it appears.
            for progress in query.recentProgress:
                if progress["batchId"] > seen:
                    seen = progress["batchId"]
                    consumed += progress["numInputRows"]
                    deadline = time.monotonic() + timeout_s
            if seen >= 0 and consumed >= input_rows:
                done_at = seen if done_at is None else done_at
                if seen >= done_at + extra_batches:
                    return
            time.sleep(0.2)
        raise TimeoutError(f"no batch ended for {timeout_s} s; {consumed} of {input_rows} rows were read")
    finally:
        query.stop()


def parse_messages(messages: DataFrame, base: str, checkpoint: str, seq: str = "arrival_seq",
                   available_now: bool = False, trigger_seconds: int | None = None) -> StreamingQuery:
    """Parse a message stream into ``<base>/batch=<id>/table=readings`` and ``table=quarantine``.

    Each micro-batch is classified once and written in one partitioned write
    to its own batch folder, replacing it; a batch replayed after a restart
    therefore rewrites the same folder and no message is lost or repeated.
    """
    from telemetra.operators.parsing import OK, classify_messages

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_messages(batch)
        out = classified.select(
            seq, "id", "ts", "temperature",
            F.when(F.col("outcome") != OK, F.col("value")).alias("value"),
            F.when(F.col("outcome") != OK, F.col("outcome")).alias("reason"),
            F.when(F.col("outcome") == OK, F.lit("readings")).otherwise(F.lit("quarantine")).alias("table"))
        out.write.mode("overwrite").partitionBy("table").parquet(f"{base}/batch={batch_id}")

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, trigger_seconds).start()
