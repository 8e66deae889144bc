"""Streaming forms agree with batch and resume from their checkpoints."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from telemetra.operators import alerts, wordcount
from telemetra.sinks import files
from telemetra.sources.tables import SENSOR_READINGS
from telemetra.streaming import queries, stateful


def _landing(spark, rows, schema, parts):
    """Write rows into ``parts`` Parquet files in arrival order, oldest first."""
    folder = tempfile.mkdtemp(prefix="landing-")
    df = spark.createDataFrame(rows, schema)
    n = len(rows)
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        df.filter((F.col("seq") >= lo) & (F.col("seq") < hi)).coalesce(1) \
            .write.mode("overwrite").parquet(f"{folder}/tmp{i}")
        src = glob.glob(f"{folder}/tmp{i}/part-*.parquet")[0]
        dst = f"{folder}/batch-{i:03d}.parquet"
        os.link(src, dst)
        os.utime(dst, (1_000_000 + i, 1_000_000 + i))
    return folder


def _readings(n=120):
    rows = []
    for i in range(n):
        key = ["a", "b", "hot", "hot", "hot"][i % 5]
        temp = float((i * 7) % 31) if i % 11 else float("nan")
        rows.append((i, key, 1_772_409_600 + i, temp, None))
    return rows


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*.parquet")


def _collect_batches(folder):
    def sink(batch, batch_id):
        batch.write.mode("append").parquet(folder)
    return sink


def test_jump_alerts_stream_matches_batch_across_restart(spark):
    rows = _readings()
    schema = "seq bigint, id string, ts bigint, temperature double, arrived_at timestamp"
    landing = _landing(spark, rows, schema, 4)
    work = tempfile.mkdtemp(prefix="jump-")
    source = _stream(spark, landing, schema).filter(~F.isnan("temperature"))
    q = (stateful.jump_alert_stream(source, 10.0).writeStream
         .foreachBatch(_collect_batches(f"{work}/out"))
         .option("checkpointLocation", f"{work}/ckpt").trigger(availableNow=True).start())
    q.awaitTermination()
    # A restart over the same checkpoint reads nothing new and writes nothing again.
    q = (stateful.jump_alert_stream(_stream(spark, landing, schema).filter(~F.isnan("temperature")), 10.0)
         .writeStream.foreachBatch(_collect_batches(f"{work}/out"))
         .option("checkpointLocation", f"{work}/ckpt").trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted((r.seq, r.previous_temperature) for r in spark.read.parquet(f"{work}/out").collect())
    batch = alerts.jump_alerts(spark.createDataFrame(rows, schema).filter(~F.isnan("temperature")), 10.0)
    want = sorted((r.seq, r.previous_temperature) for r in batch.collect())
    assert got == want and len(want) > 5


def test_word_count_updates_match_batch(spark):
    lines = spark.createDataFrame([(i, f"w{i % 3} x  y\t{'' if i % 2 else 'z'}") for i in range(30)],
                                  "line_id bigint, value string")
    landing = tempfile.mkdtemp(prefix="text-")
    lines.select("value").coalesce(1).write.mode("overwrite").text(f"{landing}/in")
    work = tempfile.mkdtemp(prefix="wc-")
    stream = spark.readStream.text(f"{landing}/in")
    q = queries.word_count_updates(stream, _collect_batches(f"{work}/out"), f"{work}/ckpt", available_now=True)
    q.awaitTermination()
    got = {r.word: r["count"] for r in spark.read.parquet(f"{work}/out").collect()}
    want = {r.word: r["count"] for r in wordcount.word_counts(lines, drop_blank=True).collect()}
    assert got == want


def test_relay_and_rolling_files(spark):
    work = tempfile.mkdtemp(prefix="relay-")
    msgs = spark.createDataFrame(
        [(1, "telemetry.raw", "a,1,2.5"), (2, "telemetry.raw", "b,2"), (3, "telemetry.legacy", "c,3,4"),
         (4, "telemetry.raw", " d , 4 ,5,x")], "arrival_seq bigint, topic string, value string")
    msgs.write.parquet(f"{work}/in")
    stream = spark.readStream.schema("arrival_seq bigint, topic string, value string").parquet(f"{work}/in")
    q = queries.relay(stream, _collect_batches(f"{work}/out"), f"{work}/ckpt", available_now=True)
    q.awaitTermination()
    got = sorted((r.arrival_seq, r.value) for r in spark.read.parquet(f"{work}/out").collect())
    assert got == [(1, "(a,1,2.5)"), (4, "( d , 4 ,5)")]

    rows = _readings(20)
    landing = _landing(spark, rows, SENSOR_READINGS, 2)
    one = spark.readStream.schema(SENSOR_READINGS).parquet(f"{landing}/*.parquet")
    q = queries.rolling_files(one.withColumn("arrived_at", F.timestamp_seconds("ts")), f"{work}/files",
                              f"{work}/ckpt2", available_now=True)
    q.awaitTermination()
    back = files.read_lines(spark, f"{work}/files", None, ["bucket"])
    assert back.count() == 20 and {r.bucket for r in back.collect()} == {"2026-03-02--00"}


@pytest.mark.parametrize("retention", ["1 hour"])
def test_dedupe_within_watermark(spark, retention):
    work = tempfile.mkdtemp(prefix="dedupe-")
    msgs = spark.createDataFrame(
        [(1, "t", 0, 5, "v", "2026-03-02 00:00:01"), (2, "t", 0, 5, "v", "2026-03-02 00:00:02"),
         (3, "t", 0, 6, "w", "2026-03-02 00:00:03")],
        "arrival_seq bigint, topic string, kafka_partition int, msg_offset bigint, value string, ts string") \
        .withColumn("arrived_at", F.to_timestamp("ts")).drop("ts")
    msgs.write.parquet(f"{work}/in")
    stream = spark.readStream.schema(msgs.schema).parquet(f"{work}/in")
    kept = queries.dedupe_within(stream, ["topic", "kafka_partition", "msg_offset"], "arrived_at", retention)
    q = kept.writeStream.foreachBatch(_collect_batches(f"{work}/out")) \
        .option("checkpointLocation", f"{work}/ckpt").trigger(availableNow=True).start()
    q.awaitTermination()
    assert sorted(r.msg_offset for r in spark.read.parquet(f"{work}/out").collect()) == [5, 6]


def test_reading_state_stream_matches_batch_across_restart(spark):
    from telemetra.operators import rolling

    rows = _readings(90)
    rows = [(s, k, None if s % 17 == 0 else ts, None if s % 13 == 0 else t, a) for s, k, ts, t, a in rows]
    schema = "seq bigint, id string, ts bigint, temperature double, arrived_at timestamp"
    landing = _landing(spark, rows, schema, 3)
    work = tempfile.mkdtemp(prefix="state-")
    for _ in range(2):
        q = (stateful.reading_state_stream(_stream(spark, landing, schema)).writeStream
             .foreachBatch(_collect_batches(f"{work}/out"))
             .option("checkpointLocation", f"{work}/ckpt").trigger(availableNow=True).start())
        q.awaitTermination()
    got = sorted((r.seq, r.running_count, repr(r.first_temperature), r.ts)
                 for r in spark.read.parquet(f"{work}/out").collect())
    df = spark.createDataFrame(rows, schema)
    counted = rolling.running_count(df.select("seq", "id"))
    first = rolling.first_value_and_current(df.select("seq", "id", "ts", "temperature"))
    want = sorted((r.seq, r.running_count, repr(r.first_temperature), r.ts)
                  for r in counted.join(first, ["seq", "id"]).collect())
    assert got == want


def test_rising_alert_stream_matches_chains(spark):
    import datetime as dt

    from telemetra.operators import alerts as batch_alerts
    from telemetra.streaming.alerts import rising_alert_stream

    epoch = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    readings = [(0, "k", 1.0, 0), (1, "k", 2.0, 4), (2, "j", 5.0, 5), (3, "k", 2.0, 14), (4, "j", 4.0, 15),
                (5, "k", 3.0, 31), (6, "j", 6.0, 40), (7, "k", 1.0, 44), (8, "q", 0.0, 60)]
    rows = [(s, k, None, t, epoch + dt.timedelta(seconds=a)) for s, k, t, a in readings]
    schema = "seq bigint, id string, ts bigint, temperature double, arrived_at timestamp"
    landing = _landing(spark, rows, schema, 3)
    assert spark.read.parquet(f"{landing}/*.parquet").count() == len(rows)
    work = tempfile.mkdtemp(prefix="rising-")
    q = (rising_alert_stream(_stream(spark, landing, schema), 10).writeStream
         .foreachBatch(_collect_batches(f"{work}/out")).option("checkpointLocation", f"{work}/ckpt")
         .trigger(availableNow=True).start())
    q.awaitTermination(180)
    q.stop()
    got = {}
    for r in spark.read.parquet(f"{work}/out").collect():
        got.setdefault((r.id, r.armed_at), []).append(r.alert_at)
    chains = batch_alerts.rising_chains(spark.createDataFrame(rows, schema), 10, width=2).collect()
    want = {(r.id, int(r.armed_at.timestamp() * 1000)): (r.alert_count, int(r.first_alert.timestamp() * 1000),
                                                          int(r.last_alert.timestamp() * 1000)) for r in chains}
    assert {k: (len(v), min(v), max(v)) for k, v in got.items()} == want
    assert all(len(v) == len(set(v)) for v in got.values())


def test_first_arrival_stream_keeps_earliest_copy_across_batches_and_restart(spark):
    from telemetra.operators.dedupe import first_arrival
    from telemetra.streaming.stateful import first_arrival_stream

    schema = ("seq bigint, topic string, kafka_partition int, msg_offset bigint, msg_key string, "
              "value string, arrived_at timestamp")
    rows = []
    for i in range(40):
        offset = i % 13
        rows.append((i, "t", offset % 2, offset, None if offset == 3 else f"k{offset}", f"v{offset}", None))
    landing = _landing(spark, rows, schema, 4)
    work = tempfile.mkdtemp(prefix="first-")
    from telemetra.streaming.queries import drain

    for expected in (len(rows), 0):
        stream = _stream(spark, landing, schema)
        q = (first_arrival_stream(stream, ["topic", "kafka_partition", "msg_offset"], "seq").writeStream
             .foreachBatch(_collect_batches(f"{work}/out")).option("checkpointLocation", f"{work}/ckpt")
             .start())
        if expected:
            drain(q, expected, extra_batches=1, timeout_s=120)
        else:
            import time
            time.sleep(5)
            q.stop()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{work}/out").select("seq", "msg_offset", "msg_key").collect())
    batch = first_arrival(spark.createDataFrame(rows, schema), ["topic", "kafka_partition", "msg_offset"], "seq")
    want = sorted(tuple(r) for r in batch.select("seq", "msg_offset", "msg_key").collect())
    assert got == want and len(want) == 13


def test_parse_messages_stream_with_quarantine_and_restart(spark, data_root):
    from telemetra.plans.messages import parse_reading_lines, parse_reading_lines_quarantine
    from telemetra.sources.tables import READING_LINES, read_table
    from telemetra.streaming.queries import parse_messages

    lines = read_table(spark, f"{data_root}/sf0.001", "reading_lines")
    rows = [tuple(r) for r in lines.collect()]
    rows = [(i,) + r[1:] for i, r in enumerate(sorted(rows))]
    schema = READING_LINES.replace("arrival_seq", "seq")
    landing = _landing(spark, rows, schema, 3)
    work = tempfile.mkdtemp(prefix="parse-")
    for _ in range(2):
        stream = _stream(spark, landing, schema).withColumnRenamed("seq", "arrival_seq")
        q = parse_messages(stream, f"{work}/out", f"{work}/ckpt", available_now=True)
        assert q.awaitTermination(120)
    out = spark.read.parquet(f"{work}/out")
    got = sorted(repr(tuple(r)) for r in out.filter("table = 'readings'")
                 .select("arrival_seq", "id", "ts", "temperature").collect())
    renumbered = spark.createDataFrame(rows, schema).withColumnRenamed("seq", "arrival_seq")
    renumbered.write.parquet(f"{work}/src/reading_lines.parquet")
    want = sorted(repr(tuple(r)) for r in parse_reading_lines(spark, f"{work}/src").collect())
    assert got == want
    bad = sorted(tuple(r) for r in out.filter("table = 'quarantine'").select("arrival_seq", "value", "reason")
                 .collect())
    assert bad == sorted(tuple(r) for r in parse_reading_lines_quarantine(spark, f"{work}/src").collect())
