"""Keyed state survives a restart: half of the input arrives while the query is down.

Readings are made up for the tests.
"""

import datetime as dt
import glob
import os
import random
import tempfile

from pyspark.sql import functions as F

from telemetra.operators import alerts, rolling
from telemetra.operators.dedupe import first_arrival
from telemetra.streaming import stateful
from telemetra.streaming.alerts import rising_alert_stream

SCHEMA = "seq bigint, id string, ts bigint, temperature double, arrived_at timestamp"
START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _readings(n=90):
    rng = random.Random(11)
    return [(i, rng.choice(["a", "hot", "hot"]), 1_772_409_600 + i // 2, float(rng.randrange(40)),
             START + dt.timedelta(seconds=3 * i)) for i in range(n)]


def _replayed(spark, rows, build, parts=4, mode="append"):
    """What the query writes when it is stopped after half of the files and started again for the rest."""
    landing, work = tempfile.mkdtemp(prefix="restart-in-"), tempfile.mkdtemp(prefix="restart-")
    cuts = [i * len(rows) // parts for i in range(parts + 1)]

    def write(batch, batch_id):
        batch.write.mode("overwrite").parquet(f"{work}/out/batch={batch_id}")

    written = []
    for half in (range(parts // 2), range(parts // 2, parts)):
        for i in half:
            made = tempfile.mkdtemp(prefix="made-")
            spark.createDataFrame(rows[cuts[i]:cuts[i + 1]], SCHEMA).coalesce(1).write.mode("overwrite").parquet(made)
            os.link(glob.glob(f"{made}/part-*.parquet")[0], f"{landing}/r{i}.parquet")
            os.utime(f"{landing}/r{i}.parquet", (1_000_000 + i, 1_000_000 + i))
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        query = (build(stream).writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", f"{work}/checkpoint")
                 .trigger(availableNow=True).start())
        assert query.awaitTermination(180)
        written.append(spark.read.parquet(f"{work}/out").drop("batch").count())
    assert 0 < written[0] < written[1]
    return spark.read.parquet(f"{work}/out").drop("batch")


def _same(got, want, *columns):
    return sorted(map(tuple, got.select(*columns).collect())) == sorted(map(tuple, want.select(*columns).collect()))


def test_jump_alerts(spark):
    rows = _readings()
    got = _replayed(spark, rows, stateful.jump_alert_stream)
    want = alerts.jump_alerts(spark.createDataFrame(rows, SCHEMA))
    assert _same(got, want, "seq", "id", "temperature", "previous_temperature")


def test_counts_lists_and_reduced_readings(spark):
    rows = _readings()
    got = _replayed(spark, rows, stateful.reading_state_stream)
    table = spark.createDataFrame(rows, SCHEMA)
    counted = rolling.running_count(table, name="running_count").select("seq", "running_count")
    want = rolling.first_value_and_current(table).join(counted, "seq")
    assert _same(got, want, "seq", "id", "running_count", "first_temperature", "ts")


def test_rising_alerts(spark):
    rows = _readings()
    got = _replayed(spark, rows, lambda stream: rising_alert_stream(stream, 10))
    chains = alerts.rising_chains(spark.createDataFrame(rows, SCHEMA), 10)
    fired = got.groupBy("id", "armed_at").agg(F.count("alert_at").alias("alert_count"), F.max("alert_at").alias("last"))
    assert got.distinct().count() == got.count()
    assert _same(fired, chains.select("id", F.unix_millis("armed_at").alias("armed_at"), "alert_count",
                                      F.unix_millis("last_alert").alias("last")), "id", "armed_at", "alert_count", "last")


def _first_arrivals(retention_s):
    return lambda stream: stateful.first_arrival_stream(
        stream, ["id", "ts", "temperature"], "seq", retention_s * 1000, "arrived_at")


def test_first_arrivals(spark):
    # Copies come soon after the reading, or after the restart.
    rows = [(i, f"k{i % 15 if i < 45 else i % 20}", i % 5, 1.0, START + dt.timedelta(seconds=3 * i)) for i in range(90)]
    got = _replayed(spark, rows, _first_arrivals(86_400))
    assert _same(got, first_arrival(spark.createDataFrame(rows, SCHEMA), ["id", "ts", "temperature"], "seq"), "seq", "id")


def test_first_arrivals_are_forgotten_by_event_time(spark):
    # Each of 15 readings comes six times, 45 seconds apart, in one file each time.
    rows = [(i, f"k{i % 15}", i % 15, 1.0, START + dt.timedelta(seconds=3 * i)) for i in range(90)]
    assert 15 < _replayed(spark, rows, _first_arrivals(30), 6).count() < 90
