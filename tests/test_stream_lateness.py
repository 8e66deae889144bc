"""The streaming window job gives the batch job's rows however its input is cut, and across a restart."""

import datetime as dt
import glob
import os
import random
import tempfile

import pytest

from telemetra.operators import lateness
from telemetra.streaming.lateness import ROWS, advance_windows, window_firings, window_results, windows_with_lateness

SCHEMA = "seq bigint, id string, ts bigint, temperature double, arrived_at timestamp"
ARRIVED = dt.datetime(1970, 1, 1, 0, 30, tzinfo=dt.timezone.utc)
#: (seq, id, event time, value): windows with on-time, accepted late and too late readings.
TRACE = [(1, "k", 1, 30.0), (2, "k", 18, 25.0), (3, "j", 16, 7.0), (4, "k", 5, 20.0), (5, "k", 77, 26.0),
         (6, "k", 6, 10.0), (7, "j", 20, 1.0), (8, "k", 78, 27.0), (9, "k", 7, 5.0), (10, "k", 79, 28.0),
         (11, "k", 8, 1.0), (12, "j", 95, 3.0)]


def _readings():
    rng = random.Random(5)
    more = [(13 + i, rng.choice("jkl"), max(0, 95 + i - rng.choice([0, 0, 1, 9, 40, 120])), float(rng.randrange(40)))
            for i in range(120)]
    bad = [(200, None, 5, 1.0), (201, "k", None, 1.0), (202, "k", 300, float("nan")), (203, "k", 10**9, 1.0)]
    return [(*row, ARRIVED) for row in TRACE + more[:60] + bad + more[60:]]


def _arrive(spark, folder, rows, first):
    """Add rows to a watched folder as one file, numbered and dated by arrival."""
    made = tempfile.mkdtemp(prefix="made-")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(made)
    target = f"{folder}/r{first:04d}.parquet"
    os.link(glob.glob(f"{made}/part-*.parquet")[0], target)
    os.utime(target, (1_000_000 + first, 1_000_000 + first))


@pytest.mark.parametrize("parts", [2, 7])
def test_windows_do_not_depend_on_batches(spark, parts):
    rows = _readings()
    landing, work = tempfile.mkdtemp(prefix="late-in-"), tempfile.mkdtemp(prefix="late-")
    cuts = [i * len(rows) // parts for i in range(parts + 1)]
    # The second half arrives while the query is down.
    for half in (range(parts // 2), range(parts // 2, parts)):
        for i in half:
            _arrive(spark, landing, rows[cuts[i]:cuts[i + 1]], i)
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        query = windows_with_lateness(stream, f"{work}/out", f"{work}/checkpoint", available_now=True)
        assert query.awaitTermination(120)
    valid = [r[:4] for r in rows if r[0] < 200]
    batch = lateness.classify_lateness(spark.createDataFrame(valid, SCHEMA.rsplit(",", 1)[0]), 15, 3, 60).persist()

    def same(got, want):
        return sorted(map(tuple, got.select(want.columns).collect())) == sorted(map(tuple, want.collect()))

    assert same(window_firings(spark, f"{work}/out"), lateness.firing_log(batch))
    assert same(window_results(spark, f"{work}/out"), lateness.final_windows(batch))
    written = spark.read.parquet(f"{work}/out")
    assert same(written.filter("table = 'late'"), lateness.late_output(batch))
    assert lateness.late_output(batch).count() > 5
    rejected = {r.seq: r.kind for r in written.filter("table = 'quarantine'").collect()}
    assert rejected == {200: "null_id", 201: "null_ts", 202: "nan_temperature", 203: "ts_out_of_range"}


def test_a_batch_is_sorted_once_by_arrival_and_once_by_window(spark):
    rows = spark.createDataFrame([r[:4] for r in TRACE], SCHEMA.rsplit(",", 1)[0])
    windows = advance_windows(lateness.classify_lateness(rows), spark.createDataFrame([], ROWS), 92, 15, 60)
    plan = windows._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert sum("RepartitionByExpression" in line for line in plan) == 2
    assert not any("Aggregate" in line and "start" in line for line in plan)


def test_repeated_readings_and_batches_without_valid_ones(spark):
    # Made up: every reading comes twice with the same position, then a batch has none that is valid.
    landing, work = tempfile.mkdtemp(prefix="late-in-"), tempfile.mkdtemp(prefix="late-")
    setting = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    _arrive(spark, landing, [(*r, ARRIVED) for r in TRACE[:8] for _ in range(2)], 0)
    _arrive(spark, landing, [(20, None, 5, 1.0, ARRIVED), (21, "k", None, None, ARRIVED)], 1)
    _arrive(spark, landing, [(*r, ARRIVED) for r in TRACE[8:] for _ in range(2)], 2)
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    assert windows_with_lateness(stream, f"{work}/out", f"{work}/checkpoint", available_now=True).awaitTermination(120)
    got = {(r.id, r.window_start.timestamp()): tuple(r)[3:] for r in window_results(spark, f"{work}/out").collect()}
    # Minimum temperature, last event time and accepted readings.
    assert got == {("k", 0): (10.0, 6, 6), ("k", 15): (25.0, 18, 2), ("j", 15): (1.0, 20, 4), ("k", 75): (26.0, 79, 6),
                   ("j", 90): (3.0, 95, 2)}
    late = spark.read.parquet(f"{work}/out").filter("table = 'late'")
    assert sorted(map(tuple, late.select("seq", "start", "temperature", "accepted").collect())) == [
        (9, None, 5.0, None)] * 2 + [(11, None, 1.0, None)] * 2
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == setting
