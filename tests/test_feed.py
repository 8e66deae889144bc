"""The message feed: curated readings across restarts, lost offsets, recovered messages, daily figures.

All messages and readings here are made up for the tests, broken ones included.
"""

import datetime as dt
import glob
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from telemetra.operators.health import daily_health
from telemetra.operators.offsets import missing_runs
from telemetra.operators.recovery import recovered_readings, still_rejected
from telemetra.operators.windows import restated_windows
from telemetra.streaming.curation import (
    ROWS, checked_readings, curate_readings, curated_batch, curated_readings, nothing_before, rejected_messages,
)

MESSAGES = ("arrival_seq bigint, topic string, kafka_partition int, msg_offset bigint, value string, "
            "arrived_at timestamp, extra string")
READINGS = "seq bigint, id string, ts bigint, temperature double, arrived_at timestamp"
NOON = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
T = int(NOON.timestamp())


def _feed(n=240):
    """Messages of which some are delivered again, repeat a reading, or are broken."""
    rng, rows, offsets = random.Random(7), [], {0: 0, 1: 0}
    for i in range(n):
        arrived = NOON + dt.timedelta(minutes=7 * i)
        ts = T + 420 * i - rng.choice([0, 1, 3000])
        value = rng.choice([f"k{i % 5},{ts},{i % 7}.5", f"k,{ts}000,1.5", f"k{i % 3},{T},2.0" if i < 190 else f"k,{ts},2",
                            f",{ts},1.0", f"k,{ts},NaN", f"k,{ts - 10**6},3.0", "k,1", f"k,x,{i}", f"k,{ts},n/a"])
        partition = i % 2
        rows.append((i, "t", partition, offsets[partition], value, arrived, "mine"))
        offsets[partition] += 1
        if i % 6 == 5:
            again = rng.choice(rows)
            rows[-1] = (i, *again[1:5], arrived, "mine")
    return rows


def _expected(rows):
    """Readings and rejected messages, step by step."""
    delivered, known, kept, bad = set(), set(), [], {}
    for seq, topic, partition, offset, value, arrived, _ in rows:
        if (topic, partition, offset) in delivered:
            continue
        delivered.add((topic, partition, offset))
        fields, now = value.split(","), arrived.timestamp()

        def near(t, now=now):
            return now - 86_400 <= t <= now + 3_600

        if len(fields) < 3:
            bad[seq] = "too_few_fields"
        elif fields[1] == "x":
            bad[seq] = "bad_timestamp"
        elif fields[2] == "n/a":
            bad[seq] = "bad_temperature"
        elif not fields[0]:
            bad[seq] = "empty_id"
        elif fields[2] == "NaN":
            bad[seq] = "nan_temperature"
        elif not near(int(fields[1])) and not near(int(fields[1]) // 1000):
            bad[seq] = "ts_out_of_range"
        else:
            ts = int(fields[1]) if near(int(fields[1])) else int(fields[1]) // 1000
            reading = (fields[0], ts, float(fields[2]))
            if reading not in known:
                kept.append((seq, *reading, dt.datetime.fromtimestamp(ts, dt.timezone.utc).strftime("%Y-%m-%d")))
            known.add(reading)
    return kept, bad


@pytest.mark.parametrize("parts", [1, 6])
def test_curated_readings_across_restarts(spark, parts):
    rows = _feed()
    landing, base = tempfile.mkdtemp(prefix="feed-in-"), tempfile.mkdtemp(prefix="feed-")
    cuts = [i * len(rows) // parts for i in range(parts + 1)]
    # The second half arrives while the query is down.
    for half in (range(parts // 2), range(parts // 2, parts)):
        for i in half:
            made = tempfile.mkdtemp(prefix="made-")
            spark.createDataFrame(rows[cuts[i]:cuts[i + 1]], MESSAGES).coalesce(1).write.mode("overwrite").parquet(made)
            os.link(glob.glob(f"{made}/part-*.parquet")[0], f"{landing}/m{i}.parquet")
            os.utime(f"{landing}/m{i}.parquet", (1_000_000 + i, 1_000_000 + i))
        stream = spark.readStream.schema(MESSAGES).option("maxFilesPerTrigger", 1).parquet(landing)
        query = curate_readings(stream, f"{base}/tables", f"{base}/checkpoint", available_now=True)
        assert query.awaitTermination(180)
    kept, bad = _expected(rows)
    assert sorted(map(tuple, curated_readings(spark, f"{base}/tables").collect())) == kept
    rejected = rejected_messages(spark, f"{base}/tables").collect()
    assert {r.arrival_seq: r.reason for r in rejected} == bad and len(set(bad.values())) == 6
    assert all(r.value == rows[r.arrival_seq][4] for r in rejected)
    assert glob.glob(f"{base}/tables/batch=0/table=readings/dt=2026-03-02/*.parquet")


def test_first_batch_looks_nothing_up(spark):
    # With missing topics and texts, and readings that come twice.
    odd = [(900 + i, topic, 0, i // 2, value, NOON, None) for i, (topic, value) in enumerate(
        [(None, f"k,{T},1"), (None, f"k,{T},1"), ("t", None), (None, None), ("t", f"k,{T},-0.0"), ("u", f"k,{T},0.0")])]
    checked = checked_readings(spark.createDataFrame(_feed(60) + odd, MESSAGES))
    got = curated_batch(checked, nothing_before(spark), 7)
    assert "LeftAnti" not in got._jdf.queryExecution().optimizedPlan().toString()
    looked_up = curated_batch(checked, spark.createDataFrame([], ROWS), 7)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, looked_up.collect()))
    assert {r["table"] for r in got.collect()} == {"readings", "copies", "quarantine"}


@pytest.mark.parametrize("width", [2, 5, 1 << 20])
def test_missing_runs_cross_block_edges(spark, width):
    rng = random.Random(width)
    got = {("a", p): {rng.randrange(-20, 60) for _ in range(25)} for p in range(4)} | {("b", 0): {7}}
    rows = [(t, p, n) for (t, p), found in got.items() for n in found for _ in range(rng.randrange(1, 3))]
    table = spark.createDataFrame(rows, "topic string, part int, number bigint")
    runs = missing_runs(table, ["topic", "part"], "number", width).collect()
    missing = {key: set(range(min(found), max(found))) - found for key, found in got.items()}
    for key, lost in missing.items():
        mine = [r for r in runs if (r.topic, r.part) == key]
        assert sorted(n for r in mine for n in range(r["first"], r["last"] + 1)) == sorted(lost)
        assert all(r["first"] - 1 in got[key] and r["last"] + 1 in got[key] for r in mine)


def test_recovered_messages(spark):
    cases = {
        " a ; 5 ; 1.5 ": ("a", 5, 1.5),
        "a, 5,1.5,more": ("a", 5, 1.5),
        "a;5,1;2": None,
        "A,2026-03-02T12:00:00,1e1": ("A", T, 10.0),
        "a,2026-02-30T12:00:00,1": None,
        "a,2026-03-02 12:00:00,1": None,
        ",7,NaN": ("", 7, float("nan")),
        "a,9223372036854775808,1": None,
        '{"id": "x", "ts": 5, "temperature": 1}': ("x", 5, 1.0),
        '\t{"temperature":-1.5E0,\n"id":" y\\u0041, \\"ts\\": 3","ts":-5} ': ('yA, "ts": 3', -5, -1.5),
        '{"\\u0069d": "x", "ts": 5, "temperature": 1}': ("x", 5, 1.0),
        # Neither whole numbers nor exactly the three members.
        '{"id": "x", "ts": 5.0, "temperature": 1}': None,
        '{"id": "x", "ts": 5, "ts": 6, "temperature": 1}': None,
        '{"id": "x", "ts": 5, "ts": 6}': None,
        '{"id": "x", "ts": 5, "temperature": "1"}': None,
        '{"id": 1, "ts": 5, "temperature": 1}': None,
        '{"id": "x", "ts": 05, "temperature": 1}': None,
        '{"id": "x", "ts": 5, "temperature": 1, "more": 2}': None,
        "": None,
    }
    table = spark.createDataFrame(list(enumerate(cases)), "arrival_seq bigint, value string")
    tried = recovered_readings(table)
    got = {r.arrival_seq: repr((r.id, r.ts, r.temperature)) for r in tried.filter("recovered").collect()}
    assert got == {i: repr(want) for i, want in enumerate(cases.values()) if want}
    left = {r.arrival_seq: r.value for r in still_rejected(tried).collect()}
    assert left == {i: v for i, v in enumerate(cases) if cases[v] is None}


def test_restated_hours(spark):
    start, end = NOON, NOON + dt.timedelta(hours=1)
    rows = [(1, "a", T, 5.0, start), (2, "a", T + 10, 7.0, end + dt.timedelta(seconds=59.999)),
            # At the moment of publication, and later.
            (3, "a", T + 20, 6.0, end + dt.timedelta(seconds=60)), (4, "a", T + 30, 9.0, end + dt.timedelta(hours=2)),
            # Nothing had arrived when this sensor's hour was published.
            (5, "b", T + 3599, 1.0, end + dt.timedelta(seconds=90)), (6, "c", T, 1.0, start)]
    got = {r.id: tuple(r)[2:] for r in restated_windows(spark.createDataFrame(rows, READINGS)).withColumn(
        "restated_at", F.unix_timestamp("restated_at") - T).collect()}
    assert got == {"a": (2, 5.0, 7.0, 4, 5.0, 9.0, 3600 + 7200), "b": (0, None, None, 1, 1.0, 1.0, 3690)}


def test_daily_health_of_a_sensor(spark):
    def at(seconds):
        return NOON + dt.timedelta(seconds=seconds)

    rows = [(1, "a", T, 5.0, at(0)), (2, "a", T, 5.0, at(2.5)), (3, "a", None, 30.0, at(3)), (4, "a", T + 9, 31.0, at(9)),
            (5, None, T, 1.0, at(10)), (6, "b", T + 500, 1.0, at(500)), (7, "a", T + 20, float("nan"), at(600)),
            (8, "a", T + 10, 10.0, at(601)), (9, "a", T, 5.0, at(43_300)), (10, "a", T + 43_300, None, at(43_301))]
    table = spark.createDataFrame(rows, READINGS)
    for width in (1, 3, 1 << 20):
        got = {(r.id, r.day.day): tuple(r)[2:] for r in daily_health(table, width=width).collect()}
        # readings, invalid, re-sent, too late, jumps, longest silence
        assert got == {("a", 2): (6, 2, 1, 1, 2, 591), ("b", 2): (1, 0, 0, 0, 0, None), ("a", 3): (2, 1, 1, 1, 0, 42_699)}


def test_daily_health_deals_readings_out_twice(spark):
    table = spark.createDataFrame([(1, "a", T, 5.0, NOON)], READINGS)
    plan = daily_health(table)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    # By arrival for the watermark, and by sensor; equal readings are only counted.
    assert sum("RepartitionByExpression" in line for line in plan) == 2
    assert not any(" Window [" in line and "temperature" in line for line in plan)


def test_daily_health_of_odd_readings(spark):
    # Without an arrival there is no day, and no saying whether the reading is valid.
    rows = [(1, "a", T, 5.0, None), (2, "a", T, 5.0, NOON), (3, "a", T, -0.0, NOON), (4, "a", T, 0.0, NOON),
            (5, "", T, 1.0, NOON), (6, "a", T, 5.0, NOON + dt.timedelta(hours=13)), (7, "a", T, 5.0, NOON),
            (8, "a", T, float("inf"), NOON), (9, "a", T, float("inf"), NOON), (10, None, None, None, None)]
    got = {(r.id, r.day and r.day.day): tuple(r)[2:5] for r in daily_health(spark.createDataFrame(rows, READINGS)).collect()}
    # readings, invalid, re-sent
    assert got == {("a", None): (1, 0, 0), ("a", 2): (6, 0, 3), ("", 2): (1, 0, 0), ("a", 3): (1, 0, 1)}
    assert daily_health(spark.createDataFrame([], READINGS)).collect() == []
