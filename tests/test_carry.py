"""The block-carry plan gives the same answer for every block width."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from telemetra.operators import alerts, carry, lateness, rolling

READING = "seq bigint, id string, ts bigint, temperature double"

readings = st.lists(
    st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 60),
              st.sampled_from([1.0, 2.0, 2.0, 5.5, -3.0, 20.0])),
    min_size=1, max_size=40)


def _collect(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@settings(max_examples=4, deadline=None, derandomize=True)
@given(readings, st.sampled_from([1, 2, 5]))
def test_widths_agree(spark, rows, width):
    data = [(i * 3 + 1, k, ts, t) for i, (k, ts, t) in enumerate(rows)]
    df = spark.createDataFrame(data, READING)
    big = 1 << 30
    for op in (
        lambda w: rolling.rolling_min_by(df, width=w),
        lambda w: rolling.rolling_extreme(df, how="max", width=w),
        lambda w: rolling.running_count(df, width=w),
        lambda w: rolling.previous_value(df, width=w),
        lambda w: rolling.count_groups(df, 3, width=w),
        lambda w: alerts.jump_alerts(df, 3.0, width=w),
        lambda w: lateness.firing_log(lateness.classify_lateness(df, 15, 3, 10, width=w)),
    ):
        assert _collect(op(width)) == _collect(op(big))


@pytest.mark.parametrize("levels", [0, 1, 3])
def test_levels_agree(spark, monkeypatch, levels):
    rng = random.Random(5)
    data = [(i * 2, rng.choice(["a", "hot", "hot"]), rng.randrange(60), float(rng.randrange(9))) for i in range(200)]
    df = spark.createDataFrame(data, READING)

    def results():
        return [_collect(op) for op in (
            rolling.running_count(df, width=3), rolling.rolling_min_by(df, width=3),
            rolling.previous_value(df, width=3), alerts.next_value(df, "id", "seq", "temperature", width=3),
            lateness.with_watermark_trace(df, width=3))]

    whole = results()
    monkeypatch.setattr(carry, "LEVELS", levels)
    monkeypatch.setattr(carry, "FAN_OUT", 3)
    assert results() == whole


def test_no_window_orders_all_blocks_of_a_key(spark):
    df = spark.createDataFrame([(1, "a", 1, 1.0)], READING)
    plan = rolling.running_count(df)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if " Window [" in line]
    # The top level alone is grouped by the key; it has one block for 2^12 lower ones.
    assert len(windows) == carry.LEVELS + 2
    assert sum("_upper" in line or "_block" in line.split("], [")[1] for line in windows) == carry.LEVELS + 1


@pytest.mark.parametrize("operator", [
    rolling.rolling_min_by,
    rolling.rolling_reduce,
    lambda df: rolling.count_groups(df, 3),
    lambda df: alerts.next_value(df, "id", "seq", "ts"),
    rolling.rolling_extreme,
    lambda df: rolling.rolling_extreme(df, how="min"),
    rolling.first_value_and_current,
    rolling.running_count,
    rolling.previous_value,
])
def test_rows_are_sorted_once_and_not_joined(spark, operator):
    df = spark.createDataFrame([(1, "a", 1, 1.0)], READING)
    plan = operator(df)._jdf.queryExecution().optimizedPlan().toString()
    # Only the blocks' summaries are joined, once on each level.
    assert sum("Join " in line for line in plan.splitlines()) == carry.LEVELS


def test_first_value_keeps_null_and_nan(spark):
    df = spark.createDataFrame([(1, "a", 1, None), (2, "a", 2, 1.0), (3, "b", 3, float("nan")), (4, "b", 4, 2.0)],
                               READING)
    out = rolling.first_value_and_current(df, width=1)
    got = {r.seq: r.first_temperature for r in out.collect()}
    assert got[1] is None and got[2] is None
    assert got[4] != got[4]
