"""Idle-aware watermark and event-time timers against step-by-step models."""

import datetime as dt
import random

import pytest

from telemetra.operators import lateness

EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _rows(seed=3, n=300):
    rng = random.Random(seed)
    rows, arrival = [], 0.0
    for i in range(n):
        arrival += rng.choice([0.1, 0.3, 0.9, 1.5, 3.0])
        key = rng.choice(["a", "b", "c", "hot", "hot", "hot"])
        ts = int(arrival) + rng.choice([0, 0, -1, -5, 2, -40])
        rows.append((i * 2 + 1, key, ts, EPOCH + dt.timedelta(seconds=arrival)))
    return rows


def model_timers(rows, timeout=10, delay=3):
    marks, top = [], None
    for seq, _, ts, _ in rows:
        top = ts if top is None else max(top, ts)
        marks.append((seq, top - delay))
    out = []
    for i, (seq, key, ts, _) in enumerate(rows):
        deadline = ts + timeout
        nxt = next((r[0] for r in rows[i + 1:] if r[1] == key), None)
        fire = next((s for s, w in marks if s >= seq and w >= deadline), None)
        if nxt is None or (fire is not None and fire < nxt):
            out.append((key, seq, deadline, fire))
    return sorted(out, key=repr)


@pytest.mark.parametrize("width", [5, 1 << 20])
def test_inactivity_timers(spark, width):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq bigint, id string, ts bigint, arrived_at timestamp")
    got = sorted(((r.id, r.set_by, int(r.deadline.timestamp()), r.fired_by)
                  for r in lateness.inactivity_timers(df, 10, 3, width=width).collect()),
                 key=repr)
    assert got == model_timers(rows) and len(got) > 20
