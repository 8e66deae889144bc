"""A merge that no built-in aggregate offers, against a step-by-step model with a hot key."""

import random

import pytest
from pyspark.sql import functions as F

from telemetra.operators.merging import running_merge

PRIME = 1_000_003


def _chained(first, then):
    """One correction ``x -> scale * x + shift`` after another; their order matters."""
    return F.struct((first["scale"] * then["scale"] % PRIME).alias("scale"),
                    ((first["shift"] * then["scale"] + then["shift"]) % PRIME).alias("shift"))


@pytest.mark.parametrize("width", [8, 1 << 12])
def test_running_merge(spark, width):
    rng = random.Random(3)
    rows = [(3 * i - 50, rng.choice(["hot"] * 8 + ["a", "b"]), rng.randrange(2, 90), rng.randrange(90)) for i in range(120)]
    table = spark.createDataFrame(rows, "seq bigint, id string, scale bigint, shift bigint").repartition(3)
    got = running_merge(table, F.struct("scale", "shift"), _chained, width=width).collect()
    now, want = {}, {}
    for seq, key, scale, shift in rows:
        a, b = now.get(key, (1, 0))
        now[key] = want[seq] = a * scale % PRIME, (b * scale + shift) % PRIME
    assert {r.seq: tuple(r.state) for r in got} == want and len(got) == len(rows)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "seq bigint, id string, scale bigint, shift bigint")
    assert running_merge(empty, F.struct("scale", "shift"), _chained).count() == 0
