"""Keeping the first arrival of each group of copies.

The smallest arrival position and the values that come with it are algebraic
aggregates, so copies collapse map-side before the
shuffle and a large group of copies never meets in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_arrival(df: DataFrame, identity: Sequence[str], order: str) -> DataFrame:
    """One row per ``identity`` (nulls equal, NaN equal NaN): the one with the smallest ``order``.

    All columns come from that row, unchanged: grouping treats -0.0 as 0.0.
    """
    values = [c for c in df.columns if c != order]
    kept = df.groupBy(*[F.col(c).alias(f"_{i}") for i, c in enumerate(identity)]).agg(
        F.min(order).alias(order), *[F.min_by(c, order).alias(c) for c in values])
    return kept.select(*df.columns)
