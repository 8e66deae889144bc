"""Running results of a merge function of one's own, in arrival order per key.

The built-in aggregates cover minima, sums and latest values. Any other
associative merge of two states, such as chaining corrections or joining
summaries, goes through :func:`running_merge`. It needs no Python: within a block,
each row merges with what lies 1, 2, 4, ... rows before it, so a block of 2^n rows
takes n steps; blocks are then merged the same way. No task holds more than a
block of a key, however large the key is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.operators import carry as C
from telemetra.operators.rolling import previous_value

Merge = Callable[[Column, Column], Column]


def _merged_within(df: DataFrame, merge: Merge, group: Sequence[str], order: str, name: str, size: int) -> DataFrame:
    """Each group's running merge; groups have at most ``size`` rows."""
    in_order = Window.partitionBy(*group).orderBy(order)
    for step in range((size - 1).bit_length()):
        df = df.withColumn("_before", F.lag(name, 1 << step).over(in_order))
        df = df.withColumn(name, F.when(F.col("_before").isNull(), F.col(name)).otherwise(
            merge(F.col("_before"), F.col(name))))
    return df.drop("_before")


def _running(df: DataFrame, merge: Merge, key: str, order: str, name: str, width: int, span: int) -> DataFrame:
    if span <= width:
        return _merged_within(df, merge, [key], order, name, span)
    df = _merged_within(C.with_block(df, order, width), merge, [key, C.BLOCK], order, name, width)
    totals = df.groupBy(key, C.BLOCK).agg(F.max_by(name, order).alias("_total")).withColumnRenamed(C.BLOCK, "_place")
    # Each block's total moves on to the key's next block, so that their merge is what came before it.
    moved = previous_value(totals, key, "_place", "_total", name="_earlier").filter(F.col("_earlier").isNotNull())
    earlier = _running(moved.drop("_total"), merge, key, "_place", "_earlier", width, span // width + 2).select(
        key, F.col("_place").alias(C.BLOCK), F.col("_earlier").alias("_so_far"))
    whole = F.when(F.col("_so_far").isNull(), F.col(name)).otherwise(merge(F.col("_so_far"), F.col(name)))
    return df.join(earlier, [key, C.BLOCK], "left").withColumn(name, whole).drop("_so_far", C.BLOCK)


def running_merge(df: DataFrame, state: Column, merge: Merge, name: str = "state", key: str = "id",
                  order: str = "seq", width: int = 1 << 12) -> DataFrame:
    """Adds ``name``: each row's ``state`` merged with those of all the key's earlier rows.

    ``merge(earlier, later)`` takes and returns states of one type, must be
    associative, and need not be commutative. States, keys and the unique
    integers ``order`` must not be null.
    """
    # The span of positions says how many levels of blocks there are.
    span = df.agg((F.max(order) - F.min(order) + 1).alias("span")).first()["span"] or 1
    return _running(df.withColumn(name, state), merge, key, order, name, width, span)
