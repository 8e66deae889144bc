"""Ordered per-key computations that stay parallel under skewed keys.

A running aggregate "per key, in arrival order" is naturally a window
``partitionBy(key).orderBy(seq)``, but that puts every row of a key in one
task: a key holding a third of the input would hold a third of the cluster's
work. Instead the order column is cut into fixed-width blocks:

1. aggregate each (key, block) once, with map-side combining (prefer
   fixed-width aggregates such as ``min(seq)`` and ``min_by(x, seq)``, which
   hash-aggregate; build structs from their results, not inside ``min``);
2. combine those small summaries across the key's blocks (what came before a
   block or after it). Blocks are themselves grouped into larger blocks, on a
   fixed number of levels, so no window orders all blocks of a long input;
3. bring the carry back to its (key, block) and finish with a window
   ``partitionBy(key, block).orderBy(seq)``, whose groups hold at most
   ``width`` rows however large the key is.

For step 3, :func:`add_carry_rows` puts each carry among its block's rows as
one more row, which the final window meets first (or last). So a task sorts its
rows once. :func:`attach_carry` joins it to every row instead, for
computations that need it in all of them or that have no key; adaptive
execution broadcasts the summary when it is small. In both, the input is
shuffled once. The summary has one row per non-empty (key, block) pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Default block width in units of the order column. Arrival positions are
#: unique, so a (key, block) group never holds more rows than this.
DEFAULT_WIDTH = 1 << 20

BLOCK = "_block"
#: True in rows that hold a block's carry, null in all others.
IS_CARRY = "_is_carry"

PREV_SUM = "prev_sum"
PREV_MIN = "prev_min"
PREV_MAX = "prev_max"
NEXT_FIRST = "next_first"    # value of the earliest later block that has one

#: Blocks that are summed up together on each higher level, and the number of such levels: with default
#: blocks, one level leaves 4,096 rows for 2^44 positions at the top.
FAN_OUT = 1 << 12
LEVELS = 1


@dataclass(frozen=True)
class Carry:
    """One carried value: a per-block aggregate and how blocks combine."""

    name: str
    aggregate: Column
    mode: str


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Deal rows out by ``columns`` to as many tasks as the session sets for shuffles.

    Adaptive execution merges the partitions of other shuffles up to 64 MB of
    compressed rows, which take many times as much memory once a task sorts or
    groups them. These it leaves as they are.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def with_block(df: DataFrame, order: str, width: int) -> DataFrame:
    """Add the block column for ``order``."""
    name = f"`{order}`"
    return df.withColumn(BLOCK, F.expr(f"({name} - pmod({name}, {int(width)})) div {int(width)}"))


def _combined(mode: str, name: str) -> Column:
    """One value for several blocks, as the blocks' own aggregate would give it."""
    value = F.col(name)
    return {PREV_SUM: F.sum(value), PREV_MIN: F.min(value), PREV_MAX: F.max(value),
            NEXT_FIRST: F.min_by(value, F.when(value.isNotNull(), F.col(BLOCK)))}[mode]


def _carried(summary: DataFrame, keys: Sequence[str], modes: dict[str, str], levels: int,
             fan_out: int) -> DataFrame:
    """Replace each block's values by what the key's earlier (or later) blocks carry into it.

    Blocks are grouped into larger ones, whose carry is found the same way,
    so a window never orders more than ``fan_out`` blocks of a key, whatever
    their number; only the top level, a block for each ``fan_out ** levels``,
    is ordered whole.
    """
    upper = f"_upper{levels}"
    group = [*keys, upper] if levels else list(keys)
    if levels:
        summary = summary.withColumn(upper, F.floor(F.col(BLOCK) / fan_out))
        above = summary.groupBy(*group).agg(*[_combined(m, n).alias(n) for n, m in modes.items()])
        above = _carried(above.withColumnRenamed(upper, BLOCK), keys, modes, levels - 1, fan_out)
        above = above.withColumnsRenamed({BLOCK: upper} | {n: f"_above{n}" for n in modes})
    ordered = (Window.partitionBy(*group) if group else Window.partitionBy()).orderBy(BLOCK)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    after = ordered.rowsBetween(1, Window.unboundedFollowing)
    near = {n: {PREV_SUM: lambda c: F.sum(c).over(before), PREV_MIN: lambda c: F.min(c).over(before),
                PREV_MAX: lambda c: F.max(c).over(before),
                NEXT_FIRST: lambda c: F.first(c, ignorenulls=True).over(after)}[m](F.col(n))
            for n, m in modes.items()}
    out = summary.select(*group, BLOCK, *[c.alias(n) for n, c in near.items()])
    if not levels:
        return out
    joined = out.join(above, on=group, how="left")

    def both(name: str, mode: str) -> Column:
        here, far = F.col(name), F.col(f"_above{name}")
        if mode == PREV_SUM:
            return F.coalesce(here + far, here, far)
        if mode == NEXT_FIRST:
            return F.coalesce(here, far)
        # Values may be structs, which ``least`` and ``greatest`` don't skip nulls of.
        nearer = here <= far if mode == PREV_MIN else here >= far
        return F.when(far.isNull() | nearer, here).otherwise(far)

    return joined.select(*keys, BLOCK, *[both(n, m).alias(n) for n, m in modes.items()])


def _block_carries(df: DataFrame, keys: Sequence[str], carries: Sequence[Carry],
                   levels: int | None = None, fan_out: int | None = None) -> DataFrame:
    """One row per (keys, block) with what other blocks carry into it."""
    summary = df.groupBy(*keys, BLOCK).agg(*[c.aggregate.alias(c.name) for c in carries])
    return _carried(summary, keys, {c.name: c.mode for c in carries},
                    LEVELS if levels is None else levels, fan_out or FAN_OUT)


def add_carry_rows(df: DataFrame, keys: Sequence[str], carries: Sequence[Carry]) -> DataFrame:
    """Add a row for each (keys, block) that other blocks carry something into.

    It holds the carried values, null in all other rows, and null in the other
    columns: in ascending order it comes before its block's rows, with nulls
    last after them. Take it out after the final window with :func:`without_carry_rows`.
    ``df`` must already hold the block column (see :func:`with_block`). Keys must not be null.
    """
    group = [*keys, BLOCK]
    carried = reduce(or_, [F.col(c.name).isNotNull() for c in carries])
    known = reduce(and_, [F.col(k).isNotNull() for k in keys])
    carry = _block_carries(df, keys, carries).filter(carried & known)
    rows = df.select(*group, *[c for c in df.columns if c not in group])
    return spread(rows.unionByName(carry.withColumn(IS_CARRY, F.lit(True)), allowMissingColumns=True), *group)


def without_carry_rows(df: DataFrame) -> DataFrame:
    """The rows given to :func:`add_carry_rows`, without its own columns but with those added since."""
    return df.filter(F.col(IS_CARRY).isNull()).drop(IS_CARRY, BLOCK)


def attach_carry(df: DataFrame, keys: Sequence[str], carries: Sequence[Carry],
                 levels: int | None = None, fan_out: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """Join each row with the carried values of its (keys, block).

    ``df`` must already hold the block column (see :func:`with_block`). Rows
    whose key has no earlier (or later) block get null for prev/next values.
    Keys must not be null. Where ``df`` was costly to compute, ``source`` can
    name a cheaper frame with the same rows to sum the blocks up from.
    """
    group = [*keys, BLOCK]
    carried = _block_carries(df if source is None else source, keys, carries, levels, fan_out)
    return spread(df, *group).join(carried, on=group, how="left")


def block_window(keys: Sequence[str], order: Sequence[str | Column]) -> Window:
    """The bounded window that finishes a computation within one (key, block)."""
    return Window.partitionBy(*keys, BLOCK).orderBy(*order)


def running(keys: Sequence[str], order: Sequence[str]) -> Window:
    """Rows from the start of the (key, block) through the current row."""
    return block_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
