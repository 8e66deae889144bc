"""Running per-key aggregates in arrival order, one output row per input row.

Each operator keeps the semantics of a keyed rolling aggregate (the state
after every reading) and runs on the block-carry plan of
:mod:`telemetra.operators.carry`, so a hot key is spread over many tasks.
``order`` must be a unique integer arrival position; keys must be non-null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.operators import carry as C


def _prep(df: DataFrame, order: str, width: int) -> DataFrame:
    return C.with_block(df, order, width)


def rolling_extreme(df: DataFrame, key: str = "id", order: str = "seq",
                    value: str = "temperature", keep: Sequence[str] = ("ts",),
                    how: str = "max", width: int = C.DEFAULT_WIDTH) -> DataFrame:
    """Running max (or min) of ``value``; the ``keep`` fields stay the key's first row's.

    Output: ``order, key, *keep, value``.
    """
    agg = F.max if how == "max" else F.min
    first_row = F.struct(F.col(order).alias("o"), *[F.col(k) for k in keep])
    df = _prep(df, order, width)
    first_of_block = F.struct(F.min(order).alias("o"), *[F.min_by(k, order).alias(k) for k in keep])
    df = C.add_carry_rows(df, [key], [
        C.Carry("_c_ext", agg(value), C.PREV_MAX if how == "max" else C.PREV_MIN),
        C.Carry("_c_first", first_of_block, C.PREV_MIN),
    ])
    w = C.running([key], [order])
    df = C.without_carry_rows(df.withColumns({
        "_first": F.first(F.coalesce("_c_first", first_row)).over(w),
        "_ext": agg(F.coalesce("_c_ext", value)).over(w)}))
    return df.select(order, key, *[F.col("_first")[k].alias(k) for k in keep], F.col("_ext").alias(value))


def rolling_min_by(df: DataFrame, key: str = "id", order: str = "seq",
                   value: str = "temperature", payload: Sequence[str] = ("ts",),
                   width: int = C.DEFAULT_WIDTH) -> DataFrame:
    """The whole reading holding the running minimum; the earlier one wins ties.

    Output: ``order, key, min_<order>, *payload, value``.
    """
    holder = F.struct(F.col(value).alias("v"), F.col(order).alias("o"), *[F.col(p) for p in payload])
    df = _prep(df, order, width)
    df = C.add_carry_rows(df, [key], [C.Carry("_c_min", F.min(holder), C.PREV_MIN)])
    df = C.without_carry_rows(df.withColumn(
        "_best", F.min(F.coalesce("_c_min", holder)).over(C.running([key], [order]))))
    best = F.col("_best")
    return df.select(order, key, best["o"].alias(f"min_{order}"),
                     *[best[p].alias(p) for p in payload], best["v"].alias(value))


def rolling_reduce(df: DataFrame, key: str = "id", order: str = "seq",
                   value: str = "temperature", time: str = "ts",
                   width: int = C.DEFAULT_WIDTH) -> DataFrame:
    """Running minimum of ``value`` and running maximum of ``time``, independently."""
    df = _prep(df, order, width)
    df = C.add_carry_rows(df, [key], [
        C.Carry("_c_min", F.min(value), C.PREV_MIN),
        C.Carry("_c_max", F.max(time), C.PREV_MAX),
    ])
    w = C.running([key], [order])
    df = df.withColumns({f"min_{value}": F.min(F.coalesce("_c_min", value)).over(w),
                         f"max_{time}": F.max(F.coalesce("_c_max", time)).over(w)})
    return C.without_carry_rows(df).select(order, key, f"min_{value}", f"max_{time}")


def running_count(df: DataFrame, key: str = "id", order: str = "seq",
                  width: int = C.DEFAULT_WIDTH, name: str = "running_count") -> DataFrame:
    """Add the number of the key's rows up to and including this one."""
    df = _prep(df, order, width)
    df = C.add_carry_rows(df, [key], [C.Carry("_c_n", F.count(F.lit(1)), C.PREV_SUM)])
    counted = F.sum(F.coalesce("_c_n", F.lit(1))).over(C.running([key], [order]))
    return C.without_carry_rows(df.withColumn(name, counted)).drop("_c_n")


def first_value_and_current(df: DataFrame, key: str = "id", order: str = "seq",
                            first_of: str = "temperature", width: int = C.DEFAULT_WIDTH) -> DataFrame:
    """Add ``first_<col>``: the value of the key's first row, null and NaN kept."""
    first_row = F.struct(F.col(order).alias("o"), F.col(first_of).alias("v"))
    df = _prep(df, order, width)
    first_of_block = F.struct(F.min(order).alias("o"), F.min_by(first_of, order).alias("v"))
    df = C.add_carry_rows(df, [key], [C.Carry("_c_first", first_of_block, C.PREV_MIN)])
    first = F.first(F.coalesce("_c_first", first_row)).over(C.running([key], [order]))
    return C.without_carry_rows(df.withColumn(f"first_{first_of}", first["v"])).drop("_c_first")


def previous_value(df: DataFrame, key: str = "id", order: str = "seq",
                   value: str = "temperature", width: int = C.DEFAULT_WIDTH,
                   name: str | None = None) -> DataFrame:
    """Add the value of the key's preceding row (null for its first row)."""
    name = name or f"previous_{value}"
    df = _prep(df, order, width)
    last_of_block = F.struct(F.max(order).alias("o"), F.max_by(value, order).alias("v"))
    df = C.add_carry_rows(df, [key], [C.Carry("_c_last", last_of_block, C.PREV_MAX)])
    known = F.when(F.col(C.IS_CARRY), F.col("_c_last")["v"]).otherwise(F.col(value))
    return C.without_carry_rows(df.withColumn(name, F.lag(known).over(C.block_window([key], [order])))).drop("_c_last")


def count_groups(df: DataFrame, n: int, key: str = "id", order: str = "seq",
                 value: str = "temperature", width: int = C.DEFAULT_WIDTH) -> DataFrame:
    """Consecutive groups of ``n`` rows per key; an incomplete last group never fires.

    Output: ``key, first_<order>, last_<order>, min_<value>``.
    """
    counted = running_count(df, key, order, width, name="_k")
    grouped = (counted.withColumn("_g", F.floor((F.col("_k") - 1) / F.lit(n)))
               .groupBy(key, "_g")
               .agg(F.min(order).alias(f"first_{order}"), F.max(order).alias(f"last_{order}"),
                    F.min(value).alias(f"min_{value}"), F.count(F.lit(1)).alias("_n")))
    return grouped.filter(F.col("_n") == n).drop("_g", "_n")


def final_list(df: DataFrame, key: str = "id") -> DataFrame:
    """List state that appends the key on every row: ``count`` copies of the key.

    Counting is map-side combined, so no group is ever collected into a task;
    only the result row itself has the key's length.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.select(key, F.array_repeat(F.col(key), F.col("_n").cast("int")).alias("ids"))
