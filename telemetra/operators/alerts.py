"""Alerts on keyed readings: value jumps and rising-or-silent timer chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.operators import carry as C
from telemetra.operators.rolling import previous_value

#: Suffix of a jump alert's message ("temperature jump").
JUMP_MESSAGE = "温度跳变"


def jump_alerts(df: DataFrame, threshold: float = 10.0, key: str = "id", order: str = "seq",
                value: str = "temperature", width: int = C.DEFAULT_WIDTH) -> DataFrame:
    """Rows whose value differs from the key's previous one by more than ``threshold``.

    The first row of a key compares with itself and never alerts. Adds
    ``previous_<value>``; rows must have a key and a number value. Between two
    equal infinities there is no jump.
    """
    with_prev = previous_value(df, key, order, value, width)
    prev = F.col(f"previous_{value}")
    jump = F.abs(F.col(value) - prev)
    return with_prev.filter(prev.isNotNull() & ~F.isnan(jump) & (jump > F.lit(threshold)))


def jump_message(id_col) -> F.Column:
    return F.concat(id_col, F.lit(JUMP_MESSAGE))


def next_value(df: DataFrame, key: str, order: str, value: str,
               width: int = C.DEFAULT_WIDTH, name: str | None = None) -> DataFrame:
    """Add the value of the key's following row (null for its last row)."""
    name = name or f"next_{value}"
    df = C.with_block(df, order, width)
    first_of_block = F.struct(F.min(order).alias("o"), F.min_by(value, order).alias("v"))
    df = C.add_carry_rows(df, [key], [C.Carry("_c_next", first_of_block, C.NEXT_FIRST)])
    known = F.when(F.col(C.IS_CARRY), F.col("_c_next")["v"]).otherwise(F.col(value))
    carry_last = C.block_window([key], [F.col(order).asc_nulls_last()])
    return C.without_carry_rows(df.withColumn(name, F.lead(known).over(carry_last))).drop("_c_next")


def rising_chains(df: DataFrame, period_s: int = 10, key: str = "id", order: str = "seq",
                  value: str = "temperature", clock: str = "arrived_at",
                  width: int = C.DEFAULT_WIDTH) -> DataFrame:
    """Alert chains of a processing-time timer that only a non-rising reading resets.

    A key's first reading arms a chain at its arrival; a reading not strictly
    above the previous one ends the chain and arms a new one; a rising reading
    changes nothing. A chain armed at ``a`` fires at ``a + k*period`` up to the
    time it ends (a deadline equal to that time fires) and up to the horizon,
    the latest arrival of the whole input. One row per chain that fires:
    ``key, armed_at, alert_count, first_alert, last_alert``.
    """
    horizon = df.select(F.max(clock)).scalar()
    prev = previous_value(df, key, order, value, width, name="_prev")
    arming = prev.filter(F.col("_prev").isNull() | (F.col(value) <= F.col("_prev")))
    chains = next_value(arming.select(key, order, clock), key, order, clock, width, name="_ends")
    period_us = period_s * 1_000_000
    stop = F.least(F.col("_ends"), horizon)
    count = F.floor((F.unix_micros(stop) - F.unix_micros(F.col(clock))) / F.lit(period_us))
    out = chains.withColumn("alert_count", count.cast("bigint")).filter(F.col("alert_count") >= 1)
    armed_us = F.unix_micros(F.col(clock))
    return out.select(
        key, F.col(clock).alias("armed_at"), "alert_count",
        F.timestamp_micros(armed_us + F.lit(period_us)).alias("first_alert"),
        F.timestamp_micros(armed_us + F.col("alert_count") * F.lit(period_us)).alias("last_alert"))
