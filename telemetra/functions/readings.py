"""Checks on typed readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: How far a reading's event time may lie before its arrival, in seconds.
MAX_BEHIND_S = 86_400
#: How far a reading's event time may lie after its arrival, in seconds.
MAX_AHEAD_S = 3_600


def ts_in_range(ts: Column, arrived_at: Column, behind_s: int = MAX_BEHIND_S,
                ahead_s: int = MAX_AHEAD_S) -> Column:
    """``ts`` (epoch seconds) within [arrived_at - behind, arrived_at + ahead], exactly.

    Compared in whole seconds against the microsecond arrival clock, so no
    product of ``ts`` can overflow.
    """
    micros = F.unix_micros(arrived_at)
    low = F.ceil((micros - behind_s * 1_000_000) / F.lit(1_000_000.0))
    high = F.floor((micros + ahead_s * 1_000_000) / F.lit(1_000_000.0))
    return (ts >= low) & (ts <= high)


def has_number(temp: Column) -> Column:
    """Temperature present and not NaN."""
    return temp.isNotNull() & ~F.isnan(temp)


def is_valid_reading(id_col: Column, ts: Column, temp: Column, arrived_at: Column) -> Column:
    """Id, ts and temperature present, temperature a number, ts near arrival."""
    return (id_col.isNotNull() & ts.isNotNull() & has_number(temp)
            & ts_in_range(ts, arrived_at))


def rejection_reason(id_col: Column, ts: Column, temp: Column, arrived_at: Column) -> Column:
    """The first failing check of a reading, or ``ok``."""
    return (F.when(id_col.isNull(), "null_id")
             .when(ts.isNull(), "null_ts")
             .when(temp.isNull(), "null_temperature")
             .when(F.isnan(temp), "nan_temperature")
             .when(~ts_in_range(ts, arrived_at), "ts_out_of_range")
             .otherwise("ok"))
