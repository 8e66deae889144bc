"""Daily figures on how well each sensor reports.

Every reading first gets all its verdicts at once: what it needs to know of
earlier readings (the watermark, the sensor's previous temperature and
arrival) is carried along in arrival order. One aggregation then counts them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.readings import has_number, is_valid_reading
from telemetra.operators import carry as C
from telemetra.operators.lateness import TOO_LATE, classify_lateness

COUNTS = ["readings", "invalid", "resent", "too_late", "jumps"]


def reading_verdicts(readings: DataFrame, threshold: float = 10.0, size_s: int = 15, delay_s: int = 3,
                     lateness_s: int = 60, width: int = C.DEFAULT_WIDTH) -> DataFrame:
    """``id, day, valid, too_late, jump, silence`` for each reading with an id.

    ``silence`` is the time in seconds since the sensor's reading before, null
    for its first; ``jump`` compares with its last number before. Only valid
    readings move the watermark and can be too late.
    """
    valid = is_valid_reading(F.col("id"), F.col("ts"), F.col("temperature"), F.col("arrived_at"))
    rows = readings.filter(F.col("id").isNotNull()).select(
        "seq", "id", "arrived_at", valid.alias("valid"), F.when(valid, F.col("ts")).alias("ts"),
        F.when(has_number(F.col("temperature")), F.col("temperature")).alias("number"))
    late = F.col("valid") & (F.col("class") == TOO_LATE)
    classified = classify_lateness(rows, size_s, delay_s, lateness_s, width=width).select(
        "seq", "id", "arrived_at", "valid", "number", late.alias("too_late"))

    def last(value: str) -> Column:
        """The value of a block's last reading that has one, with its place in front."""
        there = F.when(F.col(value).isNotNull(), F.col("seq"))
        return F.when(F.max(there).isNotNull(), F.struct(F.max(there).alias("o"), F.max_by(value, there).alias("v")))

    # What a sensor's earlier blocks carry doesn't depend on the watermark, so it is summed up from the rows before it.
    rows = C.attach_carry(C.with_block(classified, "seq", width), ["id"], [
        C.Carry("_number", last("number"), C.PREV_MAX), C.Carry("_arrived", last("arrived_at"), C.PREV_MAX)],
        source=C.with_block(rows, "seq", width))
    before = C.block_window(["id"], ["seq"]).rowsBetween(Window.unboundedPreceding, -1)

    def previous(value: str, carried: str) -> Column:
        return F.coalesce(F.last(value, ignorenulls=True).over(before), F.col(carried)["v"])

    change = F.abs(F.col("number") - previous("number", "_number"))
    silence = F.unix_micros("arrived_at") - F.unix_micros(previous("arrived_at", "_arrived"))
    return rows.select(
        "id", F.to_date("arrived_at").alias("day"), "valid", "too_late",
        F.coalesce((change > threshold) & ~F.isnan(change), F.lit(False)).alias("jump"),
        F.floor(silence / 1_000_000).alias("silence"))


def resent_per_day(days: DataFrame, readings: DataFrame) -> DataFrame:
    """Add ``resent`` to ``days``: valid readings that repeat an earlier one of any day.

    ``days`` has ``id, day`` and the number of ``valid`` readings. All of these
    are re-sent but the first arrivals, which are counted by their own day.
    """
    valid = readings.filter(is_valid_reading(F.col("id"), F.col("ts"), F.col("temperature"), F.col("arrived_at")))
    first = valid.groupBy("id", "ts", "temperature").agg(F.min_by(F.to_date("arrived_at"), "seq").alias("day"))
    firsts = first.groupBy("id", "day").agg(F.count(F.lit(1)).alias("_firsts"))
    return days.join(firsts, ["id", "day"], "left").withColumn(
        "resent", F.col("valid") - F.coalesce("_firsts", F.lit(0).cast("bigint")))


def daily_health(readings: DataFrame, **settings) -> DataFrame:
    """One row per sensor and day of arrival: ``id, day``, the ``COUNTS`` and ``longest_silence`` in seconds.

    ``readings`` has ``seq, id, ts, temperature, arrived_at``; see
    :func:`reading_verdicts` for the settings.
    """
    days = reading_verdicts(readings, **settings).groupBy("id", "day").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if("valid").alias("valid"), F.count_if(~F.col("valid")).alias("invalid"),
        F.count_if("too_late").alias("too_late"), F.count_if("jump").alias("jumps"),
        F.max("silence").alias("longest_silence"))
    return resent_per_day(days, readings).select("id", "day", *COUNTS, "longest_silence")
