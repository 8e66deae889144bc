"""Figures that count how long a value held, and how long a source was silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.operators import carry as C
from telemetra.operators.alerts import next_value
from telemetra.operators.windows import tumbling_start


def time_weighted_means(df: DataFrame, size_s: int = 3600, key: str = "id", order: str = "seq", ts: str = "ts",
                        value: str = "temperature", width: int = C.DEFAULT_WIDTH) -> DataFrame:
    """Per key and window: the mean of a value, weighted by how long it held.

    A value holds from its time until the key's next one, across windows; of
    equal times the row with the largest ``order`` counts. Output: ``key,
    window_start, covered_seconds, mean_<value>`` for windows in which a value
    held for a second at least. Times and values must not be null.
    """
    single = df.groupBy(key, ts).agg(F.max_by(value, order).alias(value))
    held = next_value(single, key, ts, ts, width, name="_until").filter(F.col("_until").isNotNull())
    first, last = tumbling_start(F.col(ts), size_s), tumbling_start(F.col("_until") - 1, size_s)
    parts = held.withColumn("_start", F.explode(F.sequence(first, last, F.lit(size_s).cast("bigint"))))
    seconds = F.least(F.col("_until"), F.col("_start") + size_s) - F.greatest(F.col(ts), F.col("_start"))
    return parts.withColumn("_seconds", seconds).groupBy(key, "_start").agg(
        F.sum("_seconds").alias("covered_seconds"),
        (F.sum(F.col(value) * F.col("_seconds")) / F.sum("_seconds")).alias(f"mean_{value}")).select(
            key, F.timestamp_seconds("_start").alias("window_start"), "covered_seconds", f"mean_{value}")


def silences(df: DataFrame, source: str, limit_s: float = 1.0, order: str = "seq", clock: str = "arrived_at",
             width: int = C.DEFAULT_WIDTH) -> DataFrame:
    """Times when a source fell silent for more than ``limit_s`` while others went on.

    ``clock`` must never go back in the order of ``order``. All rows are numbered,
    block by block; between two neighbouring rows of a source, the numbers
    left out are the other sources' rows. Output: ``source, silent_from,
    silent_until, other_rows``; ``silent_until`` is null if the source stayed silent.
    """
    rows = C.with_block(df.select(source, order, clock), order, width)
    rows = C.attach_carry(rows, [], [C.Carry("_earlier", F.count(F.lit(1)), C.PREV_SUM)])
    number = F.coalesce("_earlier", F.lit(0)) + F.row_number().over(Window.partitionBy(C.BLOCK).orderBy(order))
    rows = rows.select(source, order, F.struct(number.alias("number"), F.col(clock).alias("at")).alias("_row"))
    last = df.select(F.struct(F.count(F.lit(1)).alias("rows"), F.max(clock).alias("at")))
    end = F.struct((last.scalar()["rows"] + 1).alias("number"), last.scalar()["at"].alias("at"))
    found = next_value(rows, source, order, "_row", width, name="_next").withColumn("_end", F.coalesce("_next", end))
    gap = F.unix_micros("_end.at") - F.unix_micros("_row.at")
    others = F.col("_end.number") - F.col("_row.number") - 1
    return found.filter((gap > int(limit_s * 1_000_000)) & (others > 0)).select(
        source, F.col("_row.at").alias("silent_from"), F.col("_next.at").alias("silent_until"), others.alias("other_rows"))
