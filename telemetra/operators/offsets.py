"""Numbers missing from sequences, such as offsets of messages lost on the way."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.operators import carry as C


def missing_runs(df: DataFrame, keys: Sequence[str], number: str, width: int = C.DEFAULT_WIDTH) -> DataFrame:
    """Unbroken runs of numbers that no row of a key carries: ``keys, first, last``.

    Looks between a key's smallest and largest number; repeats do no harm and
    the order of arrival doesn't matter. Numbers are compared in blocks of
    ``width``, each with the last number of the key's blocks before it, so a
    key with most rows is spread over many tasks. Keys and numbers must not be null.
    """
    rows = C.with_block(df.select(*keys, number), number, width)
    rows = C.attach_carry(rows, keys, [C.Carry("_earlier", F.max(number), C.PREV_MAX)])
    before = F.coalesce(F.lag(number).over(C.block_window(keys, [number])), F.col("_earlier"))
    return (rows.withColumn("_before", before).filter(F.col(number) - F.col("_before") > 1)
            .select(*keys, (F.col("_before") + 1).alias("first"), (F.col(number) - 1).alias("last")))
