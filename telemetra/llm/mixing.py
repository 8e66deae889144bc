"""Mixing sources to target weights by capped water-filling.

A mix of a given size is shared among sources by weight. No source may be
repeated more than a set number of times, so targets stop at that cap and the
excess goes to the other sources by weight, until none is above its cap. Each
document is then taken a whole number of times, and a seeded selection of a
source's documents once more, so that each source meets its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts into which a source's documents are dealt by a seeded hash, so that
#: no task has to order a whole source.
PARTS = 4096


def water_fill(sources: DataFrame, total: float | Column, max_epochs: float) -> DataFrame:
    """Adds ``target`` to a table with one row per source, its ``size`` and ``weight``.

    With all caps below their share, the shares rise together like water: the
    level is found from running sums over the sources in the order in which
    they reach their caps. Weights must be positive.
    """
    cap = F.col("size") * F.lit(float(max_epochs))
    filling = Window.orderBy(F.col("_cap") / F.col("weight"), "_place")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    from_here = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = total if isinstance(total, Column) else F.lit(float(total))
    # One row per source goes through one task here.
    levels = (sources.withColumn("_cap", cap).withColumn("_place", F.monotonically_increasing_id())
              .withColumn("_level", (total - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
                          / F.sum("weight").over(from_here))
              .withColumn("_open", F.col("_level") * F.col("weight") < F.col("_cap")))
    level = F.first(F.when(F.col("_open"), F.col("_level")), ignorenulls=True).over(
        filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    share = F.coalesce(F.least("_cap", level * F.col("weight")), F.col("_cap"))
    return levels.withColumn("target", share).drop("_cap", "_place", "_level", "_open")


def weighted_sources(documents: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Each source with its ``size`` and a weight, given in turn by code point order, null last."""
    ranked = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(ranked) - 1, F.lit(len(weights)))
    return (documents.groupBy("source").agg(F.sum("size").alias("size"))
            .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)))


def mix(documents: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float,
        seed: int = 0) -> DataFrame:
    """Adds how much of each document a mix takes.

    ``documents`` has ``doc_id, source`` and ``size`` (bigint, not null); other
    columns are carried along. The mix holds ``share`` times all sizes. Adds
    ``source_size``, ``target`` (its source's) and ``taken``: the document's
    size times its whole repetitions, plus what its further repetition holds.
    Documents repeat once more in the order of a seeded hash of their ids
    until the target is met; the one in which it is met is taken in part. So
    each source comes within one word of its target. Reruns agree; repeated
    rows count as documents of their own. A null source is a source.
    """
    sources = weighted_sources(documents, weights)
    total = F.sum("size").over(Window.partitionBy()) * float(share)
    filled = water_fill(sources.withColumn("_total", total), F.col("_total"), max_epochs)
    epochs = F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(F.lit(0.0))
    filled = filled.select(
        F.col("source").alias("_source"), F.col("size").alias("source_size"), "target",
        F.floor(epochs).alias("_whole"),
        F.round((epochs - F.floor(epochs)) * F.col("size")).cast("bigint").alias("_rest"))
    place = F.xxhash64("doc_id", F.lit(seed))
    dealt = documents.withColumn("_place", place).withColumn("_part", F.pmod("_place", F.lit(PARTS)))
    earlier = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (dealt.groupBy(F.col("source").alias("_source"), F.col("_part"))
             .agg(F.sum("size").alias("_size"))
             .withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
             .join(filled.withColumnRenamed("_source", "_s"), F.col("_source").eqNullSafe(F.col("_s")))
             .drop("_s", "_size").withColumnRenamed("_part", "_p"))
    within = (Window.partitionBy("source", "_part").orderBy("_place", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    met = F.col("_before") + F.coalesce(F.col("_within"), F.lit(0))
    further = F.greatest(F.lit(0), F.least(F.col("size"), F.col("_rest") - met))
    return (dealt.withColumn("_within", F.sum("size").over(within))
            .join(parts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_p")))
            .withColumn("taken", (F.col("_whole") * F.col("size") + further).cast("bigint"))
            .drop("_source", "_place", "_part", "_p", "_within", "_before", "_whole", "_rest"))


def repeated(mixed: DataFrame) -> DataFrame:
    """The documents as the mix takes them: a row for each repetition.

    ``mixed`` has ``size, taken`` as :func:`mix` gives them. Texts stay whole: a
    repetition of which the mix takes at least half is a row, any other isn't.
    So the document in which a source's target is met is taken or left,
    whichever comes nearer to the target.
    """
    copies = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies))).drop("_copy")
