"""Routing readings: threshold tags, tag sets, side outputs and merged streams.

A routed reading carries its branch as a column (a tag or a tag array);
each output is then one filter, so several outputs come from one pass over
the input instead of one pass per output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.readings import has_number
from telemetra.functions.text import java_double_text, record_text


def threshold_tag(temp: Column, threshold: float, above: str = "high",
                  below: str = "low") -> Column:
    """``above`` when strictly greater than ``threshold``, else ``below``."""
    return F.when(temp > F.lit(threshold), F.lit(above)).otherwise(F.lit(below))


def split_by_threshold(df: DataFrame, threshold: float = 100.0, temp: str = "temperature") -> DataFrame:
    """Tag each reading with a number ``high`` or ``low``."""
    return df.filter(has_number(F.col(temp))).withColumn("tag", threshold_tag(F.col(temp), threshold))


def tag_set(temp: Column, id_col: Column, threshold: float, named_sensor: str) -> Column:
    """Sorted distinct tags: ``high``/``low`` at ``threshold``, ``first`` for one sensor."""
    tags = F.array(threshold_tag(temp, threshold),
                   F.when(id_col == F.lit(named_sensor), F.lit("first")))
    return F.array_sort(F.array_distinct(F.array_compact(tags)))


def tag_readings(df: DataFrame, threshold: float = 30.0,
                 named_sensor: str = "sensor_000_00001") -> DataFrame:
    """Readings with an id and a number temperature, with their tag set."""
    return (df.filter(F.col("id").isNotNull() & has_number(F.col("temperature")))
              .withColumn("tags", tag_set(F.col("temperature"), F.col("id"), threshold, named_sensor)))


def select_tags(tagged: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Readings carrying any wanted tag, each reading once."""
    wanted_col = F.array(*[F.lit(t) for t in wanted])
    return tagged.filter(F.arrays_overlap(F.col("tags"), wanted_col))


def route_side_output(df: DataFrame, threshold: float = 30.0, main: str = "main",
                      side: str = "low") -> DataFrame:
    """Add ``output``: ``main`` above the threshold, the side output otherwise."""
    return (df.filter(has_number(F.col("temperature")))
              .withColumn("output", threshold_tag(F.col("temperature"), threshold, main, side)))


def side_output(routed: DataFrame, name: str, as_tuple: bool = False) -> DataFrame:
    """One output of :func:`route_side_output`; the side output carries a tuple."""
    out = routed.filter(F.col("output") == name)
    if as_tuple:
        return out.select("seq", F.struct("id", "ts", "temperature").alias("reading"))
    return out.select("seq", "id", "ts", "temperature")


def status_lines(df: DataFrame, threshold: float = 30.0) -> DataFrame:
    """``<id> <temperature> warning`` above the threshold, ``... health`` otherwise.

    The two sides of the merged stream are projections of one input, so the
    merge is a single select rather than a union of two scans.
    """
    rows = df.filter(F.col("id").isNotNull() & has_number(F.col("temperature")))
    status = threshold_tag(F.col("temperature"), threshold, "warning", "health")
    line = F.concat(F.col("id"), F.lit(" "), java_double_text(F.col("temperature")),
                    F.lit(" "), status)
    return rows.select("seq", line.alias("line"))


def connect_values(first: DataFrame, first_col: str, second: DataFrame, second_col: str) -> DataFrame:
    """Merge two differently typed inputs into one string stream (multiset union)."""
    a = first.select(F.col(first_col).cast("string").alias("value")).filter(F.col("value").isNotNull())
    b = second.select(F.col(second_col).cast("string").alias("value")).filter(F.col("value").isNotNull())
    return a.unionByName(b)


#: Branches of the labelled display: the reading's tags plus ``all``.
BRANCHES = ("high", "low", "all", "first")


def labelled_lines(tagged: DataFrame, branches: Sequence[str] = BRANCHES) -> DataFrame:
    """One ``label> Sensor(...)`` line per reading and branch it belongs to.

    ``all`` holds every reading tagged high or low.
    """
    has = {b: F.array_contains(F.col("tags"), b) for b in ("high", "low", "first")}
    member = {"high": has["high"], "low": has["low"], "first": has["first"],
              "all": has["high"] | has["low"]}
    labels = F.array_compact(F.array(*[F.when(member[b], F.lit(b)) for b in branches]))
    # Rendered before the explode, so once per reading and not once per branch.
    rendered = tagged.withColumn("_record", record_text(F.col("id"), F.col("ts"), F.col("temperature")))
    exploded = rendered.select("seq", "_record", F.explode(labels).alias("label"))
    return exploded.select("seq", "label", F.concat("label", F.lit("> "), "_record").alias("line"))


def union_streams(*frames: DataFrame) -> DataFrame:
    """Same-type union keeping duplicates."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
