"""Text files with exact bytes, and reading them back.

``write.csv`` quotes and trims; these writers render each record to one
string column and write it with the text writer, so the bytes are exactly
the rendered record followed by the line separator (also after the last
record). Output is a folder of part files, one per task; a single file is
opt-in because it forces the whole output through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.session import new_output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, computed once and kept under the checkpoint root for all that reads them."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_lines(df: DataFrame, line: str, path: str, mode: str = "overwrite",
                line_sep: str = "\n", partition_by: Sequence[str] = (),
                single_file: bool = False, charset: str = "UTF-8") -> None:
    """Write column ``line`` as text, one record per line, optionally partitioned.

    A character that ``charset`` lacks is an error, never replaced. The
    charset must write the line separator as the same single bytes as ASCII does.

    With ``partition_by`` and overwrite, only the partitions written are
    replaced (dynamic partition overwrite).
    """
    # The text writer writes a string's bytes as they are, so a string made of encoded bytes keeps them.
    text = F.col(line) if charset == "UTF-8" else F.encode(line, charset).cast("string")
    out = df.select(*partition_by, text.alias("value"))
    if single_file:
        out = out.coalesce(1)
    elif partition_by:
        # Cluster rows by output folder so each task writes few folders;
        # adaptive execution splits a hot folder and merges small ones.
        out = out.hint("rebalance", *partition_by)
    writer = out.write.mode(mode).option("lineSep", line_sep)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.text(path)


def read_lines(spark: SparkSession, path: str, line_sep: str | None = None,
               partition_cols: Sequence[str] = ()) -> DataFrame:
    """Read text files back as ``*partition_cols, value``; partition values stay strings."""
    schema = ", ".join(["value string", *[f"`{c}` string" for c in partition_cols]])
    reader = spark.read.schema(schema)
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path).select(*partition_cols, "value")


def _digest(df: DataFrame, group: Sequence[str], line: str) -> DataFrame:
    """Per group: line count and an order-free checksum of the lines.

    The checksum is a sum of 64-bit line hashes held as a decimal, so it
    cannot overflow; both aggregates combine map-side.
    """
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.xxhash64(F.col(line)).cast("decimal(38,0)")).alias("_h"))


def confirm_written(expected: DataFrame, written: DataFrame, group: Sequence[str],
                    line: str = "line") -> DataFrame:
    """The expected rows, once the written lines are known to match them.

    ``expected`` has ``*group, line`` and any other columns (such as the
    arrival position a line came from); ``written`` is the read-back with
    ``*group, value``. Each group (one output file or folder) is compared by
    line count and a checksum of its lines as a multiset, so the check costs
    two aggregations whatever the skew, and no line is ever paired with
    another. A missing, extra or altered line raises ``ValueError`` with the
    group and both counts.
    """
    want = _digest(expected, group, line).withColumns({"_n_got": F.lit(0), "_h_got": F.lit(0)})
    got = _digest(written.withColumnRenamed("value", line), group, line).select(
        *group, F.lit(0).alias("_n"), F.lit(0).alias("_h"),
        F.col("_n").alias("_n_got"), F.col("_h").alias("_h_got"))
    sums = want.unionByName(got).groupBy(*group).agg(
        *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("_n", "_h", "_n_got", "_h_got")])
    wrong = sums.filter((F.col("_n") != F.col("_n_got")) | (F.col("_h") != F.col("_h_got"))).first()
    if wrong:
        where = ", ".join(f"{c}={wrong[c]}" for c in group) or "the output"
        raise ValueError(f"written lines differ in {where}: {wrong['_n']} expected, {wrong['_n_got']} found")
    return expected
