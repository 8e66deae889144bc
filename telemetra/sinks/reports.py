"""Per-tag report files under a run-date folder.

A report "file" is a folder ``<out>/<run_date>/<column>=<name>/`` of part
files, written by one partitioned write, so the report holding every row
is spread over all tasks instead of one. Overwriting replaces only the
reports written (dynamic partition overwrite); a listed tag without rows
still gets an empty report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.sinks.files import read_lines, write_lines


def _empty_reports(spark: SparkSession, base: str, column: str, names: Sequence[str]) -> None:
    """Create each named report as a folder holding one empty part file."""
    if not names:
        return
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for name in names:
        folder = jvm.org.apache.hadoop.fs.Path(f"{base}/{column}={name}")
        fs = folder.getFileSystem(conf)
        fs.mkdirs(folder)
        fs.create(jvm.org.apache.hadoop.fs.Path(folder, "part-00000.txt"), True).close()


def fanout_rows(records: DataFrame, tags: DataFrame, all_name: str = "86") -> DataFrame:
    """Every record under ``<all_name>.txt``, plus under ``<tag>.txt`` when its id equals a tag.

    ``records`` has ``id`` and the rendered ``line``; ``tags`` has ``tag``. A
    record is rendered once and repeated for its second file.
    """
    listed = tags.select(F.col("tag").alias("_tag")).distinct()
    names = F.array_compact(F.array(F.lit(f"{all_name}.txt"), F.concat(F.col("_tag"), F.lit(".txt"))))
    return (records.join(listed, F.col("id") == F.col("_tag"), "left")
            .withColumn("file", F.explode(names)).drop("_tag"))


def write_fanout(records: DataFrame, tags: DataFrame, base: str, all_name: str = "86",
                 line_sep: str = "\n") -> None:
    """Write the report files of :func:`fanout_rows` under ``base``, replacing them."""
    spark = records.sparkSession
    rows = fanout_rows(records, tags, all_name)
    write_lines(rows, "line", base, mode="overwrite", line_sep=line_sep, partition_by=["file"])
    # Tags are matched first, so the list of filled reports is no longer than that of tags.
    listed = tags.select("tag").distinct()
    filled = records.select(F.col("id").alias("tag")).join(listed, "tag", "left_semi").distinct()
    empty = listed.join(filled, "tag", "left_anti").filter(F.col("tag").isNotNull())
    _empty_reports(spark, base, "file", [f"{r.tag}.txt" for r in empty.toLocalIterator()])


def rule_records(readings: DataFrame, rules: DataFrame, render) -> DataFrame:
    """Readings joined to the rule with their tag; ``render(field_delimiter)`` makes the record."""
    table = rules.select("tag", "row_delimiter", "field_delimiter")
    joined = readings.join(table, readings["id"] == table["tag"], "inner")
    return joined.withColumn("record", render(F.col("field_delimiter")))


def write_by_rule(records: DataFrame, base: str) -> list[str]:
    """Write each tag's records with its rule's row delimiter; returns the delimiters used.

    One partitioned write per distinct row delimiter (a text writer has one
    line separator), each replacing only its own tags' reports.
    """
    delimiters = [r.row_delimiter for r in records.select("row_delimiter").distinct().collect()]
    for delimiter in delimiters:
        part = records.filter(F.col("row_delimiter") == delimiter)
        write_lines(part, "record", base, mode="overwrite", line_sep=delimiter, partition_by=["tag"])
    return delimiters


def read_by_rule(spark: SparkSession, base: str, rules: DataFrame, delimiters: Sequence[str]) -> DataFrame:
    """Read each tag's report back with its own row delimiter."""
    out = None
    for delimiter in delimiters:
        tags = rules.filter(F.col("row_delimiter") == delimiter).select("tag")
        part = read_lines(spark, base, delimiter, ["tag"]).join(tags, "tag", "left_semi")
        out = part if out is None else out.unionByName(part)
    return out
