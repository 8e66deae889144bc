"""Links quoted passages of messages to the messages they come from.

Mail and chat clients quote earlier messages on lines that start with ``>``,
once per level. A message is cut into runs of lines of one level; each quoted
run is normalised and hashed, as a whole and line by line, and joined to the
unquoted runs, paragraphs and lines of all messages of the same conversation.
The latest earlier message that holds the whole run or all of its lines is the
one replied to, so conversations can be ordered by replies and trained on
without the quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A line's quote marks: ``>`` up to any depth, spaces between them allowed.
QUOTE_MARKS = r"^(?:\x20?>)+\x20?"


def _normalised(lines: Column) -> Column:
    """Text of lines with white space and letter case evened out."""
    return F.lower(F.trim(F.regexp_replace(F.array_join(lines, " "), r"\s+", " ")))


def _runs(text: Column) -> Column:
    """Runs of lines of equal quote level: ``array<struct<level, lines>>``, blank lines left out."""
    lines = F.transform(F.split(text, "\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, QUOTE_MARKS, 0), " ", "")).alias("level"),
        F.regexp_replace(line, QUOTE_MARKS, "").alias("line")))
    lines = F.filter(lines, lambda x: F.trim(x["line"]) != "")
    # Where the level changes, a new run starts; a run is the slice up to the next start.
    starts = F.transform(F.array(lines), lambda all_lines: F.filter(
        F.sequence(F.lit(0), F.size(all_lines)), lambda i: (i == 0) | (i == F.size(all_lines))
        | (F.get(all_lines, i)["level"] != F.get(all_lines, i - 1)["level"])))[0]
    return F.transform(F.array(F.struct(lines.alias("l"), starts.alias("s"))), lambda x: F.transform(
        F.filter(F.arrays_zip(x["s"].alias("a"), F.slice(x["s"], 2, F.size(x["s"])).alias("b")),
                 lambda cut: cut["b"] > cut["a"]),
        lambda cut: F.struct(
            F.get(x["l"], cut["a"])["level"].alias("level"),
            F.transform(F.slice(x["l"], cut["a"] + 1, cut["b"] - cut["a"]),
                        lambda y: y["line"]).alias("lines"))))[0]


def _hashes(passages: Column) -> Column:
    """A hash of each passage, given as an array of its lines."""
    return F.transform(passages, lambda lines: F.xxhash64(_normalised(lines)))


def _single(lines: Column) -> Column:
    return F.transform(lines, lambda line: F.array(line))


def link_quotations(messages: DataFrame) -> DataFrame:
    """One row per message: its own text, and the message it replies to.

    ``messages`` has ``conv_id, turn, role, text``; other columns are ignored.
    Returns ``conv_id, turn, role, text`` without quoted lines, ``reply_to``
    (the turn that its outermost quote comes from: the latest earlier turn
    with that passage or, in any place, with each of its lines; null if it
    quotes nothing known), ``n_quotes`` (quoted
    passages at any level) and ``n_linked`` (those found in earlier turns). A
    message without quotes keeps its text unchanged; null texts stay null.
    Messages with a null ``conv_id`` or ``turn`` are kept and linked to nothing.
    Repeated messages are linked alike.
    """
    # Different messages may share a turn, so each is known by a hash of its text too.
    runs = messages.select("conv_id", "turn", "role", "text", F.xxhash64("text").alias("_message")).withColumn(
        "_runs", _runs(F.col("text")))
    runs = runs.withColumn("_quotes", F.filter("_runs", lambda r: r["level"] > 0))
    own = F.filter("_runs", lambda r: r["level"] == 0)
    # A quote may be a run, a paragraph (its lines broken anew) or any lines of a message.
    own_lines = F.flatten(F.transform(own, lambda r: r["lines"]))
    paragraphs = F.split(F.regexp_replace("text", "(?m)" + QUOTE_MARKS + ".*", ""), r"\n\s*\n")
    written = (runs.filter(F.col("conv_id").isNotNull() & F.col("turn").isNotNull())
               .select("conv_id", F.col("turn").alias("_source"), F.array_distinct(_hashes(F.concat(
                   F.transform(own, lambda r: r["lines"]), _single(paragraphs), _single(own_lines)))).alias("_held"))
               .distinct())
    # The longest line is looked up first, since few messages share it; then the others are.
    longest_first = F.transform(F.array_sort(F.transform("r.lines", lambda line: F.struct(
        (-F.length(line)).alias("n"), line.alias("line")))), lambda x: x["line"])
    quoted = (runs.filter(F.size("_quotes") > 0)
              .select("conv_id", "turn", "_message", F.explode("_quotes").alias("r"))
              .select("conv_id", "turn", "_message", F.col("r.level").alias("_level"),
                      F.xxhash64(_normalised(F.col("r.lines"))).alias("_passage"),
                      _hashes(_single(longest_first)).alias("_lines"))
              .withColumn("_parts", F.explode(F.array(F.array("_passage"), F.array_distinct("_lines"))))
              .drop("_lines").withColumn("_key", F.get("_parts", F.lit(0))).distinct())
    links = (quoted.join(written.select("conv_id", "_source", F.explode("_held").alias("_key")), ["conv_id", "_key"])
             .filter(F.col("_source") < F.col("turn"))
             .join(written, ["conv_id", "_source"])
             .filter(F.size(F.array_except("_parts", "_held")) == 0)
             .groupBy("conv_id", "turn", "_message", "_level", "_passage").agg(F.max("_source").alias("_source"))
             .groupBy("conv_id", "turn", "_message").agg(
                 F.max(F.when(F.col("_level") == 1, F.col("_source"))).alias("reply_to"),
                 F.count(F.lit(1)).alias("_linked")))
    text = F.when(F.size("_quotes") > 0, F.array_join(F.flatten(F.transform(
        own, lambda r: r["lines"])), "\n")).otherwise(F.col("text"))
    return runs.join(links, ["conv_id", "turn", "_message"], "left").select(
        "conv_id", "turn", "role", text.alias("text"), "reply_to",
        F.coalesce(F.size("_quotes"), F.lit(0)).cast("bigint").alias("n_quotes"),
        F.coalesce("_linked", F.lit(0)).cast("bigint").alias("n_linked"))


def reply_order(linked: DataFrame) -> DataFrame:
    """Adds ``position``: where a message stands in its conversation, read by replies.

    A message is placed by the turn it replies to (its own turn where it
    replies to none), then by turn. Positions start at 1; messages without a
    conversation have none.
    """
    after = F.coalesce("reply_to", "turn")
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("text", "turn"))
    order = Window.partitionBy("conv_id", alone).orderBy(after, "turn", "text")
    return linked.withColumn("position", F.when(F.col("conv_id").isNotNull(),
                                                F.row_number().over(order)))
