"""Word counts over text lines, batch and running.

Tokens come from splitting a line at single U+0020 spaces (trailing empty
tokens dropped); they keep case, punctuation and Unicode form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions.tokens import is_blank, split_tokens
from telemetra.operators import carry as C

#: Default block width over line ids for running counts.
LINE_BLOCK = 1 << 16


def tokenize(df: DataFrame, line_id: str = "line_id", value: str = "value") -> DataFrame:
    """One row per token: ``line_id, position`` (1-based) and ``word``."""
    exploded = df.select(line_id, F.posexplode(split_tokens(F.col(value))).alias("_pos", "word"))
    return exploded.select(line_id, (F.col("_pos") + 1).cast("int").alias("position"), "word")


def word_counts(df: DataFrame, value: str = "value", drop_blank: bool = False) -> DataFrame:
    """Occurrences of every distinct token; blank tokens optionally dropped."""
    words = df.select(F.explode(split_tokens(F.col(value))).alias("word"))
    if drop_blank:
        words = words.filter(~is_blank(F.col("word")))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_counts(df: DataFrame, line_id: str = "line_id", value: str = "value",
                        width: int = LINE_BLOCK) -> DataFrame:
    """For every non-blank token in line order, the count of that word so far.

    Blocks of line ids bound each (word, block) group, so the most common
    word is spread over as many tasks as there are blocks.
    """
    tokens = tokenize(df, line_id, value).filter(~is_blank(F.col("word")))
    tokens = C.with_block(tokens, line_id, width)
    tokens = C.attach_carry(tokens, ["word"], [C.Carry("_c_n", F.count(F.lit(1)), C.PREV_SUM)])
    local = F.row_number().over(C.block_window(["word"], [line_id, "position"]))
    return tokens.select(line_id, "position", "word",
                         (F.coalesce(F.col("_c_n"), F.lit(0)) + local).cast("bigint").alias("running_count"))
