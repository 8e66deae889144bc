"""Word-count jobs over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.operators import wordcount
from telemetra.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token's count, the empty token included."""
    return wordcount.word_counts(_lines(spark, data_dir))


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final counts of non-blank tokens (the batch form of the streaming job)."""
    return wordcount.word_counts(_lines(spark, data_dir), drop_blank=True)


def rolling_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of each non-blank token in line order."""
    return wordcount.running_word_counts(_lines(spark, data_dir))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token with its 1-based position in the line."""
    return wordcount.tokenize(_lines(spark, data_dir))


_TOKENS_SQL = """tokens AS (
  SELECT line_id, unnest(toks) AS word, generate_subscripts(toks, 1) AS position
  FROM (SELECT line_id, CASE WHEN value = '' THEN ['']
          WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
          ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS toks
        FROM text_lines))"""

#: Whitespace a blank token may consist of (Java's isWhitespace set).
_BLANK_SQL = ("regexp_full_match(word, '[ \\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x{1680}\\x{2000}-\\x{2006}"
              "\\x{2008}-\\x{200A}\\x{2028}\\x{2029}\\x{205F}\\x{3000}]*')")

BATCH_WORD_COUNT_SQL = f"WITH {_TOKENS_SQL} SELECT word, count(*)::BIGINT AS count FROM tokens GROUP BY word"

STREAM_WORD_COUNT_SQL = (f"WITH {_TOKENS_SQL} SELECT word, count(*)::BIGINT AS count FROM tokens "
                         f"WHERE NOT {_BLANK_SQL} GROUP BY word")

ROLLING_WORD_COUNT_SQL = f"""WITH {_TOKENS_SQL}
SELECT line_id, position::INTEGER AS position, word,
  (row_number() OVER (PARTITION BY word ORDER BY line_id, position))::BIGINT AS running_count
FROM tokens WHERE NOT {_BLANK_SQL}"""

TOKENIZE_LINES_SQL = f"WITH {_TOKENS_SQL} SELECT line_id, position::INTEGER AS position, word FROM tokens"
