"""Measures of whole texts as Spark SQL expressions, compiled or evaluated in the JVM.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
#: Words in the windows whose repetition is counted.
WINDOW = 5


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where lambdas inside use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("bigint")


def symbol_count(text: Column) -> Column:
    """How many characters of a text are one of ``SYMBOLS``."""
    rest = text
    for symbol in SYMBOLS:
        rest = F.replace(rest, F.lit(symbol), F.lit(""))
    return F.coalesce(F.octet_length(text) - F.octet_length(rest), F.lit(0)).cast("bigint")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"),
                     lambda line: F.length(F.btrim(line, F.lit(" \t\x0b\f\r"))) > 0)
    return bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint")


def repeated_words(word_array: Column) -> Column:
    """Words covered by windows of ``WINDOW`` words that occur at least twice in the array.

    ``word_array`` must be a column or a lambda's variable, since it is read for each word.
    Windows are compared by 64-bit hashes. Texts without a repeated window,
    by far the most, end after one pass.
    """
    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = bound(placed, lambda p: F.array_sort(F.transform(F.filter(
            F.transform(p, lambda x, k: F.struct(x["i"].alias("i"), (
                (F.get(p, k - 1)["h"] == x["h"]) | (F.get(p, k + 1)["h"] == x["h"])).alias("twice"))),
            lambda x: x["twice"]), lambda x: x["i"])))
        # Each window adds the words up to the next repeated window's start, at most its own length.
        return bound(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, k: F.least(
                F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - x, F.lit(WINDOW)))),
            F.lit(0), lambda total, x: total + x))

    # The last windows are cut short by the text's end. Each has a length of its own,
    # so none of them equals another window.
    windows = F.transform(word_array, lambda _, i: F.xxhash64(
        *[F.get(word_array, i + k if k else i) for k in range(WINDOW)]))
    return bound(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w))).cast("bigint")
