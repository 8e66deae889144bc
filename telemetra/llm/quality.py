"""Quality rules whose cutoffs carry a statistical guarantee.

Each rule measures one kind of junk as a share of the text: symbols, shouted
words, repeated lines, repeated passages. A document's *severity* is its worst
share, each in units of the share at which that kind becomes suspect. For each
stratum (such as a language) a cutoff on the severity is chosen from a fixed
grid with labelled documents that nothing was fitted to: a cutoff qualifies
only if an exact binomial test shows that it rejects at most a set share of
good documents. The tests of all cutoffs and strata together err with a set
probability at most (Bonferroni). Of the qualifying cutoffs, the one that best
parts bad from good documents is taken; a stratum without one rejects nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.staging import staged
from telemetra.llm.text_measures import (bound, duplicate_lines, repeated_words, symbol_count,
                                         words)

#: Severities at which documents may be cut off, from lenient to strict.
CUTOFFS = (4.0, 2.0, 1.0, 0.5, 0.25)
#: Good documents of a stratum that may be rejected, and the chance that any stratum exceeds it.
MAX_FALSE_REJECTION = 0.05
ERROR_PROBABILITY = 0.05

#: Shares at which each kind of junk becomes suspect.
SUSPECT_SYMBOLS = 0.05
SUSPECT_SHOUTING = 0.25
SUSPECT_LINES = 0.30
SUSPECT_REPETITION = 0.20


def with_measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds the measures of each text.

    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` (bigint),
    ``severity`` (double) and ``base_failed``: fewer than ten words, or over a
    fifth of them in repeated windows. Null and empty texts have no words.
    """
    column = F.col(text)
    found = documents.withColumn("_measures", bound(words(column), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words"))))
    found = found.withColumns({
        "n_words": F.col("_measures.n_words"), "word_chars": F.col("_measures.word_chars"),
        "n_symbols": symbol_count(column), "n_dup_lines": duplicate_lines(column),
        "n_repeat_words": F.col("_measures.n_repeat_words"),
        "_shouted": F.coalesce(F.regexp_count(column, F.lit(r"\p{Lu}{2,}")), F.lit(0)),
        "_lines": F.size(F.split(F.coalesce(column, F.lit("")), "\n"))})
    # An empty text has zero in every share.
    word_total, char_total = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    severity = F.greatest(
        F.col("n_symbols") / char_total / SUSPECT_SYMBOLS,
        F.col("_shouted") / word_total / SUSPECT_SHOUTING,
        F.col("n_dup_lines") / F.col("_lines") / SUSPECT_LINES,
        F.col("n_repeat_words") / word_total / SUSPECT_REPETITION)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.withColumns({"severity": severity, "base_failed": failed}).drop(
        "_measures", "_shouted", "_lines")


def _log_gamma(z: Column) -> Column:
    """Logarithm of the gamma function for z >= 1: Stirling's series at z + 10."""
    x = z + 10
    series = ((x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi)
              + 1 / (12 * x) - 1 / (360 * F.pow(x, F.lit(3))) + 1 / (1260 * F.pow(x, F.lit(5))))
    shift = F.log(z)
    for k in range(1, 10):
        shift = shift + F.log(z + k)
    return series - shift


def binomial_tail(successes: Column, trials: Column, chance: float) -> Column:
    """Exact probability of at most ``successes`` in ``trials`` of the given chance.

    One is returned from the expected number of successes on, where the tail
    is about a half or more. Below it, terms fall off from the largest, so
    those more than 40 standard deviations away are zero as doubles.
    """
    x, n = successes.cast("double"), trials.cast("double")
    largest = F.exp(_log_gamma(n + 1) - _log_gamma(x + 1) - _log_gamma(n - x + 1)
                    + x * math.log(chance) + (n - x) * math.log1p(-chance))
    reach = F.least(x, 40 * F.sqrt(n * chance * (1 - chance)) + 40).cast("int")
    total = bound(F.struct(x.alias("x"), n.alias("n"), largest.alias("t")), lambda s: F.aggregate(
        F.sequence(F.lit(0), reach),
        F.struct(F.lit(0.0).alias("sum"), s["t"].alias("term")),
        lambda acc, i: F.struct(
            (acc["sum"] + acc["term"]).alias("sum"),
            (acc["term"] * (s["x"] - i) / (s["n"] - s["x"] + i + 1)
             * ((1 - chance) / chance)).alias("term")),
        lambda acc: acc["sum"]))
    return F.when(x >= n * chance, F.lit(1.0)).otherwise(total)


def certified_cutoffs(labelled: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION,
                      error_probability: float = ERROR_PROBABILITY) -> DataFrame:
    """One row per stratum with its ``cutoff``, null where no cutoff qualifies.

    ``labelled`` has ``stratum, severity, good`` (boolean) for documents that
    the rules above would look at; rows with a null label are ignored.
    """
    tested = labelled.filter(F.col("good").isNotNull()).withColumn(
        "cutoff", F.explode(F.array(*map(F.lit, CUTOFFS))))
    rejected = F.col("severity") > F.col("cutoff")
    counts = tested.groupBy("stratum", "cutoff").agg(
        F.count_if("good").alias("good"), F.count_if(F.col("good") & rejected).alias("good_rejected"),
        F.count_if(~F.col("good")).alias("bad"), F.count_if(~F.col("good") & rejected).alias("bad_rejected"))
    strata = counts.agg(F.count_distinct(F.struct("stratum")).alias("strata"))
    allowed = error_probability / (F.col("strata") * len(CUTOFFS))
    qualifies = binomial_tail(F.col("good_rejected"), F.col("good"), max_false_rejection) <= allowed
    gain = (F.col("bad_rejected") / F.greatest("bad", F.lit(1))
            - F.col("good_rejected") / F.greatest("good", F.lit(1)))
    # The one row of ``strata`` joins every count; equal gains go to the lenient cutoff.
    return counts.crossJoin(F.broadcast(strata)).groupBy("stratum").agg(
        F.max(F.when(qualifies, F.struct(gain.alias("gain"), "cutoff")))["cutoff"].alias("cutoff"))


def judge(documents: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Adds the measures of every document and ``kept``.

    ``documents`` has ``doc_id, text`` and the stratum column, ``labels`` has
    ``doc_id, quality`` (1 good, 0 bad). All labelled documents test the
    cutoffs, so a stratum's cutoff doesn't depend on the size of the others.
    Documents with a null stratum form one of their own. Repeated documents
    are judged alike. Without labels, only the base rules reject.
    """
    known = labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", (F.col("quality") == 1).alias("good"))
    # Measured once, for the cutoffs and for the judgement.
    measured = staged(with_measures(documents), "measured")
    labelled = measured.filter(~F.col("base_failed")).select(
        "doc_id", F.col(stratum).alias("stratum"), "severity").join(known, "doc_id")
    # Written first, so that its size is known where it joins the texts.
    cutoffs = staged(certified_cutoffs(labelled).select(
        F.col("stratum").alias("_stratum"), F.col("cutoff").alias("_cutoff")), "cutoffs")
    judged = measured.join(cutoffs, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    kept = ~F.col("base_failed") & ~F.coalesce(F.col("severity") > F.col("_cutoff"), F.lit(False))
    return judged.withColumn("kept", kept).drop("_stratum", "_cutoff")
