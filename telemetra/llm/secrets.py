"""Secrets in texts: known shapes, and strings that look random.

Known shapes are found by patterns. Other long strings are judged by two
Markov models of characters, one of random strings and one of ordinary words
and identifiers: a string whose log-likelihood ratio is high enough is taken
for a secret. Both models are counts of character pairs in labelled samples.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.text_measures import bound, words

#: A credential assigned to a name; its value is the second group.
ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)")
MIN_VALUE = 12
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEX_STRING = "[0-9a-f]{16,}"
#: Strings that the character models judge.
CANDIDATE = "[A-Za-z0-9+/_=-]{16,}"
KINDS = ("assign", "access", "hex", "random")

#: Log-likelihood ratio from which a string counts as random: odds of e^12 to one.
MIN_LOG_RATIO = 12.0
#: Weight of a character's own chance against what follows the one before it.
PAIR_PRIOR = 5.0
#: Share of a character's own chance that is the same for all characters.
EVEN_SHARE = 0.01
#: Dates and times as names of files and folders have them.
STAMPS = ("_yyyyMMdd_HHmmss", "/yyyy/MM/dd/", "-yyyy-MM-dd-HH-mm-ss", "yyyyMMddHHmmssSSS")
#: Characters that ordinary texts draw lines with.
RULES = "-=_/+"
#: Documents that labelled samples are drawn from, about.
SAMPLE_DOCUMENTS = 5_000


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches from left to right: ``array<struct<kind, start, end, value>>`` in code points."""
    order = F.lit(KINDS.index(kind))
    # A match starts after all text between earlier matches and those matches themselves.
    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("m"),
                     F.split(text, pattern, -1).alias("gaps"))
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    found = bound(parts, lambda p: F.aggregate(
        p["m"], F.struct(F.lit(0).alias("at"), F.lit(0).alias("n"), empty.alias("out")),
        lambda acc, m: F.struct(
            (acc["at"] + F.length(F.get(p["gaps"], acc["n"])) + F.length(m)).alias("at"),
            (acc["n"] + 1).alias("n"),
            F.array_append(acc["out"], F.struct(
                (acc["at"] + F.length(F.get(p["gaps"], acc["n"]))).alias("start"), order.alias("kind"),
                (acc["at"] + F.length(F.get(p["gaps"], acc["n"])) + F.length(m)).alias("end"),
                m.alias("value"))).alias("out")),
        lambda acc: acc["out"]))
    return F.when(F.rlike(text, F.lit(pattern)), found).otherwise(empty)


def known_secrets(text: Column) -> Column:
    """Secrets of known shape, ordered by start; matches of one kind never overlap."""
    assigned = F.filter(_matches(text, ASSIGNMENT, "assign"), lambda x: F.length(
        F.regexp_extract(x["value"], ASSIGNMENT, 2)) >= MIN_VALUE)
    found = F.concat(assigned, _matches(text, ACCESS_KEY, "access"), _matches(text, HEX_STRING, "hex"))
    return F.coalesce(F.array_sort(found), F.array().cast(
        "array<struct<start:int,kind:int,end:int,value:string>>"))


def _blanked(text: Column, spans: Column) -> Column:
    """``text`` with a space for each character inside ``spans``, which are ordered by start."""
    return F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]),
                     F.repeat(F.lit(" "), s["end"] - F.greatest(acc["at"], s["start"]))).alias("out")),
        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))


def _remains(candidate: Column, known: Column) -> Column:
    """The pieces of a match that lie outside known secrets, as matches of their own."""
    start, end = candidate["start"], candidate["end"]
    inside = F.transform(
        F.filter(known, lambda k: (k["start"] < end) & (start < k["end"])),
        lambda k: F.struct((F.greatest(k["start"], start) - start).alias("start"),
                           (F.least(k["end"], end) - start).alias("end")))
    pieces = bound(_blanked(candidate["value"], inside), lambda rest: _matches(rest, r"[^\x20]+", "random"))
    return F.when(F.exists(known, lambda k: (k["start"] < end) & (start < k["end"])), F.transform(
        pieces, lambda x: F.struct((x["start"] + start).alias("start"), x["kind"].alias("kind"),
                                   (x["end"] + start).alias("end"), x["value"].alias("value")))
    ).otherwise(F.array(candidate))


def _stamps_and_rules(seed: Column) -> Column:
    """Ordinary strings that prose has few of: a time picked by ``seed`` in several forms, and drawn lines."""
    at = F.timestamp_seconds(F.pmod(F.xxhash64(seed, F.lit("stamp")), F.lit(1 << 31)))
    return F.array(*[F.date_format(at, form) for form in STAMPS], *[F.lit(mark * 16) for mark in RULES])


def labelled_samples(documents: DataFrame, max_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``value, is_random`` from about ``max_documents`` documents, picked by a hash of their ids.

    Values of known secrets are the random strings. The ordinary ones are all
    words of the same texts outside those secrets, and times and drawn lines made
    for each document: without them, digits would speak for a secret.
    """
    share = min(1.0, max_documents / max(1, documents.count()))
    picked = documents.filter(
        F.pmod(F.xxhash64("doc_id", F.lit("secrets")), F.lit(1 << 30)) < int(share * (1 << 30)))
    picked = picked.select("doc_id", "text", known_secrets(F.col("text")).alias("known"))
    secret = F.transform("known", lambda x: F.struct(
        F.when(x["kind"] == 0, F.regexp_extract(x["value"], ASSIGNMENT, 2))
        .otherwise(x["value"]).alias("value"), F.lit(True).alias("is_random")))
    ordinary = F.transform(F.concat(words(_blanked(F.col("text"), F.col("known"))),
                                    _stamps_and_rules(F.col("doc_id"))),
                           lambda w: F.struct(w.alias("value"), F.lit(False).alias("is_random")))
    return picked.select(F.inline(F.concat(secret, ordinary)))


def _codes(value: Column) -> Column:
    return F.transform(F.split(value, ""), lambda c: F.least(F.ascii(c), F.lit(127)))


def log_ratios(samples: DataFrame) -> DataFrame:
    """One row with ``ratios``: for each pair of ASCII characters, the log ratio of its chances.

    A pair's chance is that of its second character after its first, in random
    strings over ordinary ones. Few pairs are seen often, so a chance leans on
    that of the second character alone, and that on an even chance: a character
    that neither kind has tells nothing, however many samples each has. The
    table has 128 x 128 entries whatever the number of samples.
    """
    codes = samples.filter(F.length("value") > 1).select("is_random", _codes(F.col("value")).alias("c"))
    pairs = codes.select("is_random", F.explode(F.zip_with(
        F.slice("c", F.lit(1), F.size("c") - 1), F.slice("c", F.lit(2), F.size("c") - 1),
        lambda a, b: a * 128 + b)).alias("pair"))
    counts = pairs.groupBy("pair").agg(F.count_if("is_random").alias("random"),
                                       F.count_if(~F.col("is_random")).alias("ordinary"))
    every = samples.sparkSession.range(128 * 128).select(F.col("id").cast("int").alias("pair"))
    first, second = F.floor(F.col("pair") / 128), F.col("pair") % 128

    def chance(kind: str) -> Column:
        seen = F.col(kind)
        alone = ((1 - EVEN_SHARE) * F.sum(seen).over(Window.partitionBy(second))
                 / F.greatest(F.sum(seen).over(Window.partitionBy()), F.lit(1)) + EVEN_SHARE / 128)
        return (seen + PAIR_PRIOR * alone) / (F.sum(seen).over(Window.partitionBy(first)) + PAIR_PRIOR)

    ratio = F.log(chance("random")) - F.log(chance("ordinary"))
    return (every.join(counts, "pair", "left").na.fill(0, ["random", "ordinary"])
            .select("pair", ratio.alias("ratio"))
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("pair", "ratio"))),
                             lambda x: x["ratio"]).alias("ratios")))


def log_ratio(value: Column, ratios: Column) -> Column:
    """Log-likelihood ratio of a string: random over ordinary."""
    return bound(_codes(value), lambda c: F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size(c) - 1, F.lit(1))), F.lit(0.0),
        lambda total, i: total + F.coalesce(
            F.get(ratios, F.get(c, i - 1) * 128 + F.get(c, i)), F.lit(0.0))))


def find_secrets(documents: DataFrame, samples: DataFrame,
                 min_log_ratio: float = MIN_LOG_RATIO) -> DataFrame:
    """Adds ``secrets``: ``array<struct<kind, start, end>>``, ordered by start, then kind.

    Positions are code points, ends exclusive. Known shapes are all kept;
    what other long strings hold outside of them is added where it looks
    random. ``samples`` has ``value, is_random``; without any, no string counts
    as random. Null and empty texts have no secrets.
    """
    text = F.col("text")
    # One row with a table of fixed size.
    scored = documents.crossJoin(F.broadcast(log_ratios(samples).withColumnRenamed("ratios", "_ratios")))

    def random_strings(known: Column) -> Column:
        pieces = F.flatten(F.transform(_matches(text, CANDIDATE, "random"), lambda x: _remains(x, known)))
        return F.filter(pieces, lambda x: log_ratio(x["value"], F.col("_ratios")) >= min_log_ratio)

    found = bound(known_secrets(text), lambda known: F.array_sort(F.concat(
        known, F.coalesce(random_strings(known), F.slice(known, 1, 0)))))
    named = F.transform(found, lambda x: F.struct(
        F.get(F.array(*map(F.lit, KINDS)), x["kind"]).alias("kind"), x["start"].alias("start"),
        x["end"].alias("end")))
    return scored.withColumn("secrets", named).drop("_ratios")


def redacted(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """``text`` with each secret replaced by ``mark``; overlapping ones by a single mark."""
    done = F.aggregate(
        secrets, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.when(s["start"] >= acc["at"], F.struct(
            s["end"].alias("at"),
            F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark))
            .alias("out"))).otherwise(F.struct(
                F.greatest(acc["at"], s["end"]).alias("at"), acc["out"].alias("out"))),
        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, done).otherwise(text)
