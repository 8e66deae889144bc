"""Jobs over a folder of Parquet tables: ``(spark, data_dir) -> DataFrame``.

Each applies one operator of this package to a whole table with production
parameters and returns compact figures and checksums of its results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm import (bpe, convnet, jaccard, main_text, mixing, ngram_model, quality, repair, secrets,
                           topk, warc)
from telemetra.llm.periodic_runs import find_runs
from telemetra.llm.staging import staged
from telemetra.llm.text_measures import word_count
from telemetra.session import new_output_dir
from telemetra.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"
#: Similarity in per cent, and words in a window, from which documents count as near copies.
SIMILARITY, WINDOW = 85, 4
#: Weights given to sources in turn, the mix's size against the input's, and the most repetitions.
WEIGHTS, MIX_SHARE, MAX_EPOCHS = (3.0, 1.0, 2.0), 1.5, 2.0
#: Score from which the network's texts count as good.
GOOD_SCORE = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of tokens, and SHA-256 of its ids and of the text decoded from them."""
    encode, decode = bpe.tokenizer_columns(spark, tokenizer_file())
    ids = _table(spark, data_dir, "documents").select("doc_id", encode("text").alias("ids"))
    return ids.select("doc_id", bpe.token_count(F.col("ids")).alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(F.encode(decode("ids"), "utf-8"), 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best candidates by inner product for every fiftieth vector."""
    vectors = topk.scaled_vectors(_table(spark, data_dir, "embeddings"))
    return topk.top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0), 5)


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: quality measures and whether it is kept."""
    judged = quality.judge(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "severity")


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: log10 probability under a model of nine tenths of the corpus."""
    return ngram_model.score_texts(_table(spark, data_dir, "documents"), ngram_model.held_out_tenth())


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the group of near copies that it belongs to."""
    return jaccard.similar_documents(_table(spark, data_dir, "documents"), SIMILARITY, WINDOW)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number_of(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: secrets of each known shape, and the places of all secrets."""
    documents = _table(spark, data_dir, "documents")
    found = secrets.find_secrets(documents, secrets.labelled_samples(documents))
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[_number_of(kind) for kind in ("assign", "access", "hex")], F.sha2(_listed(known), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to web archives and returns what reading them back gives."""
    path = new_output_dir(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), path)
    return warc.sound(warc.read_archives(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of its words a weighted mix of all sources takes."""
    sized = _table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixing.mix(staged(sized, "sizes"), WEIGHTS, MIX_SHARE, MAX_EPOCHS).select(
        "doc_id", "size", "source_size", "target", "taken")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its main text."""
    return main_text.extract_main_text(_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def _longest(runs: Column) -> Column:
    """Of a text's runs the longest; of equally long ones the first, then that of the smallest period."""
    return F.array_max(F.transform(runs, lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("_start"), (-r["period"]).alias("_period"))))


def repetition_report(documents: DataFrame) -> DataFrame:
    """Per document: its periodic runs, the longest of them, and checksums of all and of the text without repeats."""
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    longest = find_runs(documents).withColumn("_longest", _longest(F.col("runs")))
    start, length, period = -F.col("_longest._start"), F.col("_longest.length"), -F.col("_longest._period")
    return longest.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.expr("1000 * _longest.length div -_longest._period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its quality as a network sees it that learned from four fifths of the labels."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    net = convnet.train_on_sample(documents, _table(spark, data_dir, "labels").filter(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), convnet.quality_score(F.col("text"), net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def conversation_audits(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """The faults and the cheapest repair of each of ``conversations``, also of those without messages."""
    found = repair.audits(repair.repair_conversations(messages))
    empty = {"audit": "", "repaired_sha256": repair.EMPTY_SHA256}
    every = conversations.select("conv_id").distinct().withColumnRenamed("conv_id", "_conversation")
    joined = every.join(found, F.col("_conversation").eqNullSafe(F.col("conv_id")), "left")
    return joined.select(F.col("_conversation").alias("conv_id"), *[
        F.coalesce(F.col(c), F.lit(empty.get(c, 0))).alias(c) for c in found.columns[1:]])
