"""Prepares a corpus for training in five stages.

Each stage takes ``(spark, documents, data_dir)`` and works on all documents
that the stage before it kept. All but the last return the columns of
``documents``; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm import bpe, jaccard, mixing, quality, secrets
from telemetra.llm.jobs import MAX_EPOCHS, MIX_SHARE, WEIGHTS, tokenizer_file
from telemetra.llm.staging import staged
from telemetra.llm.text_measures import word_count
from telemetra.sources.tables import table_path


def _apart(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` as they are and all others in one, so that none clashes with what operators add."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in columns]
    return docs.select(*columns, F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def _restored(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """``rows``, made from :func:`_apart`, with the columns of ``docs`` again, some of them ``changed``."""
    others = rows.schema["_others"].dataType.names
    return rows.select(*[changed.get(c, F.col(f"_others.`{c}`" if c in others else c)).alias(c) for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject.

    Null and blank texts are rejected. Repeated rows are judged alike, and
    documents without a language form a group of their own.
    """
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return _restored(quality.judge(_apart(docs, "doc_id", "text", "lang"), labels).filter("kept"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document, that with the smallest id, of each group of near copies.

    Near copies share at least 80% of their five-word windows. Ids may be null
    or repeated: rows are told apart by a hash of all their columns, and only
    equal rows count as one.
    """
    # Nulls leave a hash as it is, so where they stand is hashed too.
    row = F.xxhash64(*docs.columns, *[F.col(c).isNull() for c in docs.columns])
    rows = docs.withColumn("_row", row)
    groups = jaccard.similar_documents(rows.select(F.col("_row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_row"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = (groups.join(rows.select("_row", "doc_id").distinct(), "_row")
            .groupBy("component_id").agg(first["_row"].alias("_row")).select("_row"))
    return rows.join(kept, "_row").dropDuplicates(["_row"]).select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces secrets in texts by a mark and updates their length; all other documents stay as they are."""
    found = secrets.find_secrets(_apart(docs, "doc_id", "text", "n_chars"), secrets.labelled_samples(docs))
    text = secrets.redacted(F.col("text"), F.col("secrets"))
    chars = F.when(F.size("secrets") > 0, F.length(text)).otherwise(F.col("n_chars"))
    return _restored(found, docs, text=text, n_chars=chars.cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and samples documents so that sources have their weights; a row per repetition.

    Documents stay whole. Those without words go; a null source is a source.
    """
    sized = _apart(docs, "doc_id", "source").withColumn("size", word_count(F.col("_others.text")))
    return _restored(mixing.repeated(mixing.mix(sized, WEIGHTS, MIX_SHARE, MAX_EPOCHS)), docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text (four little-endian bytes a token) and their number; a null text has none."""
    encode, _ = bpe.tokenizer_columns(spark, tokenizer_file())
    ids = docs.select("doc_id", "lang", "source", encode("text").alias("ids"))
    return ids.withColumn("n_tokens", bpe.token_count(F.col("ids")))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("mixing", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``, each stage's result written in between."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
