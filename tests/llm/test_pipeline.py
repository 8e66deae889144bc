"""The corpus pipeline on the small tables."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_their_decisions(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    before = spark.read.parquet(f"{folder}/documents.parquet")
    docs, counts = before, [before.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.staged(stage(spark, docs, folder), "stage")
        counts.append(docs.count())
        if name != "tokens":
            assert docs.columns == before.columns
        if name == "secrets":
            assert docs.filter("text rlike 'token = \"[0-9a-f]{40}'").count() == 0
    assert counts[0] > counts[1] > counts[2] == counts[3] and counts[4] == counts[5]
    assert docs.filter("n_tokens is null").count() == 0


def test_near_copies_with_null_and_repeated_ids(spark):
    # Made-up texts: each letter stands for a text of its own.
    text = lambda letter: " ".join(f"{letter}{i}" for i in range(60))
    rows = [(None, text("a")), (None, text("b")), (1, text("c")), (2, text("c") + " more"), (2, text("d")),
            (2, text("d")), (3, text("e")), (3, text("f")), (4, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert len(got) == 8 and set(got) == set(rows) - {(2, text("c") + " more")}


CLASHING = ("target", "size", "kept", "secrets", "taken", "source_size", "severity", "n_words", "row", "node")


def test_extra_columns_survive_and_empty_tables_pass(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plain = spark.read.parquet(f"{folder}/documents.parquet")
    extra = plain.select("*", *[F.concat(F.lit(f"{c} of "), "doc_id").alias(c) for c in CLASHING])
    for docs in (extra, extra.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            docs = corpus_pipeline.staged(stage(spark, docs, folder), "stage")
            if name != "tokens":
                assert docs.columns == extra.columns
                for column in CLASHING:
                    assert docs.filter(F.col(column) != F.concat(F.lit(f"{column} of "), "doc_id")).count() == 0


def test_mixed_documents_stay_whole(spark):
    # Made-up texts of different lengths.
    rows = [(i, " ".join(f"w{i}" for _ in range(i)), "ab"[i % 2], i) for i in range(1, 40)] + [(99, None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_chars int")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert {tuple(r) for r in mixed} <= set(rows) and len(mixed) > len(rows)
