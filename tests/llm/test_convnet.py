"""The byte network on texts made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from telemetra.llm import convnet
from telemetra.llm.jobs import GOOD_SCORE

SYLLABLES = "the on ing er ed at and re is of tion".split()


def _text(rng, good):
    words = ["".join(rng.choices(SYLLABLES, k=rng.randrange(1, 4))) for _ in range(rng.randrange(8, 400))]
    return " ".join(words) + "." if good else " ".join(w + rng.choice(["###", "$$$", "&&&"]) for w in words)


def test_responses_equal_a_plain_convolution():
    net, rng = convnet.ConvNet.untrained(3), random.Random(1)
    texts = [b"", b"ab", b"x" * 511, b"y" * 512, b"z" * 513] + [_text(rng, True).encode() for _ in range(9)]
    for text, score in zip(texts, net.scores(texts), strict=True):
        # Chunks that start within the text's segments; spaces follow its end, and silence after those.
        whole = text + b" " * convnet.WIDTH
        total = np.zeros(convnet.FILTERS)
        for start in range(0, max(1, len(text)), convnet.SEGMENT):
            best = np.zeros(convnet.FILTERS)
            for at in range(start, start + convnet.SEGMENT, convnet.STEP):
                chunk = whole[at:at + convnet.WIDTH]
                if len(chunk) == convnet.WIDTH:
                    best = np.maximum(best, sum(net.filters[i, b] for i, b in enumerate(chunk)))
            total += best * max(1, min(len(text) - start, convnet.SEGMENT)) / max(1, len(text))
        assert abs(score - 1 / (1 + np.exp(-(total @ net.output + net.bias)))) < 1e-4
    assert np.allclose(convnet.ConvNet.from_bytes(net.to_bytes()).scores(texts), net.scores(texts))


def test_learns_labels_and_scores_odd_texts(spark):
    rng = random.Random(2)
    rows = [(i, _text(rng, i % 4 > 0), i % 4 > 0, "mine") for i in range(600)]
    odd = [(None, "a b", None, None), (700, None, None, None), (701, "", None, None), (702, "\0" * 9, None, None),
           (3, rows[3][1], None, None)]
    documents = spark.createDataFrame(rows + odd, "doc_id bigint, text string, good boolean, quality string")
    labels = documents.filter("doc_id < 400 and good is not null").select(
        "doc_id", F.col("good").cast("int").alias("quality"))
    labels = labels.union(labels.limit(9)).union(spark.createDataFrame([(None, 1), (5, None)], labels.schema))
    net = convnet.train_on_sample(documents, labels)
    scored = documents.withColumn("score", convnet.quality_score(F.col("text"), net)).collect()
    held_out = [r for r in scored if r.doc_id is not None and 400 <= r.doc_id < 600]
    right = sum((r.score >= GOOD_SCORE) == r.good for r in held_out)
    assert right >= 0.95 * len(held_out)
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == len(rows) + len(odd)


def test_without_labels_all_scores_are_even(spark):
    documents = spark.createDataFrame([(1, "a")], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    net = convnet.train_on_sample(documents, labels)
    assert [r.s for r in documents.select(convnet.quality_score(F.col("text"), net).alias("s")).collect()] == [0.5]
