"""A convolutional network on bytes that scores the quality of texts, in numpy.

A text's UTF-8 bytes are read in chunks of ``WIDTH`` bytes that start every
``STEP`` bytes, so that they overlap and cover the whole text. Each filter
gives a chunk the sum of one learned weight per place and byte value. A
filter's greatest response within a segment is kept (max pooling), negative ones
count as none, and the mean over the text's segments, weighted by their bytes, goes
through a logistic unit. Scores need no tokens or dictionaries, and a text
of any length takes time in proportion and bounded memory beyond its bytes.

The network is trained in one task on a sample of labelled texts whose number is
bounded (``SAMPLE``): its parameters don't grow with the corpus, so more
texts would change little. All texts are scored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes in a chunk, bytes from one chunk to the next, and bytes in a segment.
WIDTH, STEP, SEGMENT = 8, 4, 512
FILTERS = 24
#: Labelled texts that are learned from, at most.
SAMPLE = 4000
EPOCHS, BATCH_TEXTS, RATE = 8, 32, 0.01
#: Bytes of text that are cut into segments at once, about, and segments whose responses are held at once.
BLOCK_BYTES, BLOCK_SEGMENTS = 1 << 20, 64
#: Response of filler after a text's end, which no chunk with text falls below.
_SILENT = -1e4


class ConvNet:
    """The network's parameters: byte weights by place, byte and filter; output weights; bias."""

    def __init__(self, filters: np.ndarray, output: np.ndarray, bias: float):
        self.filters, self.output, self.bias = filters, output, bias

    @classmethod
    def untrained(cls, seed: int = 1) -> ConvNet:
        random = np.random.default_rng(seed)
        filters = random.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32)
        filters[:, 0] = _SILENT
        return cls(filters, random.normal(0, 0.1, FILTERS).astype(np.float32), 0.0)

    def to_bytes(self) -> bytes:
        return np.concatenate([self.filters.ravel(), self.output, [self.bias]]).astype("<f4").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> ConvNet:
        values = np.frombuffer(data, "<f4")
        return cls(values[:-FILTERS - 1].reshape(WIDTH, 256, FILTERS), values[-FILTERS - 1:-1], float(values[-1]))

    def pooled(self, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each segment's greatest response to each filter, and the chunk that gave it.

        ``segments`` has a row per segment: its bytes and the first ones of the next.
        """
        pooled, where = np.zeros((len(segments), FILTERS), np.float32), np.zeros((len(segments), FILTERS), np.int64)
        for first in range(0, len(segments), BLOCK_SEGMENTS):
            block = slice(first, first + BLOCK_SEGMENTS)
            responses = self.filters[0].take(segments[block, :SEGMENT:STEP], axis=0)
            for place in range(1, WIDTH):
                responses += self.filters[place].take(segments[block, place:place + SEGMENT:STEP], axis=0)
            where[block] = responses.argmax(axis=1)
            pooled[block] = np.take_along_axis(responses, where[block, None], axis=1)[:, 0]
        return pooled, where

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """The probability of each text to be of good quality."""
        found, waiting, held = [], [], 0
        for text in texts:
            waiting.append(text)
            held += len(text)
            if held >= BLOCK_BYTES:
                found.append(self._scores(waiting))
                waiting, held = [], 0
        return np.concatenate([*found, self._scores(waiting)])

    def _scores(self, texts: list[bytes]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        segments, weights, first = segmented(texts)
        means = np.add.reduceat(np.maximum(self.pooled(segments)[0], 0) * weights[:, None], first)
        return 1 / (1 + np.exp(-(means.astype(np.float64) @ self.output.astype(np.float64) + self.bias)))


def segmented(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts as rows of segments, each segment's share of its text, and each text's first segment.

    A text ends with spaces for a chunk, so that its last bytes are covered; an
    empty one is a chunk of spaces.
    """
    sizes = np.array([len(t) for t in texts])
    counts = np.maximum(1, -(-sizes // SEGMENT))
    first = np.cumsum(counts) - counts
    # Zero bytes mark filler, so those in a text are read as spaces.
    rows = [(t.replace(b"\0", b" ") + b" " * WIDTH)[:n * SEGMENT].ljust(n * SEGMENT, b"\0")
            for t, n in zip(texts, counts.tolist(), strict=True)]
    whole = np.frombuffer(b"".join(rows), np.uint8).reshape(-1, SEGMENT)
    following = np.full((len(whole), WIDTH), ord(" "), np.uint8)
    following[:-1] = whole[1:, :WIDTH]
    following[first[1:] - 1] = ord(" ")
    place = np.arange(len(whole)) - np.repeat(first, counts)
    inside = np.minimum(np.repeat(sizes, counts) - place * SEGMENT, SEGMENT)
    weights = np.maximum(inside, 1) / np.repeat(np.maximum(sizes, 1), counts)
    return np.hstack([whole, following]), weights.astype(np.float32), first


def trained(texts: list[bytes], labels: np.ndarray, seed: int = 1) -> ConvNet:
    """Fits a network to texts and their labels (0 or 1) by Adam on the logistic loss.

    Texts of the rarer label weigh more: by the root of the labels' ratio.
    """
    share = np.clip(labels.mean(), 1 / len(labels), 1 - 1 / len(labels)) if len(labels) else 0.5
    balance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) ** 0.5
    net, random = ConvNet.untrained(seed), np.random.default_rng(seed)
    values = [net.filters, net.output, np.zeros(1, np.float32)]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    steps = 0
    for epoch in range(EPOCHS):
        order = random.permutation(len(texts))
        for start in range(0, len(order), BATCH_TEXTS):
            chosen = order[start:start + BATCH_TEXTS]
            segments, weights, first = segmented([texts[i] for i in chosen])
            pooled, where = net.pooled(segments)
            means = np.add.reduceat(np.maximum(pooled, 0) * weights[:, None], first)
            error = (1 / (1 + np.exp(-(means @ net.output + net.bias))) - labels[chosen]) * balance[chosen] / len(chosen)
            owner = np.repeat(np.arange(len(chosen)), np.diff(np.r_[first, len(segments)]))
            # Only the chunks that gave a maximum learn from it.
            back = (error[owner] * weights)[:, None] * net.output * (pooled > 0)
            change = np.zeros_like(net.filters)
            row, column = np.nonzero(back)
            begin = where[row, column] * STEP
            for place in range(WIDTH):
                np.add.at(change[place], (segments[row, begin + place], column), back[row, column])
            steps += 1
            rate = RATE * (1 - epoch / EPOCHS)
            for value, (mean, square), slope in zip(
                    values, moments, (change, means.T @ error, np.array([error.sum()])), strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                value -= rate * (mean / (1 - 0.9 ** steps)) / (np.sqrt(square / (1 - 0.999 ** steps)) + 1e-8)
            net.bias = float(values[2][0])
    return net


def train_on_sample(documents: DataFrame, labels: DataFrame, label: str = "quality") -> ConvNet | None:
    """A network trained on at most ``SAMPLE`` labelled texts; None if there are none.

    ``labels`` has ``doc_id`` and the label, 0 or 1; rows without one are left
    out. The sample is drawn by a hash of the ids, so it stays the same. Of
    documents that share an id, one text is taken.
    """
    chosen = (labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
    # The sample has a fixed number of ids, so it can be sent to all tasks.
    sample = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .groupBy("doc_id", "_label").agg(F.min("text").alias("text")))

    def fit(rows: pa.Table) -> pa.Table:
        # In the order of ids, so that the result does not depend on how rows arrive.
        rows = rows.sort_by("doc_id")
        texts = [t or b"" for t in rows["text"].to_pylist()]
        return pa.table({"net": [trained(texts, rows["_label"].to_numpy()).to_bytes()]})

    found = (sample.select("doc_id", "_label", F.col("text").cast("binary").alias("text"))
             .groupBy().applyInArrow(fit, "net binary").first())
    return found and ConvNet.from_bytes(found["net"])


def quality_score(text: Column, net: ConvNet | None) -> Column:
    """The probability that a text is of good quality, from 0 to 1; a null text counts as empty.

    Without a trained network every text scores 0.5.
    """
    if net is None:
        return F.lit(0.5)
    parameters = net.to_bytes()

    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        loaded = ConvNet.from_bytes(parameters)
        for texts in batches:
            yield pa.array(loaded.scores([t.as_py() or b"" for t in texts]).round(6), pa.float64())

    return F.arrow_udf(scored, "double")(text.cast("binary"))
