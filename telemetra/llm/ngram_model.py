"""A word bigram language model over a corpus of any size.

Counts are taken over all training texts. Texts are worked on in chunks; a
chunk holds whole documents, sends each distinct word and pair of words out
once, hashed and with its count, and gets the counts of the whole corpus back.
So what moves grows with the chunks' distinct n-grams, a very common word
costs one entry a chunk, and no task holds the whole model.

Each chunk builds the part of the model that its texts ask for as a trie. The
words that follow a context are one ascending run; runs are joined into one
monotone sequence, in which every value is relative to its context, and stored
in Elias-Fano form beside quantised probabilities. A pair is looked up by a
successor search for its second word, relative to the first.

Probabilities are smoothed with a Dirichlet prior: after context u, word w has
(c(u w) + M p(w)) / (c(u) + M), where p(w) = (c(w) + A) / (N + A (V + 1)).
"""

from __future__ import annotations

import mmap
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.elias_fano import EliasFano, encoded
from telemetra.llm.staging import staged
from telemetra.llm.words import mixed

#: Bytes of text in a chunk, and bytes of text whose n-grams one task counts, about.
CHUNK_BYTES = 8_000_000
BUCKET_BYTES = 16_000_000
#: A: added to each word's count; one such share is left for all unknown words.
ADDED = 0.1
#: M: weight of a word's own probability against what follows its context.
PRIOR = 100.0
#: Log10 probabilities are stored in steps of this size, rounded down.
STEP = 1 / 4096

_CHUNK_SQL = ("chunk bigint, doc_ids array<bigint>, held array<boolean>, lengths array<int>, "
              "tokens binary, words array<bigint>, trained bigint")
_RESULT = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
           "base_score double, score double")
_END = b"\n"  # the end of a text; no word holds white space


class _Ids(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = found = len(self)
        return found


def _planes(tokens: np.ndarray) -> bytes:
    """Integers as four planes of bytes: high bytes, mostly zero, then compress well."""
    return tokens.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole texts as word numbers of their chunk, the commonest words first."""
    serial = (TaskContext.get().partitionId() << 32) if TaskContext.get() else 0

    def chunk() -> pa.RecordBatch:
        tokens = np.concatenate(texts)
        counts = np.bincount(tokens, minlength=len(ids))
        counts[0] = len(tokens) + 1  # the end keeps number 0
        order = np.argsort(-counts, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        names = np.array([xxhash.xxh3_64_intdigest(w) for w in ids], np.uint64)[order]
        lengths = np.array([len(t) for t in texts], np.int32)
        trained = int(lengths[~np.array(held)].sum())
        return pa.RecordBatch.from_pydict({
            "chunk": pa.array([serial], pa.int64()), "doc_ids": pa.array([docs], pa.list_(pa.int64())),
            "held": pa.array([held], pa.list_(pa.bool_())),
            "lengths": pa.array([lengths], pa.list_(pa.int32())),
            "tokens": pa.array([_planes(rank[tokens])], pa.binary()),
            "words": pa.array([names.view(np.int64)], pa.list_(pa.int64())),
            "trained": pa.array([trained], pa.int64())})

    docs, held, texts, size, ids = [], [], [], 0, _Ids({_END: 0})
    for batch in batches:
        for doc_id, out, text in zip(*(batch.column(i) for i in range(3)), strict=True):
            words = (text.as_py() or b"").lower().split()
            words.append(_END)
            texts.append(np.fromiter(map(ids.__getitem__, words), np.int64, len(words)))
            docs.append(doc_id.as_py())
            held.append(bool(out.as_py()))
            size += 6 * len(words)
            if size >= CHUNK_BYTES:
                yield chunk()
                serial += 1
                docs, held, texts, size, ids = [], [], [], 0, _Ids({_END: 0})
    if docs:
        yield chunk()


class _Grams:
    """The distinct words and pairs of one chunk, and where its tokens have them."""

    def __init__(self, row: dict):
        self.tokens = _from_planes(row["tokens"])
        self.words = np.asarray(row["words"], np.int64).view(np.uint64)
        self.lengths = np.asarray(row["lengths"], np.int64)
        self.held = np.asarray(row["held"], bool)
        # Every text is followed by an end, so the word before a text's first is one.
        before = np.r_[0, self.tokens[:-1]]
        self.pairs, self.pair_at = np.unique(before * len(self.words) + self.tokens, return_inverse=True)
        self.first, self.second = np.divmod(self.pairs, len(self.words))
        joined = self.words[self.first] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.second]
        # The lowest bit tells words from pairs.
        self.keys = np.r_[self.words | np.uint64(1), mixed(joined) & ~np.uint64(1)]
        self.order = np.argsort(self.keys)

    def counts(self) -> np.ndarray:
        trained = np.repeat(~self.held, self.lengths)
        return np.r_[np.bincount(self.tokens[trained], minlength=len(self.words)),
                     np.bincount(self.pair_at[trained], minlength=len(self.pairs))]


def _sent(buckets: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A chunk's n-grams in the order of their keys, cut into ranges of keys."""
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                grams = _Grams({k: v.values.to_numpy(zero_copy_only=False) if k != "tokens" and k != "chunk"
                                else v.as_py() for k, v in row.items()})
                keys, counts = grams.keys[grams.order], grams.counts()[grams.order]
                bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
                cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
                for b in np.flatnonzero(cuts[1:] > cuts[:-1]).tolist():
                    part = slice(cuts[b], cuts[b + 1])
                    yield pa.RecordBatch.from_pydict({
                        "chunk": pa.array([row["chunk"].as_py()], pa.int64()),
                        "bucket": pa.array([b], pa.int32()),
                        "keys": pa.array([keys[part].view(np.int64)], pa.list_(pa.int64())),
                        "counts": pa.array([counts[part].astype(np.int32)], pa.list_(pa.int32()))})
    return send


def _totals(part: pa.Table) -> pa.Table:
    """The corpus counts of one range of keys, sent back to each chunk in its own order."""
    keys = part["keys"].combine_chunks()
    flat = keys.flatten().to_numpy()
    counts = part["counts"].combine_chunks().flatten().to_numpy()
    distinct, at = np.unique(flat, return_inverse=True)
    totals = np.bincount(at, weights=counts, minlength=len(distinct)).astype(np.int64)
    words = int(((distinct & 1 == 1) & (totals > 0)).sum())
    # The number of known words is stated once for the range.
    return pa.table({"chunk": part["chunk"], "bucket": part["bucket"],
                     "totals": pa.ListArray.from_arrays(keys.offsets, pa.array(totals[at])),
                     "words": pa.array([words] + [0] * (len(part) - 1), pa.int64())})


class BigramTrie:
    """Words, and the words that follow each, with quantised log10 probabilities.

    All levels lie in one memory map.
    """

    def __init__(self, words: int, first: np.ndarray, second: np.ndarray, levels: dict[str, np.ndarray]):
        """Pairs ``first, second`` ascend and are distinct; ``levels`` holds float arrays.

        ``word`` and ``backoff`` have an entry per word, ``pair`` one per pair.
        """
        ends = np.searchsorted(first, np.arange(words), "right")
        # A context's pointer is where its run starts: past the last value of the run before it.
        width = np.zeros(words, np.int64)
        filled = ends > np.r_[0, ends[:-1]]
        width[filled] = second[ends[filled] - 1] + 1
        pointers = np.r_[0, np.cumsum(width)]
        universe = int(pointers[-1]) + 1
        parts = {"pointers": encoded(pointers, universe), "runs": encoded(second + pointers[first], universe)}
        parts |= {k: np.minimum(np.ceil(v / -STEP), 65535).astype(np.uint16).view(np.uint8)
                  for k, v in levels.items()}
        sizes = {k: len(v) + -len(v) % 8 for k, v in parts.items()}
        self.map = mmap.mmap(-1, sum(sizes.values()) + 8)
        buffer, at, self.levels = np.frombuffer(self.map, np.uint8), 0, {}
        for name, part in parts.items():
            buffer[at:at + len(part)] = part
            self.levels[name] = buffer[at:at + len(part)]
            at += sizes[name]
        self.pointers, self.runs = (EliasFano(self.levels[x]) for x in ("pointers", "runs"))

    def _value(self, level: str, index: np.ndarray) -> np.ndarray:
        return self.levels[level].view(np.uint16)[index] * -STEP

    def log10(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Log10 probability of each word after its context; unseen pairs back off to the word."""
        start = self.pointers.values(context)
        inside = start + word < self.pointers.values(context + 1)
        index, found = self.runs.successor(np.where(inside, start + word, 0))
        found &= inside
        out = self._value("backoff", context) + self._value("word", word)
        out[found] = self._value("pair", index[found])
        return out


def _scored(train_tokens: int, known_words: int):
    def score(chunk: pa.Table, counted: pa.Table) -> pa.Table:
        row = chunk.slice(0, 1)
        grams = _Grams({k: row[k][0].as_py() if k == "tokens" else row[k][0].values.to_numpy(
            zero_copy_only=False) for k in ("tokens", "words", "lengths", "held")})
        counted = counted.sort_by("bucket")
        totals = np.empty(len(grams.keys), np.int64)
        totals[grams.order] = counted["totals"].combine_chunks().flatten().to_numpy()
        size = len(grams.words)
        word, pair = totals[:size], totals[size:]
        chance = (word + ADDED) / (train_tokens + ADDED * (known_words + 1))
        seen = pair > 0
        first, second = grams.first[seen], grams.second[seen]
        trie = BigramTrie(size, first, second, {
            "word": np.log10(chance), "backoff": np.log10(PRIOR / (word + PRIOR)),
            "pair": np.log10((pair[seen] + PRIOR * chance[second]) / (word[first] + PRIOR))})
        by_pair = trie.log10(grams.first, grams.second)
        starts = np.cumsum(grams.lengths) - grams.lengths
        add = lambda values: np.add.reduceat(values, starts)
        docs = len(starts)
        return pa.table({
            "doc_id": row["doc_ids"][0].values, "held_out": pa.array(grams.held),
            "n_tokens": grams.lengths, "n_known": add((word > 0).astype(np.int64)[grams.tokens]),
            "train_tokens": np.full(docs, train_tokens),
            "base_score": add(np.log10(chance)[grams.tokens]), "score": add(by_pair[grams.pair_at])})
    return score


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every text under a model of those not held out.

    ``documents`` has ``doc_id`` (integer) and ``text``; other columns are
    ignored. Words are cut at ASCII white space, A-Z lower-cased, and each text
    is followed by an end, which counts as a token; null and empty texts are
    an end alone. Returns one row per document: ``doc_id, held_out, n_tokens,
    n_known`` (tokens that the training texts have), ``train_tokens``,
    ``base_score`` (from the counts of single words) and ``score``. With no
    training texts, all tokens are unknown and equally likely.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"),
                             F.coalesce(held_out, F.lit(False)).alias("held"),
                             F.col("text").cast("binary").alias("text"))
    chunks = staged(texts.mapInArrow(_chunks, _CHUNK_SQL), "chunks")
    size = chunks.agg(F.sum("trained"), F.sum(F.octet_length("tokens"))).first()
    buckets = int((size[1] or 0) * 1.5) // BUCKET_BYTES + 1
    sent = chunks.drop("doc_ids", "trained").mapInArrow(
        _sent(buckets), "chunk bigint, bucket int, keys array<bigint>, counts array<int>")
    counted = staged(sent.groupBy("bucket").applyInArrow(
        _totals, "chunk bigint, bucket int, totals array<bigint>, words bigint"), "counts")
    known = counted.agg(F.sum("words")).first()[0] or 0
    return chunks.groupBy("chunk").cogroup(counted.groupBy("chunk")).applyInArrow(
        _scored(size[0] or 0, known), _RESULT)


def held_out_tenth(doc_id: str = "doc_id") -> Column:
    """A fixed tenth of the documents, by a checksum of their ids."""
    return F.crc32(F.col(doc_id).cast("string")) % 10 == 0
