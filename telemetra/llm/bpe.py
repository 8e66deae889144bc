"""Byte-pair encoding and decoding of text columns with a public tokenizer file.

Token ids are the same as those of the ``tokenizers`` library for files with
word-wise BPE (NFC, white space and lower-case normalisation, a split into
words, and an end-of-word suffix).

Words are merged together, not one after another: all distinct words that a
batch of texts brings are laid out in one sequence of symbols, an index maps
each adjacent pair that has a merge rank to all its positions, and the ranks
present are applied in ascending order, each to all its positions at once.
Every merge updates the lists of the two pairs it changes. A worker remembers
the ids of the words it has met, up to a fixed number.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Characters that only some libraries take for white space.
_SEPARATORS = regex.compile("[\x1c-\x1f]")
_UNSETTLED = regex.compile("[\x1c-\x1f]|[^\x00-\u052f]")
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
#: Rows that a worker gets at a time; it holds their texts, ids and decoded texts at once.
BATCH_ROWS = 1000
#: Characters of text whose words are merged together.
BATCH_CHARS = 4_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b if b in kept else next(spare)) for b in range(256)]


class PairMerger:
    """Merges words into token ids by a pair occurrence index."""

    def __init__(self, vocab: dict[str, int], merges: list, suffix: str):
        names = byte_symbols()
        self.inner = np.array([vocab[n] for n in names], np.int64)
        self.final = np.array([vocab[n + suffix] for n in names], np.int64)
        self.merges: list[tuple[int, int, int]] = []
        for merge in merges:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges.append((vocab[left], vocab[right], vocab[left + right]))
        pairs = np.array([(a << 32) + b for a, b, _ in self.merges], np.int64)
        self.order = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.order]

    def _index(self, where: np.ndarray, left: np.ndarray, right: np.ndarray,
               positions: dict[int, list[np.ndarray]], active: list[int]) -> None:
        """Add positions to the lists of those pairs that have a merge rule."""
        pair = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        known = (self.pairs[at] == pair) & (left >= 0) & (right >= 0)
        ranks, where = self.order[at[known]], where[known]
        if not len(ranks):
            return
        by_rank = np.argsort(ranks, kind="stable")
        ranks, where = ranks[by_rank], where[by_rank]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        starts = [0, *cuts.tolist()]
        for rank, start, stop in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)],
                                     strict=True):
            if rank not in positions:
                positions[rank] = []
                heapq.heappush(active, rank)
            positions[rank].append(where[start:stop])

    def merge(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word, packed as little-endian unsigned 32-bit integers."""
        raw = [w.encode() for w in words]
        ends = np.cumsum([len(r) + 1 for r in raw])  # each word is followed by a gap
        flat = np.frombuffer(b"\0".join([*raw, b""]), np.uint8)
        symbols = self.inner[flat]
        symbols[ends - 2] = self.final[flat[ends - 2]]
        symbols[ends - 1] = -1
        size = len(symbols)
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        positions: dict[int, list[np.ndarray]] = {}
        active: list[int] = []
        self._index(np.arange(size - 1), symbols[:-1], symbols[1:], positions, active)
        while active:
            rank = heapq.heappop(active)
            a, b, merged = self.merges[rank]
            first = np.unique(np.concatenate(positions.pop(rank)))
            second = after[first]
            valid = (symbols[first] == a) & (symbols[second] == b)
            first, second = first[valid], second[valid]
            if a == b and len(first) > 1:
                # In a run of equal symbols, every other pair merges, from the left.
                kept, taken = [], -1
                for i, (p, q) in enumerate(zip(first.tolist(), second.tolist(), strict=True)):
                    if p != taken:
                        kept.append(i)
                        taken = q
                first, second = first[kept], second[kept]
            if not len(first):
                continue
            following, preceding = after[second], before[first]
            symbols[first], symbols[second] = merged, -2
            after[first], before[following] = following, first
            # Neighbours may have merged in this step too, so their pairs are read now.
            inside = preceding >= 0
            self._index(np.concatenate([preceding[inside], first]),
                        np.concatenate([symbols[preceding[inside]], symbols[first]]),
                        np.concatenate([symbols[after[preceding[inside]]], symbols[following]]),
                        positions, active)
        kept = symbols >= 0
        ids = symbols[kept].astype("<u4").tobytes()
        start = 0
        for stop in (np.cumsum(kept)[ends - 1] * 4).tolist():
            yield ids[start:stop]
            start = stop


class WordBpe:
    """A tokenizer file's normaliser, splitter, merges and vocabulary."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.definition = definition
        self.words = regex.compile(split)
        self.merger = PairMerger(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        names = {i: t for t, i in (model["vocab"] | self.special).items()}
        self.names = [names.get(i) for i in range(max(names) + 1)]
        self.known: dict[str, bytes] = {}
        self.library = None

    def _stretches(self, text: str) -> list[str]:
        """Cut text without special tokens at white space, which no word contains."""
        if text.isascii() and not _SEPARATORS.search(text) or not _UNSETTLED.search(text):
            return text.split()
        # Outside Latin, Greek and Cyrillic, classes of characters depend on the
        # Unicode version, so the library's own normaliser and splitter decide.
        if self.library is None:
            from tokenizers import Tokenizer
            self.library = Tokenizer.from_str(self.definition)
        text = self.library.normalizer.normalize_str(text)
        words = self.library.pre_tokenizer.pre_tokenize_str(text)
        return [" " + text[a:b] for _, (a, b) in words]

    def _keys(self, text: str) -> list[str]:
        """What a text's ids are looked up by, in order.

        A plain key is a stretch between white space; one space before a key
        marks a finished word, two mark a special token.
        """
        if "<|" not in text:
            return self._stretches(text)
        out: list[str] = []
        for i, part in enumerate(self.special_split.split(text)):
            out += ["  " + part] if i % 2 else self._stretches(part)
        return out

    def _words(self, key: str) -> list[str]:
        if key[0] == " ":
            return [key[1:]]
        return self.words.findall(unicodedata.normalize("NFC", key).replace("Σ", "σ").lower())

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Packed ids of each text; null counts as empty."""
        waiting: list[list[str]] = []
        chars = 0
        for text in texts:
            waiting.append(self._keys(text or ""))
            chars += len(text or "")
            if chars >= BATCH_CHARS:
                yield from self._encoded(waiting)
                waiting, chars = [], 0
        yield from self._encoded(waiting)

    def _encoded(self, texts: list[list[str]]) -> Iterator[bytes]:
        known = self.known
        met = set().union(*texts)
        new = met - known.keys()
        if len(known) + len(new) > REMEMBERED_WORDS:
            known.clear()
            new = met
        split = {key: self._words(key) for key in new if key[:2] != "  "}
        words = list(set().union(*split.values()))
        ids = dict(zip(words, self.merger.merge(words), strict=True)) if words else {}
        known.update((key, b"".join([ids[w] for w in parts])) for key, parts in split.items())
        known.update(("  " + name, i.to_bytes(4, "little")) for name, i in self.special.items())
        for words in texts:
            yield b"".join(map(known.__getitem__, words))

    def decode(self, ids: bytes | None) -> str | None:
        """Token names joined by spaces, as the library does for files without a decoder."""
        if ids is None:
            return None
        names = self.names
        return " ".join([names[i] for i in np.frombuffer(ids, "<u4").tolist()
                         if i < len(names) and names[i] is not None])


_LOADED: dict[int, WordBpe] = {}


def _loaded(shared) -> WordBpe:
    """The worker's tokenizer, built once per worker and tokenizer file."""
    definition = shared.value
    key = hash(definition)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordBpe(definition)
    return _LOADED[key]


def tokenizer_columns(spark: SparkSession, tokenizer_file: str):
    """Functions ``encode(text) -> ids`` and ``decode(ids) -> text`` on columns.

    ``ids`` is binary: little-endian unsigned 32-bit integers, four bytes a
    token. A null text encodes as an empty one; null ids decode to null; ids
    outside the vocabulary decode to nothing. Strings of special tokens in a
    text become those tokens. The file is read here and sent to the workers,
    so it need not exist on them; its size does not depend on the data. The
    session's Arrow batches are limited to ``BATCH_ROWS`` rows.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = _loaded(shared)
        for texts in batches:
            yield pd.Series(list(bpe.encode(texts)), index=texts.index, dtype=object)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = _loaded(shared)
        for ids in batches:
            yield pd.Series([bpe.decode(x) for x in ids], index=ids.index, dtype=object)

    return encode, decode


def token_count(ids: Column) -> Column:
    """Number of tokens in packed ids."""
    return (F.octet_length(ids) / 4).cast("long")
