"""Stretches of a text that repeat with a period, such as looping model output.

A run is a stretch of words whose smallest period ``q`` fits at least twice,
and which no neighbouring word extends. Words ``q`` apart are equal all along
it, so on the *diagonal* of lag ``q`` it is an unbroken stretch of matches.

1. A run with a lag of at least ``k`` matches over at least ``k`` words. Lags
   are therefore taken in bands ``[k, 2k)``, and each band indexes the k-grams
   of its guaranteed overlap.
2. Equal k-grams of a text at a distance within the band are seeds. Those that
   follow each other at a step of at most ``k / 2`` lie in one run of that
   step; only pairs with the first of such a chain are listed, since every
   diagonal that meets the chain also holds such a pair. So a band has a number
   of seeds in proportion to the text, however often it repeats itself.
3. Seeds are extended word by word in both directions. A table notes how far
   each lag is covered; seeds within what is covered are passed over.

Texts are handled one at a time and whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.words import mixed

#: Words that the shortest run has.
SHORTEST = 12

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of two arrays are equal."""
    end, at, step = min(len(a), len(b)), 0, 64
    while at < end:
        differ = np.flatnonzero(a[at:min(at + step, end)] != b[at:min(at + step, end)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, step * 4
    return end


def _seeds(grams: np.ndarray, k: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Lags in ``[low, high)`` and the places where equal k-grams lie that far apart, in order.

    None if no k-gram occurs twice, so that no longer one does either.
    """
    order = np.argsort(grams, kind="stable")
    ranked = grams[order]
    same = np.r_[False, ranked[1:] == ranked[:-1]]
    if not same.any():
        return None
    group = np.cumsum(~same)
    chained = same & (np.diff(order, prepend=0) <= k // 2)
    heads, chain = np.flatnonzero(~chained), np.cumsum(~chained)
    # One sorted key per k-gram and place, with room between k-grams for all distances.
    key = group * (len(grams) + 2 * high) + order
    found = []
    for near, far in ((low, high - 1), (1 - high, -low)):
        first = np.searchsorted(key, key[heads] + near)
        count = np.searchsorted(key, key[heads] + far, "right") - first
        head = np.repeat(heads, count)
        other = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        # Within a chain, lags of more than one step are multiples of its period.
        new = (chain[other] != chain[head]) | (other == head + 1)
        head, other = order[head[new]], order[other[new]]
        found.append((np.abs(other - head), np.minimum(other, head)))
    lags, places = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((places, lags))
    lags, places = lags[order], places[order]
    # Matches at successive places belong together: the first stands for all.
    first = np.r_[True, (lags[1:] != lags[:-1]) | (places[1:] - places[:-1] > k)][:len(lags)]
    return lags[first], places[first]


def periodic_runs(words: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of at least ``shortest`` words, in order.

    ``words`` holds a number for each word, equal for equal words.
    """
    found: dict[tuple[int, int], int] = {}
    k = max(1, shortest // 2)
    low, high = 1, 2 * k
    if len(words) < shortest:
        return []
    spread = mixed(words.astype(np.uint64) + np.uint64(1))
    grams = np.zeros(len(words) - k + 1, np.uint64)
    for i in range(k):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + spread[i:i + len(grams)]
    while seeds := _seeds(grams, k, low, high):
        covered: dict[int, int] = {}
        for lag, place in zip(*(x.tolist() for x in seeds), strict=True):
            if place < covered.get(lag, 0):
                continue
            right = place + _agreement(words[place:], words[place + lag:])
            left = place - _agreement(words[:place][::-1], words[:place + lag][::-1])
            covered[lag] = right + 1
            length = right - left + lag
            if length >= max(shortest, 2 * lag):
                found[left, length] = min(lag, found.get((left, length), lag))
        low, high = high, 2 * high
        if 2 * low > len(words):
            break
        # Two neighbouring grams make one of twice the length.
        grams = mixed(grams[:-k] * np.uint64(3) + mixed(grams[k:]))
        k *= 2
    return sorted((start, length, period) for (start, length), period in found.items())


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]


def _analysed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for documents in batches:
        runs, collapsed = [], []
        for text in documents.column(1):
            words = (text.as_py() or b"").split()
            numbers: dict[bytes, int] = {}
            ids = np.fromiter([numbers.setdefault(w, len(numbers)) for w in words], np.int64, len(words))
            found = periodic_runs(ids)
            runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in found])
            collapsed.append(b" ".join(without_repeats(words, found)))
        yield pa.RecordBatch.from_arrays(
            [documents.column(0), pa.array(runs, pa.list_(_RUN)), pa.array(collapsed, pa.binary()).cast(pa.string())],
            ["doc_id", "runs", "collapsed"])


def find_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, the periodic ``runs`` of each text, and the text ``collapsed`` to a single period of each.

    ``runs`` lists ``start`` (number of the first word, from 0), ``length`` and
    ``period``, in words, by start and period. ``collapsed`` joins the words
    that remain by one space. Words are cut at ASCII white space and compared
    as written. Null, empty and blank texts have no runs and collapse to an
    empty text. Repeated rows are repeated; columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(_analysed, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, "
                                       "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
