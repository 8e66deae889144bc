"""Documents whose sets of word n-grams are similar, and the groups they form.

A join on Jaccard similarity in five steps, none of which drops a pair:

1. One pass over the texts gives each document's set a name (its hash; equal
   sets share it) and its PartEnum signatures.
2. Signatures are grouped; the sets that share one are candidates. Each set is
   noted under the smallest set that it shares a signature with, its pivot.
3. Each set has a map of bits, about four or more for each element, of which
   every element sets one. A bit that only one of two sets has stands for an
   element that the other lacks. This bounds what they share, so nearly all
   candidates that are not similar are found without their texts. The others
   come under the smallest set that they may be linked with.
4. The texts of those are sent to their pivots, where their sets are made
   again and compared exactly. Here and in step 3, large groups are compared in
   blocks of bounded size.
5. Links between different sets are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.components import connected_components
from telemetra.llm.partenum import signatures
from telemetra.llm.staging import StagedParts, free_shuffles, staged
from telemetra.llm.words import mixed, word_hashes

#: Bytes of text whose signatures one task groups, about.
BUCKET_BYTES = 16_000_000
#: Bytes of text whose signatures a task packs together before they are dealt out.
PACK_BYTES = 16_000_000
#: Sets that one task compares with each other, about.
BLOCK_SETS = 1000
#: Bits of the smallest and the largest map of a set's elements; powers of two.
LEAST_BITS, MOST_BITS = 1 << 8, 1 << 16

#: Parts of what the pass over the texts finds.
NAMES, MAPS, SIGNATURES = range(3)
_PACK = pa.schema([("part", pa.int32()), ("bucket", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                   ("rows", pa.list_(pa.int64())), ("nodes", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())),
                   ("signatures", pa.list_(pa.int32())), ("maps", pa.list_(pa.binary()))])
_PACK_SQL = ("part int, bucket int, doc_ids array<bigint>, rows array<bigint>, nodes array<bigint>, "
             "counts array<int>, signatures array<int>, maps array<binary>")
_UNDER = pa.schema([("pivot", pa.int64()), ("node", pa.int64())])


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Distinct windows of ``size`` words, hashed and sorted; a shorter text is one window."""
    words = word_hashes(text)
    if not len(words):
        return words
    length = min(size, len(words))
    windows = np.full(len(words) - length + 1, length, np.uint64)
    for k in range(length):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + words[k:len(words) - length + 1 + k]
    return np.unique(windows)


def set_name(elements: np.ndarray) -> int:
    """A signed 64-bit hash of a set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(elements.tobytes())).astype(np.int64))


def bit_map(elements: np.ndarray) -> bytes:
    """A map with a bit set for each element of a set, at the place that its leading bits give.

    So a map's neighbouring bits joined in pairs are the same set's map of half the size.
    """
    size = min(MOST_BITS, max(LEAST_BITS, 4 << (len(elements) - 1).bit_length()))
    bits = np.zeros(size, bool)
    bits[(mixed(elements) >> np.uint64(65 - size.bit_length())).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def _packs(buckets: int, size: int, percent: int):
    """Per batch of texts: a row with the documents' sets, one with the sets' maps, and rows of
    signatures by bucket."""
    def rows(ids: list, keys: list, names: list, counts: list, found: dict[int, np.ndarray],
             sizes: list[int], maps: list[bytes]) -> pa.RecordBatch:
        nodes = np.repeat(np.fromiter(found, np.int64, len(found)), [len(x) for x in found.values()])
        marks = np.concatenate([*found.values(), np.zeros(0, np.uint64)])
        bucket = ((marks >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        bucket, nodes, marks = bucket[order], nodes[order], marks[order].astype(np.uint32).view(np.int32)
        out = [{"part": NAMES, "doc_ids": ids, "rows": keys, "nodes": names, "counts": counts},
               {"part": MAPS, "nodes": list(found), "counts": sizes, "maps": maps}]
        edges = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True]) if len(bucket) else []
        for start, stop in zip(edges[:-1], edges[1:], strict=True):
            part = nodes[start:stop]
            runs = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            out.append({"part": SIGNATURES, "bucket": int(bucket[start]), "nodes": part[runs],
                        "counts": np.diff(np.r_[runs, len(part)]).astype(np.int32),
                        "signatures": marks[start:stop]})
        return pa.RecordBatch.from_pylist([dict.fromkeys(_PACK.names) | row for row in out], _PACK)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, keys, names, counts, found, sizes, maps, held = [], [], [], [], {}, [], [], 0
        for batch in batches:
            for doc_id, key, text in zip(*batch.columns, strict=True):
                text = text.as_py()
                elements = shingle_set(text, size)
                name = set_name(elements) if len(elements) else None
                ids.append(doc_id.as_py())
                keys.append(key.as_py())
                names.append(name)
                counts.append(len(elements))
                if name is not None and name not in found:
                    found[name] = signatures(elements, percent)
                    sizes.append(len(elements))
                    maps.append(bit_map(elements))
                held += len(text or b"")
                if held >= PACK_BYTES:
                    yield rows(ids, keys, names, counts, found, sizes, maps)
                    ids, keys, names, counts, found, sizes, maps, held = [], [], [], [], {}, [], [], 0
        yield rows(ids, keys, names, counts, found, sizes, maps)
    return pack


def _pivots(packs: pa.Table) -> pa.Table:
    """Each set with the smallest set that it shares a signature with, for one bucket."""
    nodes = packs["nodes"].combine_chunks().flatten().to_numpy()
    counts = packs["counts"].combine_chunks().flatten().to_numpy()
    marks = packs["signatures"].combine_chunks().flatten().to_numpy()
    nodes = np.repeat(nodes, counts)
    order = np.lexsort((nodes, marks))
    nodes, marks = nodes[order], marks[order]
    starts = np.flatnonzero(np.r_[True, marks[1:] != marks[:-1]])
    pivots = np.repeat(nodes[starts], np.diff(np.r_[starts, len(marks)]))
    differ = nodes != pivots
    nodes, pivots = nodes[differ], pivots[differ]
    order = np.lexsort((nodes, pivots))
    nodes, pivots = nodes[order], pivots[order]
    new = np.r_[True, (nodes[1:] != nodes[:-1]) | (pivots[1:] != pivots[:-1])][:len(nodes)]
    return pa.table({"pivot": pivots[new], "node": nodes[new]})


def joined_map(bits: bytes, length: int) -> np.ndarray:
    """A set's map of ``length`` bytes, made from one that is at least as long; a byte for each bit."""
    return np.unpackbits(np.frombuffer(bits, np.uint8)).reshape(8 * length, -1).max(axis=1)


def possible_pairs(sizes: np.ndarray, maps: list[bytes], percent: int) -> np.ndarray:
    """Which sets may be similar to which, by their sizes and maps, as a symmetric matrix.

    Bits of a set that another does not have stand for as many elements at least.
    """
    lengths = np.array([len(m) for m in maps])
    possible = np.zeros((len(maps), len(maps)), bool)
    for length in np.unique(lengths):
        # Sets with a map of this length, and all with larger ones, which are joined down to it.
        chosen = np.flatnonzero(lengths >= length)
        bits = np.stack([joined_map(maps[i], length) for i in chosen])
        common = np.zeros((len(chosen), len(chosen)), np.float32)
        for first in range(0, bits.shape[1], 4096):
            part = bits[:, first:first + 4096].astype(np.float32)
            common += part @ part.T
        size = sizes[chosen]
        most = size[:, None] - bits.sum(axis=1, dtype=np.int64)[:, None] + common.astype(np.int64)
        most = np.minimum(most, most.T)
        found = 100 * most >= percent * (size[:, None] + size[None, :] - most)
        here = lengths[chosen] == length
        possible[np.ix_(chosen, chosen)] |= found & (here[:, None] | here[None, :])
    return possible


def may_be_similar(sizes: list[int], maps: list[bytes], percent: int) -> bool:
    """:func:`possible_pairs` for two sets, by far the most frequent case."""
    length = min(map(len, maps))
    a, b = (int.from_bytes(m if len(m) == length else np.packbits(joined_map(m, length)).tobytes()) for m in maps)
    most = min(sizes[0] - (a & ~b).bit_count(), sizes[1] - (b & ~a).bit_count())
    return 100 * most >= percent * (sum(sizes) - most)


def smallest_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it reaches."""
    reach = np.arange(len(linked))
    while len(linked) > 1:
        least = np.minimum(np.where(linked, reach[None, :], len(linked)).min(axis=1), reach)
        if (least[least] == reach).all():
            break
        reach = least[least]
    return reach


def _possible(percent: int):
    def group(members: pa.Table) -> pa.Table:
        """Puts each set of a block under the smallest set that it may be linked with."""
        if len(members) == 2:
            nodes, sizes, maps = (members[c].to_pylist() for c in ("node", "counts", "maps"))
            found = nodes[0] != nodes[1] and may_be_similar(sizes, maps, percent)
            return pa.table({"pivot": [min(nodes)] * found, "node": [max(nodes)] * found}, _UNDER)
        nodes, first = np.unique(members["node"].to_numpy(), return_index=True)
        own = members.take(first)
        reach = smallest_reached(possible_pairs(
            own["counts"].to_numpy().astype(np.int64), own["maps"].to_pylist(), percent))
        found = reach != np.arange(len(nodes))
        return pa.table({"pivot": nodes[reach[found]], "node": nodes[found]})
    return group


def similar_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets are similar to which, as a symmetric matrix of booleans."""
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Elements of a single set add nothing to any intersection.
    place = np.cumsum(shared > 1) - 1
    kept = shared[column] > 1
    owner, column = owner[kept], place[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for first in range(0, int((shared > 1).sum()), width):
        start, stop = np.searchsorted(column, [first, first + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[start:stop], column[start:stop] - first] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _linked(percent: int, size: int):
    def link(members: pa.Table) -> pa.Table:
        """Links each set of a block to the smallest set that it reaches within the block."""
        sets: dict[int, np.ndarray] = {}
        for node, text in zip(members["node"].to_pylist(), members["text"], strict=True):
            if node not in sets:
                elements = shingle_set(text.as_py(), size)
                # Should rows' hashes ever be equal, a text may be another than the one that was named.
                if len(elements) and set_name(elements) == node:
                    sets[node] = elements
        nodes = np.array(sorted(sets), np.int64)
        reach = smallest_reached(similar_pairs([sets[n] for n in nodes.tolist()], percent)
                                 if len(nodes) > 1 else np.ones((len(nodes), len(nodes)), bool))
        found = reach != np.arange(len(nodes))
        return pa.table({"a": nodes[found], "b": nodes[reach[found]]})
    return link


def _members(under: DataFrame) -> DataFrame:
    """``pivot, node`` with each pivot among its own sets."""
    return under.union(under.select("pivot", "pivot").distinct())


def _cells(under: DataFrame) -> DataFrame:
    """``pivot, i, j, node``: every two blocks of a pivot's sets meet; a single block meets itself."""
    members = _members(under)
    blocks = members.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return (members.join(blocks, "pivot").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .filter((F.col("blocks") == 1) | (F.col("own") != F.col("other")))
            .select("pivot", "node", F.least("own", "other").alias("i"),
                    F.greatest("own", "other").alias("j")))


def similar_documents(documents: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Two documents are linked if their sets of ``size``-word windows have a
    Jaccard similarity of at least ``percent`` / 100; words are cut at ASCII
    white space and A-Z lower-cased. ``component_id`` is the smallest
    ``doc_id`` that a document reaches by links, its own included. Texts with
    fewer words count as one window; null, empty and blank ones have none and
    are linked with nothing. ``documents`` has ``doc_id`` (integer) and
    ``text``; other columns are ignored. Repeated rows are repeated.
    """
    text = F.col("text").cast("binary")
    # Ids may be null or repeated, so rows are found again by a hash.
    texts = documents.select(F.col("doc_id").cast("bigint"), F.xxhash64("doc_id", text).alias("row"), text.alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    packs = StagedParts(texts.mapInArrow(_packs(total // BUCKET_BYTES + 1, size, percent), _PACK_SQL),
                        "signatures", "part")
    named = packs.part(NAMES).select(F.inline(F.arrays_zip("doc_ids", "rows", "nodes", "counts"))).select(
        F.col("doc_ids").alias("doc_id"), F.col("rows").alias("row"), F.col("nodes").alias("node"),
        F.col("counts").cast("bigint").alias("n_shingles"))
    under = staged(packs.part(SIGNATURES).select("bucket", "nodes", "counts", "signatures").groupBy("bucket")
                   .applyInArrow(_pivots, "pivot bigint, node bigint").distinct(), "candidates")
    packs.drop(SIGNATURES)

    maps = packs.part(MAPS).select(F.inline(F.arrays_zip("nodes", "counts", "maps"))).withColumnRenamed(
        "nodes", "node").join(_members(under).select("node").distinct(), "node").dropDuplicates(["node"])
    under = staged(_cells(under).join(maps, "node").groupBy("pivot", "i", "j")
                   .applyInArrow(_possible(percent), "pivot bigint, node bigint").distinct(), "possible")

    # One document stands for each set.
    chosen = (named.join(_members(under).select("node").distinct(), "node")
              .groupBy("node").agg(F.min("row").alias("row")))
    # Written first, so that its size is known where it joins the texts.
    compared = staged(_cells(under).join(chosen, "node"), "compared")
    # Texts travel to their groups, being smaller than their sets of hashes.
    # What is compared grows with the corpus, so both sides are dealt out by row, at any size.
    links = (texts.join(compared.hint("shuffle_hash"), "row").select("pivot", "i", "j", "node", "text")
             .groupBy("pivot", "i", "j").applyInArrow(_linked(percent, size), "a bigint, b bigint"))
    groups = connected_components(links)
    free_shuffles(documents.sparkSession)

    placed = named.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    # Null where a document has no set: it meets nothing and stands for itself.
    return placed.join(least.filter("component is not null"), "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
