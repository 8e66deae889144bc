"""Exact top-k search by inner product with Fagin's threshold algorithm.

Candidates are dealt into blocks of bounded size, queries into groups, and
each pair of the two is one task's work: the query set is stated, so every
query meets every candidate, in blocks. Within a block each dimension has a
list of the candidates sorted by that component. A query reads all lists from
their best end in parallel, scores each candidate it meets in full, and stops
once no unread candidate can reach its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Candidates in a block and queries in a group, on average.
BLOCK_ROWS = 4096
GROUP_ROWS = 1024
#: List positions read before the first check of the bound; later steps double.
FIRST_DEPTH = 16

_RESULT = "query_id bigint, vec_id bigint, score bigint"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A list column of equal lengths as a matrix of integers."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


class SortedLists:
    """One block's candidates with a sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable")
        largest = max(1, int(np.abs(vectors).max(initial=1)))
        #: Up to this size of query component, products and sums are exact as doubles.
        self.exact = 2**53 // (largest * max(1, vectors.shape[1]))
        self.doubles = self.vectors.astype(np.float64)

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        if np.abs(query).max(initial=0) <= self.exact:
            return (self.doubles[rows] @ query.astype(np.float64)).astype(np.int64)
        return self.vectors[rows] @ query

    def best(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best candidates but ``own``; ties go to the smaller id."""
        rows = len(self.ids)
        used = np.flatnonzero(query)
        rising = query[used] < 0  # the smallest components are best for a negative weight
        seen = self.ids == own
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth, step = 0, FIRST_DEPTH
        while depth < rows:
            stop = min(rows, depth + step)
            ranks = np.arange(depth, stop)[:, None]
            places = np.where(rising, ranks, rows - 1 - ranks)
            met = np.zeros(rows, bool)
            met[self.lists[places, used].ravel()] = True
            if not len(used):
                met[:] = True
            new = np.flatnonzero(met & ~seen)
            seen |= met
            ids = np.concatenate([ids, self.ids[new]])
            scores = np.concatenate([scores, self._scores(new, query)])
            keep = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[keep], scores[keep]
            # The best an unread candidate can do has the last component read in every list.
            last = self.vectors[self.lists[places[-1], used], used] if len(used) else None
            if not len(used) or len(ids) == k and int(last @ query[used]) < scores[-1]:
                break
            depth, step = stop, step * 2
        return ids, scores


def _search(k: int):
    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(candidates) and len(queries):
            lists = SortedLists(candidates["_id"].to_numpy(), _matrix(candidates["_vector"]))
            for own, query in zip(queries["_id"].to_numpy().tolist(), _matrix(queries["_vector"]),
                                  strict=True):
                ids, scores = lists.best(own, query, k)
                found.append((np.full(len(ids), own), ids, scores))
        columns = [np.concatenate(c) if found else np.zeros(0, np.int64)
                   for c in (zip(*found, strict=True) if found else ((), (), ()))]
        return pa.table(dict(zip(("query_id", "vec_id", "score"),
                                 (c.astype(np.int64) for c in columns), strict=True)))
    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int, id_column: str = "vec_id",
          vector_column: str = "vector") -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Both tables have unique integer ids and ``array<bigint>`` vectors; other
    columns are ignored. A query is never its own candidate. Rows with a null
    vector take no part, nor do nulls inside one; vectors meet only vectors of
    their own length. Returns ``query_id, rank, vec_id, score``, ranks from 1,
    ties to the smaller id, fewer rows where there are fewer candidates.
    """
    def prepared(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_column).cast("bigint").alias("_id"),
                         F.col(vector_column).alias("_vector"))
        whole = F.col("_vector").isNotNull() & F.forall("_vector", lambda x: x.isNotNull())
        return rows.filter(F.col("_id").isNotNull() & whole).withColumn("_length", F.size("_vector"))

    candidates, asked = prepared(vectors), prepared(queries)
    blocks = candidates.count() // BLOCK_ROWS + 1
    groups = asked.count() // GROUP_ROWS + 1
    block, group = (F.pmod(F.xxhash64("_id"), F.lit(n)) for n in (blocks, groups))
    all_blocks, all_groups = (F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
                              for n in (blocks, groups))
    dealt = candidates.withColumn("_block", block.cast("int")).withColumn("_group", all_groups)
    asked = asked.withColumn("_group", group.cast("int")).withColumn("_block", all_blocks)
    keys = ["_length", "_block", "_group"]
    found = dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(_search(k), _RESULT)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def scaled_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and the integer vector ``floor(scale * component)``.

    Vectors that are null or hold a null, NaN or infinite component are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    return embeddings.filter(F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)
                              .cast("bigint")).alias("vector"))
