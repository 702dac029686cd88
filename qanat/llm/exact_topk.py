"""Exact top-k inner products by the threshold algorithm over sorted lists.

Candidate vectors are dealt into blocks. In a block, every dimension has a list
of its vectors sorted by that component. A query walks all lists at once, from
the end that its own component favours, and scores each vector at first sight.
At any depth, no unseen vector can score more than the query's inner product
with the components found at that depth. The walk stops when this bound is
below the k-th best score so far, so nothing is approximated.

Each (query block, candidate block) pair is a task of bounded size. It returns
k rows a query at most, and the best k over all candidate blocks are kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
#: Vectors in a candidate block, on average.
BLOCK_ROWS = 8192
#: Components of all vectors in a query block, on average: 65,536 queries of 64 dimensions.
QUERY_COMPONENTS = 1 << 22

FOUND = "query_id long, vec_id long, score long"


def quantise(vectors: list[np.ndarray]) -> np.ndarray:
    """floor(1024 * x) of each component, as doubles: exact while products stay below 2**53."""
    return np.floor(np.asarray(vectors, dtype=np.float64) * SCALE)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, ties to the smaller id, in order."""
    if len(ids) > 4 * k:
        near = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        ids, scores = ids[near], scores[near]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


class SortedLists:
    """Vectors of one block with their ids and a sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32)
        self.sorted = np.take_along_axis(vectors.T, self.order, axis=1)

    def top(self, query: np.ndarray, own_id: int, k: int, step: int = 32) -> tuple[np.ndarray, np.ndarray]:
        """The k best (id, score) of the block for a query, without its own row."""
        n, rising = len(self.ids), query < 0  # a negative component favours small values
        used = np.flatnonzero(query)
        seen, scored = np.zeros(n, dtype=bool), np.zeros(n, dtype=bool)
        ids, scores = np.empty(0, dtype=np.int64), np.empty(0)
        depth = 0
        while depth < n:
            upto = min(n, depth + step) if len(used) else n
            for d in used:
                seen[self.order[d, depth:upto] if rising[d] else self.order[d, n - upto:n - depth]] = True
            fresh = np.flatnonzero(seen & ~scored) if len(used) else np.arange(n)
            scored[fresh] = True
            fresh = fresh[self.ids[fresh] != own_id]
            ids, scores = best(np.concatenate([ids, self.ids[fresh]]),
                               np.concatenate([scores, self.vectors[fresh] @ query]), k)
            edge = np.where(rising[used], self.sorted[used, upto - 1], self.sorted[used, n - upto])
            if len(ids) == k and query[used] @ edge < scores[-1]:
                break
            depth, step = upto, step * 2
        return ids, scores


def exact_topk(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k highest integer inner products of every query row with all other rows.

    Reads ``vec_id`` and ``embedding``. Returns query_id, rank (from 1), vec_id and
    score, ties to the smaller vec_id; a query with fewer candidates has fewer rows.
    Vectors that are null, empty or hold null or non-finite components take no part,
    and vectors are compared with those of the same length only. A repeated vec_id
    counts once, with its smallest vector. Scores beyond 2**53 are rounded.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & whole)
            .select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("asks")))
    n_rows, n_asked = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.when(F.col("asks"), F.size("embedding"))), F.lit(0))).first()
    n_blocks, n_query_blocks = n_rows // BLOCK_ROWS + 1, n_asked // QUERY_COMPONENTS + 1

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    candidates = rows.select("vec_id", "embedding", block(n_blocks).alias("block"),
                             every(n_query_blocks).alias("query_block"))
    queries = rows.filter("asks").select("vec_id", "embedding", block(n_query_blocks).alias("query_block"),
                                         every(n_blocks).alias("block"))

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(block):
            asked, block = (_once(x) for x in (asked, block))
            for width, group in block.groupby(block["embedding"].map(len)):
                lists = SortedLists(group["vec_id"].to_numpy(), quantise(list(group["embedding"])))
                same = asked[asked["embedding"].map(len) == width]
                for query_id, query in zip(same["vec_id"], quantise(list(same["embedding"])), strict=True):
                    ids, scores = lists.top(query, query_id, k)
                    found.append(np.column_stack([np.full(len(ids), query_id), ids, scores.astype(np.int64)]))
        return pd.DataFrame(np.concatenate(found) if found else np.empty((0, 3), dtype=np.int64),
                            columns=["query_id", "vec_id", "score"])

    keys = ["query_block", "block"]
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _once(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for each vec_id: the one with the smallest vector."""
    if rows["vec_id"].is_unique:
        return rows
    return (rows.assign(_key=rows["embedding"].map(tuple)).sort_values(["vec_id", "_key"])
            .drop_duplicates("vec_id").drop(columns="_key"))
