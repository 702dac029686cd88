"""Hard negatives for contrastive training: near misses in a window below each positive.

An anchor's positives are its best matches with its own label. A positive with score p opens a
window: rows of other labels that score between two shares of p are similar enough to teach something,
and far enough below it to be true negatives.

1. Every anchor is scored against all rows, block by block, to find its positives.
2. A second scoring knows the windows. A block sends the best few negatives of each window and no
   others, so what is shuffled does not grow with the number of pairs.
3. The pairs are shuffled by anchor and sorted by (anchor, score from the top, kind, id). A task reads
   them as a stream: a positive opens its window, and each negative goes to all windows that are open
   at its score. A task holds the windows of one anchor at a time, and never the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qanat.session import work_dir

#: Components are turned into floor(256 * x), so that scores are whole numbers.
SCALE = 256
#: Rows in a block of candidates, and anchors in a block, on average.
BLOCK_ROWS = 8192
ANCHOR_ROWS = 32768
#: Scores held at once while a block is searched.
SCORES = 1 << 22

PAIRS = "anchor_id long, score long, vec_id long"
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def quantise(vectors: pd.Series) -> np.ndarray:
    """floor(256 * x) of each component, as doubles: sums are exact while they stay below 2**53."""
    return np.floor(np.stack(vectors.to_list()).astype(np.float64) * SCALE)


def usable_rows(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Rows with a label and a whole vector."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), "embedding",
                          is_anchor.alias("asks")).filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & whole)


def firsts(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores above minus infinity, ties to the smaller id."""
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        near = np.arange(len(scores))
    near = near[scores[near] > -np.inf]
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def search_blocks(anchors: DataFrame, rows: DataFrame, n_rows: int, n_anchors: int, pick: Callable) -> DataFrame:
    """Score every anchor against every row, a pair of blocks at a time, and keep the pairs ``pick`` chooses.

    ``pick`` takes an anchor, the ids, scores and labels of a block, and returns places in it.
    """
    n_blocks, n_anchor_blocks = n_rows // BLOCK_ROWS + 1, n_anchors // ANCHOR_ROWS + 1

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((3, 0), dtype=np.int64)]
        for width, group in block.groupby(block["embedding"].map(len)):
            same = asked[asked["embedding"].map(len) == width]
            if not len(same):
                continue
            ids, labels, vectors = group["vec_id"].to_numpy(), group["label"].to_numpy(), quantise(group["embedding"])
            queries, step = quantise(same["embedding"]), max(1, SCORES // len(ids))
            for at in range(0, len(same), step):
                scores = queries[at:at + step] @ vectors.T
                for anchor, own in zip(same.iloc[at:at + step].itertuples(), scores, strict=True):
                    places = pick(anchor, ids, own, labels)
                    found.append(np.stack([np.full(len(places), anchor.vec_id), own[places].astype(np.int64), ids[places]]))
        return pd.DataFrame(np.concatenate(found, axis=1).T, columns=["anchor_id", "score", "vec_id"])

    keys = ["anchor_block", "block"]
    asked = anchors.select("*", block(n_anchor_blocks).alias("anchor_block"), every(n_blocks).alias("block"))
    searched = rows.select("vec_id", "label", "embedding", block(n_blocks).alias("block"),
                           every(n_anchor_blocks).alias("anchor_block"))
    return asked.groupBy(*keys).cogroup(searched.groupBy(*keys)).applyInPandas(search, PAIRS)


def hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, k: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """The first k negatives in the window of each positive of each anchor.

    Reads ``vec_id``, ``embedding`` and ``label``. A row's score is its integer inner product with the anchor;
    higher scores come first, ties to the smaller vec_id. Positives are the anchor's first ``n_positives`` other
    rows of its label. Negatives have another label and score from ``low`` to ``high`` percent of the positive.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score; a window with
    fewer negatives has fewer rows. Rows take no part if their id, label or vector is null, or if the vector is empty
    or holds null or non-finite components. Vectors are compared with those of the same length only. A repeated
    vec_id counts once, with its smallest vector and label.
    """
    spark, work = vectors.sparkSession, work_dir(vectors.sparkSession, "hard-negatives")
    rows = usable_rows(vectors, is_anchor)
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("embedding", "label", "asks")).alias("r")).select("vec_id", "r.*")
    rows.write.parquet(f"{work}/rows")
    rows, anchors = (spark.read.schema(rows.schema).parquet(f"{work}/rows") for _ in range(2))
    n_rows, n_anchors = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    anchors = anchors.filter("asks").drop("asks")

    def same_label(anchor, ids, scores, labels):
        return firsts(np.where((labels == anchor.label) & (ids != anchor.vec_id), scores, -np.inf), ids, n_positives)

    def in_windows(anchor, ids, scores, labels):
        other = np.where(labels != anchor.label, scores, np.nan)
        chosen = [firsts(np.where((low * p <= 100 * other) & (100 * other <= high * p), scores, -np.inf), ids, k)
                  for p in anchor.positives]
        return np.unique(np.concatenate(chosen))

    positives = search_blocks(anchors, rows, n_rows, n_anchors, same_label)
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("falling"), "vec_id"))), 1, n_positives)
    best = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(best.alias("best"))
    best.write.parquet(f"{work}/positives")
    best = spark.read.schema(best.schema).parquet(f"{work}/positives")
    windows = F.array_distinct(F.transform("best.falling", lambda s: -s))
    negatives = search_blocks(anchors.join(best.select("vec_id", windows.alias("positives")), "vec_id"),
                              rows, n_rows, n_anchors, in_windows)

    key = ["anchor_id", "falling", "kind", "vec_id"]
    pairs = (best.select(F.col("vec_id").alias("anchor_id"), F.explode("best").alias("b"))
             .select("anchor_id", "b.falling", F.lit(0).alias("kind"), "b.vec_id")
             .unionByName(negatives.select("anchor_id", (-F.col("score")).alias("falling"), F.lit(1).alias("kind"), "vec_id")))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []  # of a window: the positive, its score, and its number of negatives so far
        for batch in batches:
            out = []
            for anchor_id, falling, kind, vec_id in zip(*(batch[c].to_pylist() for c in key), strict=True):
                if anchor_id != anchor:
                    anchor, windows = anchor_id, []
                if kind == 0:
                    windows.append([vec_id, -falling, 0])
                    continue
                for window in windows:
                    if window[2] < k and low * window[1] <= -100 * falling <= high * window[1]:
                        window[2] += 1
                        out.append((anchor_id, window[0], window[2], vec_id, window[1], -falling))
            columns = list(zip(*out, strict=True)) or [[]] * 6
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             names=[field.split()[0] for field in FOUND.split(", ")])

    return pairs.repartition("anchor_id").sortWithinPartitions(*key).mapInArrow(emit, FOUND)
