"""Contiguous shards of near-equal size that keep equal texts together.

Texts are ordered by their hash. Copies of a text share a hash, so a cell of
neighbouring hashes is an atomic group: it never splits. There are 65,536
cells at any table size, so their total sizes are a small array, whatever the
number of rows. The smallest capacity for which the ordered cells fit into the
wanted number of shards is found by binary search, each candidate being checked
greedily, and the cells are cut at that capacity.

A shard exceeds the mean by at most one cell, which holds about 1/65,536 of
the rows unless one text has very many copies. Then the shard with that text is
as large as its copies demand, and the others stay equal to each other.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qanat.session import work_dir

CELL_BITS = 16
#: Rows of a shard are numbered in this many pieces side by side.
PIECES = 4096


def smallest_capacity(sizes: np.ndarray, n_shards: int) -> int:
    """The smallest possible size of the largest of ``n_shards`` contiguous runs."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    low, high = max(int(sizes.max(initial=0)), -(-total // n_shards)), total
    while low < high:
        middle = (low + high) // 2
        filled = 0
        for _ in range(n_shards):
            filled = _reach(ends, filled, middle)
        low, high = (low, middle) if filled >= total else (middle + 1, high)
    return low


def _reach(ends: np.ndarray, filled: int, capacity: int) -> int:
    """Total size up to the last group that still fits after ``filled``."""
    k = int(np.searchsorted(ends, filled + capacity, "right"))
    return int(ends[k - 1]) if k else 0


def cut(sizes: np.ndarray, n_shards: int) -> list[int]:
    """First group of each shard but the first, for the smallest capacity.

    Filling every shard to the brim would leave the last ones empty when one
    group is very large. So each cut is set where the rest would be spread
    evenly, within the range in which both sides still fit the capacity.
    """
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    capacity = smallest_capacity(sizes, n_shards)
    starts = np.concatenate([[0], ends])
    # What may be left for the last 1, 2, ... shards, filled from the end.
    least = [total]
    for _ in range(n_shards - 1):
        least.append(int(starts[np.searchsorted(starts, least[-1] - capacity, "left")]))
    cuts, filled = [], 0
    for left in range(n_shards - 1, 0, -1):
        most = _reach(ends, filled, capacity)
        even = filled + (total - filled) / (left + 1)
        k = int(np.searchsorted(starts, even, "left"))
        near = min((int(starts[j]) for j in (k - 1, k) if 0 <= j < len(starts)), key=lambda x: abs(x - even))
        filled = min(max(near, least[left]), most)
        cuts.append(int(np.searchsorted(starts, filled, "right")) - 1)
    return cuts


def shard_documents(docs: DataFrame, n_shards: int = 8) -> DataFrame:
    """Put every document into a shard from 0 to ``n_shards - 1``.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: doc_id, size (UTF-8 bytes plus one), text_crc32, shard, slot
    (gapless from 0 in each shard). A null text counts as an empty one. Repeated
    rows are separate rows with slots of their own; an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - CELL_BITS).cast("int").alias("cell"))
    path = work_dir(spark, "shard-sizes")
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)

    sizes = np.zeros(1 << CELL_BITS, dtype=np.int64)
    for cell, size in rows.groupBy("cell").agg(F.sum("size")).collect():  # at most one row per cell
        sizes[cell] = size
    shard = sum((F.when(F.col("cell") >= c, 1).otherwise(0) for c in cut(sizes, n_shards)), F.lit(0))

    placed = rows.withColumn("shard", shard).withColumn(
        "piece", F.pmod(F.xxhash64("doc_id"), F.lit(PIECES)).cast("int"))
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "piece").agg(F.count(F.lit(1)).alias("n"))
               .select("shard", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    within = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("doc_id")) - 1
    return (placed.withColumn("within", within).join(offsets, ["shard", "piece"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("within")).alias("slot")))
