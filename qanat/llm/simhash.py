"""Near-duplicate documents by SimHash fingerprints of 64 bits.

Two fingerprints link when they differ in at most three bits. Cut into two
halves, one half then differs in at most one bit. So each distinct fingerprint is
filed under 64 masks: a half of it with one bit left out. Linked fingerprints
share the value under at least one mask, which an equality join finds; every
candidate is then verified on all 64 bits.

Many fingerprints can share a value, such as variants of one template. Such a
crowded value is not searched pair by pair. Its members are filed again under
masks that also fix half of the remaining bits but one, by the same argument, and
once more if needed. After the third time, at most 2,048 distinct fingerprints
can share a value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qanat.llm.components import connected_components
from qanat.llm.text import in_parts, spaced_words
from qanat.session import work_dir

SHINGLE = 3
MAX_BITS = 3
SEED = 42
#: Distinct fingerprints under one value that are compared directly. With three
#: halvings of the bits, no value can have more.
CROWD = 2048


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """A bit is 1 if it is set in more than half of the hashes of the text's shingles."""
    words = spaced_words(text)
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
    set_in = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):  # keeps the unpacked bits of a very long text small
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_in * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id and the fingerprint of each text, as a signed 64-bit integer."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        def prints(part: pa.Array) -> pa.Array:
            return pa.array(np.array([fingerprint(t, shingle) for t in part.to_pylist()], dtype=np.uint64).view(np.int64))

        return in_parts(prints, texts)

    return docs.select("doc_id", of("text").alias("fingerprint"))


def masks(fixed: int = 0) -> list[int]:
    """Masks that fix, beside the bits of ``fixed``, one half of a run of free bits but one bit.

    There is one for each half and each bit left out. Fingerprints that differ in
    at most three bits, none of them in ``fixed``, agree under at least one mask,
    whichever run is halved; the longest leaves the fewest free bits.
    """
    runs: list[list[int]] = []
    for i in (i for i in range(64) if not fixed >> i & 1):
        if runs and runs[-1][-1] == i - 1:
            runs[-1].append(i)
        else:
            runs.append([i])
    run = max(runs, key=len)
    half = 1 << (len(run).bit_length() - 2)
    return [fixed | sum(1 << i for i in part if i != out)
            for part in (run[:half], run[half:2 * half]) for out in part]


def signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def stars(prints: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the near fingerprints of each run, one fewer than they are.

    ``place`` is the place of each fingerprint in its run, from 0.
    """
    bits = prints.view(np.uint64)  # the sign is a bit like any other
    pairs, later, step = [], np.arange(len(prints)), 1
    while len(later := later[place[later] >= step]):
        near = later[np.bitwise_count(bits[later] ^ bits[later - step]) <= MAX_BITS]
        pairs.append((near, near - step))
        step += 1
    if not pairs:
        return prints[:0], prints[:0]
    high, low = (np.concatenate(x) for x in zip(*pairs, strict=True))
    label = np.arange(len(prints))
    while True:
        smaller = label.copy()
        np.minimum.at(smaller, high, label[low])
        np.minimum.at(smaller, low, label[high])
        smaller = smaller[smaller]
        if (smaller == label).all():
            moved = np.flatnonzero(label != np.arange(len(prints)))
            return prints[moved], prints[label[moved]]
        label = smaller


def link_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search rows (mask, value, fingerprint) sorted by mask and value, run by run.

    Yields links as (a, b, null), and each member of a crowded run as (a, null, mask).
    """
    def out(a: np.ndarray, b: np.ndarray | None, mask: np.ndarray | None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(a, pa.int64())] + [pa.nulls(len(a), pa.int64()) if x is None else pa.array(x, pa.int64())
                                         for x in (b, mask)], names=["a", "b", "mask"])

    held, crowded = np.empty((3, 0), dtype=np.int64), None
    for batch in _then_none(batches):
        rows = held if batch is None else np.concatenate(
            [held, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])], axis=1)
        if crowded is not None:  # the crowded run goes on
            same = (rows[0] == crowded[0]) & (rows[1] == crowded[1])
            yield out(rows[2][same], None, rows[0][same])
            rows = rows[:, ~same]
        if not rows.shape[1]:
            held = rows
            continue
        new = np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)]
        starts = np.flatnonzero(new)
        sizes = np.diff(np.r_[starts, rows.shape[1]])
        size = np.repeat(sizes, sizes)
        last = starts[-1] if batch is not None else rows.shape[1]
        held = rows[:, last:]
        if held.shape[1] > CROWD:
            crowded, last, held = held[:2, 0].copy(), rows.shape[1], held[:, :0]
        many = size[:last] > CROWD
        if many.any():
            yield out(rows[2, :last][many], None, rows[0, :last][many])
        few = np.flatnonzero((size[:last] > 1) & ~many)
        if len(few):
            place = few - np.repeat(starts, sizes)[few]
            a, b = stars(rows[2][few], place)
            yield out(a, b, None)


def _then_none(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within three bits of each other.

    Every pair within three bits ends up connected, though not by a link of its own.
    """
    spark = prints.sparkSession
    filed = prints.select("fingerprint", F.lit(0).cast("long").alias("fixed"))
    fixed, links = [0], None
    while True:
        finer = [(signed(f), signed(m)) for f in fixed for m in masks(f)]
        options = spark.createDataFrame(finer, "fixed long, mask long")
        rows = (filed.join(F.broadcast(options), "fixed")  # 64, 2,048 or 32,768 rows
                .select("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("value"), "fingerprint"))
        found = (rows.repartition("mask", "value").sortWithinPartitions("mask", "value")
                 .mapInArrow(link_runs, "a long, b long, mask long"))
        path = work_dir(spark, "simhash-links")
        found.write.parquet(path)
        found = spark.read.schema(found.schema).parquet(path)
        new = found.filter("b is not null").select("a", "b")
        links = new if links is None else links.unionByName(new)
        filed = found.filter("b is null").select(F.col("a").alias("fingerprint"), F.col("mask").alias("fixed"))
        if filed.isEmpty():
            return links
        fixed = [m & (1 << 64) - 1 for m, in filed.select("fixed").distinct().collect()]  # at most 2,048 masks


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """The group of near-duplicates of every document.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: doc_id, fingerprint (signed 64-bit integer) and component_id, the
    smallest doc_id that can be reached over links. Texts without words, null
    included, have the fingerprint 0 and link like any other; fewer words than a
    shingle count as one shingle. Repeated rows share their group.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "fingerprints")
    fingerprints(docs, shingle).write.parquet(path)
    rows = spark.read.schema(docs.select("doc_id").schema.add("fingerprint", "long")).parquet(path)
    first = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    reached = connected_components(fingerprint_links(first.select("fingerprint")))
    grouped = (first.join(reached, F.col("fingerprint") == F.col("node"), "left")
               .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """The documents whose id is the smallest of their group, with all their columns.

    Rows that share a doc_id stay or go together; exact repeats of a row's id and
    text stay once.
    """
    key = [F.xxhash64("doc_id").alias("k1"), F.xxhash64(F.lit(1), "doc_id").alias("k2")]  # has a value for a null id, too
    kept = near_duplicates(docs, shingle).filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(*key).distinct()
    staying = docs.select(F.struct(*docs.columns).alias("doc"), *key).join(kept, ["k1", "k2"], "left_semi")
    # The join has dealt the texts by the key, so they are not moved again to find copies.
    copies = Window.partitionBy("k1", "k2", F.xxhash64("doc.text")).orderBy("k1")
    return staying.withColumn("copy", F.row_number().over(copies)).filter("copy = 1").select("doc.*")
