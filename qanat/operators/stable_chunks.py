"""Chunks that survive edits.

Windows at fixed distances all move when a word is added. Here the words themselves decide where a document
is cut: a stretch that is too long is cut where the hash of the words around is smallest, and so are
its halves. An edit can change the cuts next to it, and all others stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZE, SHORTEST, OVERLAP = 400, 120, 80
#: Words on each side of a cut that decide on it.
AROUND = 3

CHUNKS = "id long, chunk_index int, text string"


def cuts(words: list[str], longest: int, shortest: int) -> list[int]:
    """Starts of the stretches: none has more than ``longest`` words, or less than ``shortest`` if there are several."""
    of = {w: xxhash.xxh3_64_intdigest(w) for w in set(words)}
    hashes = np.fromiter(map(of.__getitem__, words), np.uint64, len(words))
    around = np.zeros(len(words), dtype=np.uint64)
    for k in range(-AROUND, AROUND):
        shifted = np.roll(hashes, -k) * np.uint64(2 * (k + AROUND) + 0x9E3779B97F4A7C15)
        around ^= shifted ^ shifted >> np.uint64(31)
    around *= np.uint64(0xBF58476D1CE4E5B9)
    starts, todo = [], [(0, len(words))]
    while todo:
        a, b = todo.pop()
        if b - a <= longest:
            starts.append(a)
            continue
        cut = a + shortest + int(around[a + shortest:b - shortest + 1].argmin())
        todo += [(cut, b), (a, cut)]
    return starts


def stable_chunks(cleaned: DataFrame, size: int = SIZE, shortest: int = SHORTEST, overlap: int = OVERLAP) -> DataFrame:
    """(id, chunk_index, text) for rows of ``id`` and ``cleaned_text``.

    A chunk has ``size`` words at most and, unless it is the last, ``shortest`` at least. From the second on, it
    begins with the last ``overlap`` words of the one before. A null or empty text has no chunks. Each document is
    cut as a whole, in the memory of one task.
    """
    if not overlap <= shortest <= (size - overlap) // 2:
        raise ValueError("chunks need overlap <= shortest <= (size - overlap) / 2")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch["cleaned_text"]):
                words = text.as_py().split(" ")
                starts = cuts(words, size - overlap, shortest)
                chunks = [" ".join(words[max(0, a - overlap):b]) for a, b in zip(starts, [*starts[1:], len(words)], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch["id"][i].as_py()] * len(chunks), pa.int64()), pa.array(range(len(chunks)), pa.int32()),
                     pa.array(chunks, pa.string())], names=["id", "chunk_index", "text"])

    return (cleaned.filter("cleaned_text <> ''").select(F.col("id").cast("long").alias("id"), "cleaned_text")
            .mapInArrow(cut, CHUNKS))


def chunks_to_embed(chunks: DataFrame, stored: DataFrame) -> DataFrame:
    """``chunks`` with ``needs_embedding``: whether the document had no chunk with this text among ``stored``."""
    text = [F.xxhash64("text").alias("t1"), F.xxhash64(F.lit(1), "text").alias("t2")]
    known = stored.select("id", *text).distinct().withColumn("known", F.lit(True))
    return (chunks.select("*", *text).join(known, ["id", "t1", "t2"], "left")
            .select("id", "chunk_index", "text", F.col("known").isNull().alias("needs_embedding")))
