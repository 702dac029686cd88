"""Find passages of test questions and answers inside training documents.

A window is ten consecutive words of a test item; an item with fewer words is one
window. Each item is cut into pieces of five words, so every window holds a whole
piece. All pieces form one Aho-Corasick automaton over word numbers, which reads
each normalised document once. Where it finds a piece, the windows around it are
looked up among those of the items and compared word for word. The places are
mapped back to character offsets of the original text.

The test items are a stated query set. They are broadcast in blocks of bounded
size. A benchmark of several blocks takes one pass over the documents for each, so
a worker holds one automaton at a time, and no item is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qanat.llm.text import WORD_PLACES, alphanumeric_words
from qanat.session import work_dir

WINDOW = 10
#: Test texts in one automaton, in bytes. A worker needs about thirty times as much memory for it.
BLOCK_BYTES = 16 << 20

SCAN = ("n_words long, spans array<struct<first_word: int, last_word: int, start: int, end: int>>, "
        "items array<string>")


class _WordCodes(dict):
    """Numbers words as they are looked up. A number is three characters, each from a range of its own."""

    WIDTH, UNKNOWN = 3, "\uffff" * 3

    def __missing__(self, word: bytes) -> str:
        k = len(self)
        code = self[word] = chr(k & 127) + chr(128 + (k >> 7 & 127)) + chr(256 + (k >> 14))
        return code


class BenchmarkIndex:
    """The windows of (item id, text) rows, and an automaton that finds where to look for them."""

    #: Words of a text that are searched at once.
    STRETCH = 1 << 16

    def __init__(self, items: list[tuple[str | None, str | None]], size: int = WINDOW):
        self.size, self.piece = size, (size + 1) // 2
        self.codes, self.automaton = _WordCodes(), ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self.item_ids, lines, lengths = [], [], []
        for item_id, text in items:
            words = alphanumeric_words(text)
            if words:
                self.item_ids.append(item_id)
                lines.append("".join([self.codes[w] for w in words]))
                lengths.append(len(words))
                width = self.piece if len(words) >= size else len(words)
                for i in range(0, len(words) - width + 1, width):
                    self.automaton.add_word(self._words(lines[-1], i, width), width)
        self.automaton.make_automaton()
        self.line = "".join(lines)
        n_words = np.array(lengths, dtype=np.int64)
        self.widths = np.minimum(n_words, size)
        n_windows = n_words - self.widths + 1
        owners = np.repeat(np.arange(len(n_words), dtype=np.int32), n_windows)
        # Windows of an item start one word apart, and items stand one after the other.
        places = np.arange(len(owners)) + np.repeat(np.cumsum(self.widths - 1) - (self.widths - 1), n_windows)
        hashes = np.fromiter((hash(self._words(self.line, p, self.widths[o])) for p, o in zip(places, owners, strict=True)),
                             dtype=np.int64, count=len(owners))
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.places, self.owners = hashes[order], places[order], owners[order]

    @staticmethod
    def _words(line: str, first: int, n: int) -> str:
        return line[first * _WordCodes.WIDTH:(first + n) * _WordCodes.WIDTH]

    def _candidates(self, line: str, n_words: int) -> set[tuple[int, int]]:
        """(first word, words) of all windows that hold a piece."""
        near = set()
        for end, width in self.automaton.iter(line):
            last = end // _WordCodes.WIDTH
            near.add((last - width + 1, width))
            if width == self.piece:
                near.update((first, self.size) for first in range(
                    max(0, last - self.size + 1), min(last - width + 1, n_words - self.size) + 1))
        return near

    def _owners(self, window: str, width: int, lo: int, hi: int) -> set[int]:
        """Items with the window, among the index entries that have its hash."""
        return {o for p, o in zip(self.places[lo:hi].tolist(), self.owners[lo:hi].tolist(), strict=True)
                if self.widths[o] == width and self._words(self.line, p, width) == window}

    def _windows_in(self, words: list[bytes]) -> Iterator[tuple[int, int, set[int]]]:
        """(first word, words, items) of every benchmark window, by first word."""
        line = "".join(map(self.codes.get, words, repeat(_WordCodes.UNKNOWN)))
        near = sorted(self._candidates(line, len(words)))
        windows = [self._words(line, first, width) for first, width in near]
        hashes = np.fromiter(map(hash, windows), dtype=np.int64, count=len(windows))
        los, his = (np.searchsorted(self.hashes, hashes, side).tolist() for side in ("left", "right"))
        owners: dict[str, set[int]] = {}  # a window that repeats is compared once
        for (first, width), window, lo, hi in zip(near, windows, los, his, strict=True):
            if lo < hi:
                if window not in owners:
                    owners[window] = self._owners(window, width, lo, hi)
                if owners[window]:
                    yield first, width, owners[window]

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, ...]], list[str]]:
        """Number of words, maximal runs of hit words with their offsets, and the items found."""
        words = alphanumeric_words(text)
        runs: list[list[int]] = []
        found: set[int] = set()
        for start in range(0, len(words) if self.item_ids else 0, self.STRETCH):
            # Windows that start in a stretch end at most size - 1 words behind it.
            for first, width, owners in self._windows_in(words[start:start + self.STRETCH + self.size - 1]):
                if first >= self.STRETCH:
                    break
                found |= owners
                first += start
                if runs and first <= runs[-1][1] + 1:
                    runs[-1][1] = max(runs[-1][1], first + width - 1)
                else:
                    runs.append([first, first + width - 1])
        if not runs:
            return len(words), [], []
        places = [m.span() for m in WORD_PLACES.finditer(text)]
        ids = {self.item_ids[o] for o in found}
        return (len(words), [(first, last, places[first][0], places[last][1]) for first, last in runs],
                sorted(ids - {None}))


class _Block:
    """One broadcast block of items; its index is built once in each Python worker."""

    def __init__(self, broadcast):
        self.broadcast, self.index = broadcast, None

    def __getstate__(self):
        return self.broadcast

    def __setstate__(self, broadcast):
        self.__init__(broadcast)

    def scan(self, text: str | None):
        if self.index is None:
            self.index = BenchmarkIndex(self.broadcast.value)
        return self.index.scan(text)


def _scan_column(block: _Block) -> Column:
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([block.scan(t) for t in texts], columns=["n_words", "spans", "items"])

    return F.pandas_udf(scan, SCAN).asNondeterministic()("text")  # so that no filter runs it twice


def _scans(benchmark: DataFrame) -> Iterator[Column]:
    """For each block of ``benchmark``, a column with the words, hit spans and items found in ``text``.

    ``benchmark`` has ``item_id`` and ``text``. Items without words match nothing;
    repeated items count once; an item without an id marks words but is not listed.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    n_bytes = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_blocks = n_bytes // BLOCK_BYTES + 1
    for k in range(n_blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k)
        yield _scan_column(_Block(benchmark.sparkSession.sparkContext.broadcast([tuple(r) for r in rows.collect()])))


def _written(rows: DataFrame) -> DataFrame:
    """The rows from a table in the shared folder, so that the next pass starts with new workers' memory."""
    path = work_dir(rows.sparkSession, "benchmark-pass")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of each document that lie inside a window of the benchmark.

    Reads ``doc_id`` and ``text`` of both tables' rows; other columns are ignored.
    Returns one row per document row: doc_id, n_words, n_hit (words inside any
    occurrence), spans (word and character ranges, the end exclusive for
    characters), items (ids found, sorted as strings) and contaminated. A null
    or empty text has no words and no hits.
    """
    scanned, passes = docs.select("doc_id", "text"), []
    for scan in _scans(benchmark):
        if passes:
            scanned = _written(scanned)
        passes.append(f"scan_{len(passes)}")
        scanned = scanned.withColumn(passes[-1], scan)
    scanned = scanned.select("doc_id", F.col(passes[0])["n_words"].alias("n_words"),
                             F.concat(*[F.col(p)["spans"] for p in passes]).alias("spans"),
                             F.array_distinct(F.concat(*[F.col(p)["items"] for p in passes])).alias("items"))
    hit_words = F.array_distinct(F.flatten(
        F.transform("spans", lambda s: F.sequence(s["first_word"], s["last_word"]))))
    n_hit = F.size(hit_words).cast("long")
    return scanned.select("doc_id", "n_words", n_hit.alias("n_hit"), "spans",
                          F.array_sort("items").alias("items"), (n_hit > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any window of the benchmark, with all their columns."""
    mark = "_scan"
    while mark in docs.columns:
        mark += "_"
    for k, scan in enumerate(_scans(benchmark)):
        docs = (_written(docs) if k else docs).withColumn(mark, scan).filter(F.size(F.col(mark)["spans"]) == 0).drop(mark)
    return docs
