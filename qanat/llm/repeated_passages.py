"""Remove long passages that occur more than once anywhere in a corpus.

A byte goes if it lies in a string of 200 bytes that also starts at another place,
in the same text or in another one. The work is divided so that both places of such
a string meet:

1. Every window of 200 bytes has an anchor: the 24-byte string in it with the
   smallest hash. Equal windows have equal anchors. Neighbouring windows mostly
   share theirs, so a text has one anchor for about 90 bytes.
2. Counting anchors, which are small, shows which ones occur in several places.
   Only the windows around those can be repeated, and only their bytes are
   gathered, by anchor.
3. The gathered bytes are searched with a Burrows-Wheeler transform. Backward
   extension turns its intervals of suffixes with a common prefix into those with a
   longer one, in order of length, and stops at 200 bytes. Every interval left with
   two or more suffixes is a repeated string.

An anchor in a notice that a third of all documents carry has very many places. Whole copies of
their bytes count once, but where the notice ends, each document goes on with words of its own. So if
an anchor has too many different surroundings for one task, these are divided by longer anchors, step
by step up to 200 bytes, and most of them are then alone with theirs.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from qanat.llm.text import in_parts, slices
from qanat.session import work_dir

LENGTH = 200
#: Bytes of an anchor, and of those that divide the surroundings of a frequent one. Multiples of eight.
ANCHORS = (24, 128, 176, 192, LENGTH)
#: Different surroundings of an anchor that one task searches.
CROWD = 4096
#: Bytes by which an interval's common prefix grows in one extension.
SYMBOL = 8
#: Bytes in one transform, before the last anchor's are added. Three ranks must fit into 64 bits, so a
#: block has less than 2**21; a crowd has 4096 times 376 bytes at most.
BLOCK = 1 << 18
#: Hashes of stretches that a task remembers, to send the bytes of a frequent one only twice.
REMEMBERED = 100_000


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor: the number of its text, its hash, its first window and the number of its windows.

    The texts are read in one piece; windows that run over the end of a text are left out.
    """
    data, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
    windows = len(data) - LENGTH + 1
    if windows <= 0:
        return (np.empty(0, dtype=np.int64),) * 4
    word = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))  # eight bytes from each position on
    n = len(data) - length + 1
    mixed, factor = np.zeros(n, dtype=np.uint64), 1
    for at in range(0, length, 8):
        factor = factor * 0x9E3779B97F4A7C15 % (1 << 64)
        mixed ^= word[at:at + n] * np.uint64(factor)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    # The minimum over each window, from running minima of blocks of a window's length.
    width = LENGTH - length + 1
    blocks = np.pad(mixed, (0, -n % width), constant_values=np.iinfo(np.uint64).max).reshape(-1, width)
    up = np.minimum.accumulate(blocks, axis=1).ravel()
    down = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(down[:windows], up[width - 1:width - 1 + windows])
    new = np.ones(windows, dtype=bool)
    # The leftmost of equal minima counts; after the window that begins with it, the next one does.
    new[1:] = (least[1:] != least[:-1]) | (mixed[:windows - 1] == least[:-1])
    starts = np.concatenate([[0], ends[:-1]])
    stops = np.minimum(np.maximum(ends - LENGTH + 1, starts), windows)  # after each text's last window
    new[starts[starts < windows]] = True
    new[stops[stops < windows]] = True
    first = np.flatnonzero(new)
    owner = np.searchsorted(ends, first, "right")
    count = np.diff(np.append(first, windows))
    inside = first < stops[owner]
    first, owner = first[inside], owner[inside]
    return owner, least[first].view(np.int64), first - starts[owner], count[inside]


def suffix_order(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes sorted by at least ``LENGTH`` bytes, and the rank of each suffix's first symbol.

    Ranks by a number of bytes give those by three times as many.
    """
    n = len(data)
    padded = data.tobytes() + bytes(SYMBOL)
    keys = np.ndarray((n,), ">u8", padded, 0, (1,)).astype(np.uint64)  # the symbol at each position
    bits, symbol, length = np.uint64(n.bit_length()), None, SYMBOL
    while True:
        order = np.argsort(keys)
        ranked = keys[order]
        rank = np.empty(n, dtype=np.uint64)
        rank[order] = np.cumsum(np.concatenate([[True], ranked[1:] != ranked[:-1]]), dtype=np.uint64)
        symbol = rank if symbol is None else symbol
        if length >= LENGTH:
            return order, symbol
        padded = np.concatenate([rank, np.zeros(2 * length, np.uint64)])
        keys = rank << bits | padded[length:length + n]
        keys = keys << bits | padded[2 * length:2 * length + n]
        length *= 3


def repeated_starts(data: np.ndarray) -> np.ndarray:
    """Whether the ``LENGTH`` bytes from each position on also start at another one.

    Positions within ``LENGTH`` of the end have no meaning.
    """
    order, symbol = suffix_order(data)
    place = np.empty(len(data), dtype=np.int32)
    place[order] = np.arange(len(data), dtype=np.int32)
    # The text is read in symbols of eight bytes. In the transform, the suffix at ``shorter``
    # is preceded by the first symbol of the suffix at the same place of ``order``.
    shorter = place[np.minimum(order + SYMBOL, len(data) - 1)]
    first = symbol[order]
    split = np.ones(len(data), dtype=bool)  # whether an interval begins at each place
    split[1:] = first[1:] != first[:-1]
    joined = np.flatnonzero(~split)
    a, b = shorter[joined - 1], shorter[joined]
    for _ in range(LENGTH // SYMBOL - 1):
        # Extended backward by a symbol, suffixes stay together if they were without it.
        interval = np.cumsum(split, dtype=np.int32)
        apart = interval[a] != interval[b]
        split[joined[apart]] = True
        joined, a, b = joined[~apart], a[~apart], b[~apart]
    repeated = np.zeros(len(data), dtype=bool)
    repeated[order[joined]] = repeated[order[joined - 1]] = True
    return repeated


def _spans(starts: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs of the bytes covered by windows that begin at ``starts`` (sorted)."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > LENGTH)
    first, last = starts[np.r_[0, cut + 1]], starts[np.r_[cut, len(starts) - 1]]
    return list(zip(first.tolist(), (last + LENGTH).tolist(), strict=True))


def anchors_of_long(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """As ``anchors``, in blocks of bounded size; a long text is read in parts that share all but one byte of a window."""
    parts, size = [], 0  # number of the text, place in it, bytes
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text) - LENGTH + 1), BLOCK):
            parts.append((i, at, text[at:at + BLOCK + LENGTH - 1]))
            size += len(parts[-1][2])
            if size >= BLOCK:
                yield _anchors_of_parts(parts, length)
                parts, size = [], 0
    if parts:
        yield _anchors_of_parts(parts, length)


def _anchors_of_parts(parts: list[tuple[int, int, bytes]], length: int):
    owner, hashes, first, windows = anchors([data for _, _, data in parts], length)
    texts, starts = (np.array([p[i] for p in parts], dtype=np.int64) for i in (0, 1))
    return texts[owner], hashes, first + starts[owner], windows


TEXT_KEY = ["h1", "h2"]
STRETCHES = "anchor long, h1 long, h2 long, start int, s1 long, s2 long, data binary"
SPANS = "h1 long, h2 long, start int, end int"


def _text_key(column: str) -> list[Column]:
    text = F.coalesce(column, F.lit(""))
    return [F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2")]


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else ([] for _ in fields)
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields, strict=True)],
                                      names=[name for name, _ in fields])


def _bytes(texts: pa.Array) -> list[bytes | None]:
    return texts.cast(pa.binary()).to_pylist()


def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(h1, h2, row, text) -> a row for each anchor."""
    for part in (part for batch in batches for part in slices(batch, "text")):
        for owner, hashes, first, windows in anchors_of_long(_bytes(part["text"]), ANCHORS[0]):
            own = {c: part[c].to_numpy()[owner] for c in ("h1", "h2", "row")}
            yield pa.RecordBatch.from_pydict(
                {"anchor": hashes, **own, "start": first.astype(np.int32), "windows": windows.astype(np.int32)})


class Stretches:
    """Collects the bytes around anchors; those that a task has seen twice are named by their hash alone."""

    def __init__(self):
        self.seen: dict[bytes, int] = {}
        self.rows: list[tuple] = []
        self.size = 0

    def add(self, anchor: int, h1: int, h2: int, start: int, data: bytes) -> None:
        key = xxhash.xxh3_128_digest(data)
        times = self.seen.get(key, 0)
        if times < 2:
            if len(self.seen) >= REMEMBERED:
                self.seen.clear()
            self.seen[key] = times + 1
            self.size += len(data)
        s1, s2 = (int.from_bytes(half, "little", signed=True) for half in (key[:8], key[8:]))
        self.rows.append((anchor, h1, h2, start, s1, s2, data if times < 2 else None))

    def batches(self, last: bool = False) -> Iterator[pa.RecordBatch]:
        if self.rows and (last or self.size >= 1 << 20 or len(self.rows) >= 10_000):
            yield _batch(self.rows, STRETCHES)
            self.rows, self.size = [], 0


def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(h1, h2, text, places) -> the bytes of each anchor's windows."""
    out = Stretches()
    for part in (part for batch in batches for part in slices(batch, "text")):
        for h1, h2, text, places in zip(*(part[c].to_pylist() for c in TEXT_KEY), _bytes(part["text"]),
                                        part["places"].to_pylist(), strict=True):
            for p in places:
                out.add(p["anchor"], h1, h2, p["start"], text[p["start"]:p["start"] + p["windows"] - 1 + LENGTH])
                yield from out.batches()
    yield from out.batches(last=True)


def divide(length: int):
    """(s1, s2, data) -> the parts of each stretch around anchors of ``length`` bytes."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = Stretches()
        for part in (part for batch in batches for part in slices(batch, "data")):
            s1, s2, data = (part[c].to_pylist() for c in ("s1", "s2", "data"))
            for found in anchors_of_long(data, length):
                for i, anchor, start, windows in zip(*(x.tolist() for x in found), strict=True):
                    out.add(anchor, s1[i], s2[i], start, data[i][start:start + windows - 1 + LENGTH])
                yield from out.batches()
        yield from out.batches(last=True)
    return parts


def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings among stretches, sorted by anchor -> (h1, h2, start, end), where h1 and h2 name the stretch."""
    held: list[tuple[int, int, bytes, bool]] = []  # stretches to search, and whether each has several places
    own: dict[tuple[int, int], list] = {}  # those of the latest anchor
    n_bytes, last = 0, None

    def whole() -> list[tuple]:
        return [(s1, s2, 0, len(data)) for (s1, s2), (data, several) in own.items() if several]

    for batch in batches:
        out = []
        for anchor, s1, s2, data in zip(*(batch[c].to_pylist() for c in ("anchor", "s1", "s2", "data")), strict=True):
            if anchor != last:
                out += whole()
                if len(own) > 1:
                    held += [(*key, *stretch) for key, stretch in own.items()]
                    n_bytes += sum(len(stretch[0]) for stretch in own.values())
                if n_bytes >= BLOCK:
                    out += _search(held)
                    held, n_bytes = [], 0
                own, last = {}, anchor
            if (s1, s2) in own:
                own[s1, s2][1] = True
            else:
                own[s1, s2] = [data, False]
        yield _batch(out, SPANS)
    if len(own) > 1:
        held += [(*key, *stretch) for key, stretch in own.items()]
    yield _batch(whole() + (_search(held) if held else []), SPANS)


def _search(stretches: list[tuple[int, int, bytes, bool]]) -> list[tuple]:
    # 0xFF is no UTF-8 byte, so nothing that runs over the end of a stretch equals real text.
    repeated = repeated_starts(np.frombuffer(b"\xff".join(data for _, _, data, _ in stretches), np.uint8))
    out, at = [], 0
    for s1, s2, data, several in stretches:
        if not several:
            out += [(s1, s2, a, b) for a, b in _spans(np.flatnonzero(repeated[at:at + len(data) - LENGTH + 1]))]
        at += len(data) + 1
    return out


def spans_of_stretches(stretches: DataFrame, work: str, level: int = 0) -> DataFrame:
    """(h1, h2, start, end) of the repeated strings in the texts that ``stretches`` come from."""
    spark = stretches.sparkSession
    path = f"{work}/stretches-{level}"
    stretches.write.parquet(path)
    stretches = spark.read.schema(STRETCHES).parquet(path)
    shown, found = stretches.filter("data is not null"), []
    if ANCHORS[level] < LENGTH:
        crowds = (stretches.groupBy("anchor", "s1", "s2").agg(F.count(F.lit(1)).alias("n"))
                  .groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > CROWD).select("anchor"))
        seen = Observation(f"crowds-{level}")
        crowds.observe(seen, F.count(F.lit(1)).alias("n")).write.parquet(f"{work}/crowds-{level}")
        if seen.get["n"]:
            crowds = spark.read.schema("anchor long").parquet(f"{work}/crowds-{level}")
            parts = shown.join(crowds, "anchor").select("s1", "s2", "data").mapInArrow(divide(ANCHORS[level + 1]), STRETCHES)
            found.append(spans_of_stretches(parts, work, level + 1))
            shown = shown.join(crowds, "anchor", "left_anti")
    found.append(shown.select("anchor", "s1", "s2", "data").repartition("anchor").sortWithinPartitions("anchor")
                 .mapInArrow(search, SPANS))
    spans = (functools.reduce(DataFrame.unionByName, found).groupBy(F.col("h1").alias("s1"), F.col("h2").alias("s2"))
             .agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    start = F.col("start")
    return (stretches.select("h1", "h2", "start", "s1", "s2").join(spans, ["s1", "s2"])
            .select("h1", "h2", start, F.explode("spans").alias("span"))
            .select("h1", "h2", (start + F.col("span.start")).alias("start"), (start + F.col("span.end")).alias("end")))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(h1, h2, spans) of the texts that share a passage with another text or repeat their own.

    ``texts`` has the key h1, h2, a number ``row`` and the text. Whole copies of a text are
    one text here.
    """
    found = texts.mapInArrow(list_anchors, "anchor long, h1 long, h2 long, row long, start int, windows int")
    place = F.xxhash64("h1", "h2", "start")
    shared = (found.groupBy("anchor").agg(F.min(place).alias("a"), F.max(place).alias("b")).filter("a <> b").select("anchor"))
    wanted = (found.join(shared, "anchor").groupBy(*TEXT_KEY)
              .agg(F.min("row").alias("row"), F.collect_set(F.struct("anchor", "start", "windows")).alias("places")))
    gathered = texts.join(wanted, [*TEXT_KEY, "row"]).select("h1", "h2", "text", "places").mapInArrow(gather, STRETCHES)
    return (spans_of_stretches(gathered, work_dir(texts.sparkSession, "repeated-passages")).groupBy(*TEXT_KEY)
            .agg(F.collect_set(F.struct("start", "end")).alias("spans")))


def cut_spans(data: bytes, spans: list[dict] | None, copied: bool) -> tuple[bytes, int]:
    """What is left without the spans, and how many maximal runs went; a copied text goes whole."""
    if copied and len(data) >= LENGTH:
        return b"", 1
    kept, at, runs = [], 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if start > at or not runs:
            kept.append(data[at:start])
            runs += 1
        at = max(at, end)
    kept.append(data[at:])
    return b"".join(kept), runs


def remove_repeated(docs: DataFrame, name: str = "cut", whole_characters: bool = False) -> DataFrame:
    """Cut every repeated string of 200 bytes or more out of all documents.

    Reads ``text`` and keeps the other columns of ``docs``. Adds a struct ``name``: n_bytes,
    n_removed, n_spans (maximal runs removed) and kept, the bytes that remain, joined.
    They can start or end within a character; with ``whole_characters``, one cut in two
    goes whole and ``kept`` is a string. A null text counts as an empty one, and
    texts under 200 bytes stay whole. All places of a repeated string go, so repeated
    rows of such length are emptied.
    """
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), *_text_key("text"))  # no column of theirs can clash
    texts = (docs.filter(F.octet_length("text") >= LENGTH)
             .select(*_text_key("text"), F.xxhash64("doc_id").alias("row"), "text"))
    spans = repeated_spans(texts)
    copies = texts.groupBy(*TEXT_KEY).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(
        *TEXT_KEY, F.lit(True).alias("copied"))
    marked = spans.join(copies, TEXT_KEY, "full")

    @F.arrow_udf(f"n_bytes long, n_removed long, n_spans long, kept {'string' if whole_characters else 'binary'}")
    def cut_text(texts: pa.Array, spans: pa.Array, copied: pa.Array) -> pa.Array:
        return in_parts(cut_part, texts, spans, copied)

    def cut_part(texts: pa.Array, spans: pa.Array, copied: pa.Array) -> pa.Array:
        data = [t or b"" for t in _bytes(texts)]
        left = [cut_spans(d, own, bool(whole))
                for d, own, whole in zip(data, spans.to_pylist(), copied.to_pylist(), strict=True)]
        rest = (pa.array([kept.decode(errors="ignore") for kept, _ in left], pa.string()) if whole_characters
                else pa.array([kept for kept, _ in left], pa.binary()))
        return pa.StructArray.from_arrays(
            [pa.array([len(d) for d in data], pa.int64()),
             pa.array([len(d) - len(kept) for d, (kept, _) in zip(data, left, strict=True)], pa.int64()),
             pa.array([runs for _, runs in left], pa.int64()), rest],
            ["n_bytes", "n_removed", "n_spans", "kept"])

    cut = cut_text.asNondeterministic()("doc.text", "spans", "copied")  # so that no filter runs it twice
    return keyed.join(marked, TEXT_KEY, "left").select("doc.*", cut.alias(name))


def without_repeated(docs: DataFrame) -> DataFrame:
    """The documents with their repeated passages cut out, with all their columns.

    A character cut in two goes whole. If there is a column ``n_chars``, it follows
    the text. A document that loses its whole text goes; one without text stays.
    """
    mark = "_cut"
    while mark in docs.columns:
        mark += "_"
    found = remove_repeated(docs, mark, whole_characters=True)
    left = found.filter((F.col(mark)["n_removed"] == 0) | (F.col(mark)["n_removed"] < F.col(mark)["n_bytes"]))
    changed = F.col(mark)["n_removed"] > 0
    left = left.withColumn("text", F.when(changed, F.col(mark)["kept"]).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        left = left.withColumn("n_chars", F.when(changed, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return left.select(*docs.columns)
