"""Overlapping token windows and retrieval chunks.

Word chunking never builds a document's whole text. The page texts are
shuffled once, by (document, block of page numbers). From that one
exchange, small per-page rows (how many pieces a page splits into at
whitespace, and whether it starts and ends inside a word) give, through a
scan over the small table of block totals, the number of words before each
block; each block's offset is then joined to its pages where they already
are, and one sort inside each block drops replayed pages and numbers every
word. Pages are cut into per-window slices and each window is assembled per
(document, window), gluing words cut by a page break back together. No task
ever holds more than one block or one window of one document, however large
or skewed the documents are.

Window law: with ``T`` tokens, size ``S`` and overlap ``O`` (stride
``S - O``) there are ``ceil(T / stride)`` windows and window ``i`` covers
tokens ``[stride*i, min(stride*i + S, T))``. Tail windows that lie wholly
inside the one before them are kept.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qanat.functions import text as tx
from qanat.functions.batches import in_parts
from qanat.operators import documents
from qanat.session import work_dir

WINDOW_SIZE = 400
WINDOW_OVERLAP = 80
BLOCK_BITS = 10
SUBWORD_BLOCK = 4000


def _check_settings(size: int, overlap: int) -> int:
    if size <= 0 or overlap < 0 or overlap >= size:
        raise ValueError(f"window size {size} and overlap {overlap} give no forward stride")
    return size - overlap


def _pieces(text: F.Column) -> F.Column:
    """Non-empty pieces of a page text split at whitespace runs."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), tx.WS_RUN, -1), lambda x: x != F.lit(""))


def _starts_in_word(text: F.Column) -> F.Column:
    return F.coalesce(text, F.lit("")).rlike("^" + tx.NON_WS_CLASS)


def _ends_in_word(text: F.Column) -> F.Column:
    return F.coalesce(text, F.lit("")).rlike(tx.NON_WS_CLASS + "\\z")


def _written(text: F.Column) -> F.Column:
    return F.coalesce(text, F.lit("")) != ""


def pages_by_block(page_texts: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Page texts hash-partitioned by (doc_id, blk), the one shuffle of the text.

    Both the small per-page statistics and the word positions are computed
    from this exchange, which Spark plans once and reuses. ``failed`` marks a
    decode-error row.
    Columns: doc_id, page_no, text, failed, blk.
    """
    blk = F.shiftright("page_no", block_bits)
    # Rows without a block cannot be placed; the predicate is spelled out so
    # that both readers of the exchange plan the same scan.
    return (page_texts.filter(F.col("doc_id").isNotNull() & F.col("page_no").isNotNull() & blk.isNotNull())
            .select("doc_id", "page_no", "text", F.col("error").isNotNull().alias("failed"), blk.alias("blk"))
            .repartition("doc_id", "blk"))


def page_word_stats(pages: DataFrame) -> DataFrame:
    """Per page of ``pages_by_block``: word pieces and how the page starts and ends.

    ``written`` tells whether the page has any characters: a page of white
    space has no pieces but still ends the word before it. Replayed pages give
    identical rows and are kept once, without leaving the (doc_id, blk)
    partitioning. Columns: doc_id, page_no, blk, n, s, e, written, failed.
    """
    t = F.col("text")
    return (pages.select("doc_id", "page_no", "blk", F.size(_pieces(t)).cast("long").alias("n"),
                         _starts_in_word(t).alias("s"), _ends_in_word(t).alias("e"), _written(t).alias("written"),
                         "failed")
            .dropDuplicates(["doc_id", "blk", "page_no"]))


def block_offsets(pages: DataFrame) -> DataFrame:
    """Per (document, block of pages): words before the block and the document's word count.

    ``pages`` is ``pages_by_block``. ``prev_last_e`` tells whether the last
    page with characters before the block ends inside a word, so that the block's
    first piece continues it. ``doc_failed`` tells that some page of the
    document failed to decode. Only the small per-block rows are shuffled for
    the scan over blocks. Columns: doc_id, blk, prev_last_e, words_before_blk,
    n_tokens, doc_failed.
    """
    p = page_word_stats(pages)
    nonempty = F.col("n") > 0
    before = Window.partitionBy("doc_id", "blk").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    prev_e = F.last(F.when(F.col("written"), F.col("e")), ignorenulls=True).over(before)
    p = p.withColumn("cont_in", nonempty & F.col("s") & F.coalesce(prev_e, F.lit(False)))
    text_order = F.when(F.col("written"), F.col("page_no"))
    blocks = p.groupBy("doc_id", "blk").agg(
        F.sum("n").alias("n_frag"),
        F.count(F.when(F.col("cont_in"), 1)).alias("joins_in"),
        F.min_by("s", text_order).alias("first_s"),
        F.max_by("e", text_order).alias("last_e"),
        F.max("failed").alias("blk_failed"),
    )
    over_doc = Window.partitionBy("doc_id").orderBy("blk")
    blocks_before = over_doc.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("prev_last_e", F.last("last_e", ignorenulls=True).over(blocks_before))
    cross = F.coalesce(F.col("first_s") & F.col("prev_last_e"), F.lit(False))
    blocks = blocks.withColumn("blk_words", F.col("n_frag") - F.col("joins_in") - cross.cast("long"))
    return blocks.select(
        "doc_id", "blk", "prev_last_e",
        F.coalesce(F.sum("blk_words").over(blocks_before), F.lit(0)).alias("words_before_blk"),
        F.sum("blk_words").over(Window.partitionBy("doc_id")).alias("n_tokens"),
        F.max("blk_failed").over(Window.partitionBy("doc_id")).alias("doc_failed"),
    )


def word_positions(pages: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per page with text: its pieces, the word number of the first one and the word count.

    ``pages`` is ``pages_by_block`` and ``blocks`` is ``block_offsets``
    (possibly restricted, with extra columns that are carried along); the
    join moves only the block rows. A page's first piece continues the
    previous word (``cont`` = 1) when the page starts with a non-space and
    the last page with characters before it ends with one.
    Columns: doc_id, page_no, frags, n, cont, first_tok, n_tokens and any
    extra columns of ``blocks``.
    """
    t = pages.join(blocks.hint("shuffle_hash"), ["doc_id", "blk"])
    in_blk = Window.partitionBy("doc_id", "blk").orderBy("page_no")
    before = in_blk.rowsBetween(Window.unboundedPreceding, -1)
    # Replayed copies and decode-error rows are skipped. Reading ``failed``
    # here keeps this branch's scan the same as the statistics branch's, so
    # the page exchange is shared.
    replay = F.coalesce(F.lag("page_no").over(in_blk) == F.col("page_no"), F.lit(False))
    t = t.withColumn("skip", replay | F.col("failed")).filter(~F.col("skip"))
    t = t.withColumn("frags", _pieces(F.col("text"))).withColumn("n", F.size("frags").cast("long"))
    nonempty = F.col("n") > 0
    prev_e = F.last(F.when(_written(F.col("text")), _ends_in_word(F.col("text"))), ignorenulls=True).over(before)
    cont = nonempty & _starts_in_word(F.col("text")) & F.coalesce(prev_e, F.col("prev_last_e"), F.lit(False))
    t = t.withColumn("cont", cont.cast("long"))
    starts_before = F.coalesce(F.sum(F.col("n") - F.col("cont")).over(before), F.lit(0))
    return (t.withColumn("first_tok", F.col("words_before_blk") + starts_before - F.col("cont"))
            .filter(nonempty)
            .drop("text", "failed", "blk", "skip", "prev_last_e", "words_before_blk"))


def word_windows(page_texts: DataFrame, size: int = WINDOW_SIZE, overlap: int = WINDOW_OVERLAP,
                 block_bits: int = BLOCK_BITS, docs: DataFrame | None = None) -> DataFrame:
    """Window texts before language cleaning: (doc_id, window_index, n_tokens, text, ...).

    Each page contributes one slice of its pieces to every window it
    overlaps. A slice carries its own leading space unless it opens the
    window or starts with the tail of a word cut by a page break, so joining
    the slices of a window in (token, page) order with no separator glues
    such words back. Every document with at least one word and no decode
    error is windowed; with ``docs`` (keyed by ``id``), only its documents
    are, and its other columns are carried to the windows through the small
    block table.
    """
    stride = _check_settings(size, overlap)
    pages = pages_by_block(page_texts, block_bits)
    blocks = block_offsets(pages).filter(~F.col("doc_failed")).drop("doc_failed")
    extra = []
    if docs is not None:
        extra = [c for c in docs.columns if c != "id"]
        blocks = blocks.join(docs.withColumnRenamed("id", "doc_id"), "doc_id")
    w = word_positions(pages, blocks)
    a = F.col("first_tok")
    z = F.col("first_tok") + F.col("n") - 1
    n_windows = F.ceil(F.col("n_tokens") / F.lit(stride)).cast("long")
    i_lo = F.greatest(F.lit(0).cast("long"), F.floor((a - F.lit(size)) / F.lit(stride)).cast("long") + 1)
    i_hi = F.least(F.floor(z / F.lit(stride)).cast("long"), n_windows - 1)
    parts = w.select("doc_id", "page_no", "frags", "cont", "n_tokens", *extra, a.alias("a"), z.alias("z"),
                     F.explode(F.sequence(i_lo, i_hi)).alias("i"))
    win_start = F.col("i") * stride
    s = F.greatest(F.col("a"), win_start)
    e = F.least(F.col("z"), win_start + (size - 1))
    glued_tail = (s == F.col("a")) & (F.col("cont") == 1)
    lead = F.when((s == win_start) | glued_tail, F.lit("")).otherwise(F.lit(" "))
    body = F.array_join(F.slice("frags", (s - F.col("a") + 1).cast("int"), (e - s + 1).cast("int")), " ")
    parts = parts.select("doc_id", "i", "n_tokens", *extra, s.alias("s"), "page_no",
                         F.concat(lead, body).alias("part"))
    return (parts.groupBy("doc_id", "i").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("s", "page_no", "part"))),
                                 lambda x: x["part"]), "").alias("text"),
        F.max("n_tokens").alias("n_tokens"), *[F.max(c).alias(c) for c in extra])
        .select("doc_id", F.col("i").cast("int").alias("window_index"),
                F.col("n_tokens").cast("int").alias("n_tokens"), "text", *extra))


def chunkable_documents(catalog: DataFrame, page_texts: DataFrame) -> DataFrame:
    """Catalog documents whose pages decoded without error: id, language, category."""
    failed = page_texts.filter(F.col("error").isNotNull()).select(F.col("doc_id").alias("id")).distinct()
    return catalog.select("id", "language", "category").join(failed, "id", "left_anti")


def cleaned_windows(catalog: DataFrame, page_texts: DataFrame, stride: int = WINDOW_SIZE, shared: int = 0) -> DataFrame:
    """Cleaned text in windows: for analyses that add up over a document without holding it whole.

    A window starts every ``stride`` words and also has the first ``shared`` words of
    the next one. Columns: id, language, category, cleaned_text. Every document with
    text has at least one window.
    """
    docs = catalog.select("id", "language", "category")
    return word_windows(page_texts, stride + shared, shared, docs=docs).select(
        F.col("doc_id").alias("id"), "language", "category", tx.language_normalize("text", "language").alias("cleaned_text"))


def _clean_windows(catalog: DataFrame, page_texts: DataFrame, size: int, overlap: int,
                   block_bits: int) -> DataFrame:
    docs = catalog.select("id", "language", "category")
    win = word_windows(page_texts, size, overlap, block_bits, docs=docs)
    out = win.select(F.col("doc_id").alias("id"), "window_index", "n_tokens", "language", "category",
                     tx.language_normalize("text", "language").alias("text"))
    # A single word that cleans to nothing means the cleaned text is ''.
    return out.filter(~((F.col("n_tokens") == 1) & (F.col("text") == "")))


def chunk_words(catalog: DataFrame, page_texts: DataFrame, size: int = WINDOW_SIZE,
                overlap: int = WINDOW_OVERLAP, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Retrieval chunks with words as tokens, in the chunk table's layout.

    Equal to splitting each document's cleaned text at every space and joining
    the words of each window with one space.
    """
    w = _clean_windows(catalog, page_texts, size, overlap, block_bits)
    return to_chunk_rows(w.withColumnRenamed("window_index", "chunk_index"))


def token_windows(catalog: DataFrame, page_texts: DataFrame, size: int = WINDOW_SIZE,
                  overlap: int = WINDOW_OVERLAP, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Token ranges of every window, flagging tails that add no new token."""
    stride = _check_settings(size, overlap)
    w = _clean_windows(catalog, page_texts, size, overlap, block_bits)
    i, n = F.col("window_index"), F.col("n_tokens")
    end = F.least(i * stride + size, n)
    prev_end = F.least((i - 1) * stride + size, n)
    return w.select("id", "window_index", (i * stride).cast("int").alias("start_token"),
                    end.cast("int").alias("end_token"), "n_tokens",
                    ((i > 0) & (end == prev_end)).alias("redundant"))


def to_chunk_rows(df: DataFrame) -> DataFrame:
    """(id, chunk_index, text, language, category) -> the chunk table layout."""
    doc_id = F.col("id").cast("string")
    return df.select(tx.chunk_id(doc_id, "chunk_index").alias("chunk_id"),
                     doc_id.alias("doc_id"),
                     F.col("chunk_index").cast("int").alias("chunk_index"),
                     "text", "language", F.col("category").alias("source_type"))


def chunk_characters(cleaned: DataFrame, size: int = WINDOW_SIZE,
                     overlap: int = WINDOW_OVERLAP) -> DataFrame:
    """Chunks from a one-token-per-character tokenizer with start and end tokens.

    For n code points T = n + 2; token k >= 1 is code point k - 1. Special
    tokens are dropped from chunk text, so a window holding only the end
    token gives '' and is still a chunk.

    The text is cut once into pieces whose length divides size and stride, and
    a window joins a slice of them, so the work grows with the text's length.
    """
    stride = _check_settings(size, overlap)
    step = math.gcd(size, stride)
    c = cleaned.filter(F.col("cleaned_text").isNotNull() & (F.col("cleaned_text") != ""))
    # A placeholder for the start token, so that characters and tokens have the same places.
    tokens = F.concat(F.lit("^"), F.col("cleaned_text"))
    c = c.select("id", "language", "category", F.char_length("cleaned_text").alias("n"),
                 F.regexp_extract_all(tokens, F.lit(f"(?s).{{1,{step}}}"), F.lit(0)).alias("pieces"))
    n_windows = F.ceil((F.col("n") + 2) / F.lit(stride)).cast("int")
    windows = F.transform(F.sequence(F.lit(0), n_windows - 1), lambda i: F.array_join(
        F.slice("pieces", i * (stride // step) + 1, F.lit(size // step)), ""))
    c = c.select("id", "language", "category", F.posexplode(windows).alias("i", "window"))
    text = F.when(F.col("i") == 0, F.expr("substring(window, 2)")).otherwise(F.col("window"))
    return to_chunk_rows(c.select("id", F.col("i").alias("chunk_index"), text.alias("text"), "language", "category"))


def chunk_stats(chunks: DataFrame) -> DataFrame:
    """Chunk counts and lengths per (language, source_type), empty chunks included."""
    length = F.char_length("text")
    return chunks.groupBy("language", "source_type").agg(
        F.count(F.lit(1)).alias("n_chunks"),
        F.countDistinct("doc_id").alias("n_docs"),
        F.avg(length).alias("avg_chars"),
        F.max(length).cast("int").alias("max_chars"),
        F.count(F.when(F.col("text") == "", 1)).alias("n_empty"),
    )


def _encode_blocks(model_path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tokens of each block of words, for a bounded amount of text at a time."""
    import sentencepiece as spm

    sp = spm.SentencePieceProcessor(model_file=model_path)
    start, end = ([t] if t >= 0 else [] for t in (sp.bos_id(), sp.eos_id()))
    for b in in_parts(batches, "text"):
        tokens = [(start if blk == 0 else []) + sp.encode(text) + (end if last else [])
                  for blk, last, text in zip(*(b.column(c).to_pylist() for c in ("blk", "last", "text")))]
        yield pa.RecordBatch.from_arrays(
            [*(b.column(c) for c in ("id", "blk", "language", "category")), pa.array(tokens, pa.list_(pa.int32()))],
            names=["id", "blk", "language", "category", "tokens"])


def _decode_windows(model_path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each window of tokens, for a bounded number of tokens at a time."""
    import sentencepiece as spm

    sp = spm.SentencePieceProcessor(model_file=model_path)
    special = (sp.bos_id(), sp.eos_id())
    for b in in_parts(batches, "tokens"):
        texts = [sp.decode([t for t in window if t not in special]) for window in b.column("tokens").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*(b.column(c) for c in ("id", "chunk_index", "language", "category")), pa.array(texts, pa.string())],
            names=["id", "chunk_index", "language", "category", "text"])


def chunk_subwords(catalog: DataFrame, page_texts: DataFrame, model_path: str, size: int = WINDOW_SIZE,
                   overlap: int = WINDOW_OVERLAP, block_words: int = SUBWORD_BLOCK) -> DataFrame:
    """Chunks cut from a multilingual SentencePiece token sequence.

    Each document counts with start and end tokens when the model has them, is
    cut into windows as in the window law, and each window is decoded without
    special tokens, so chunks carry the tokenizer's own normalisation. Columns
    are those of the chunk table.

    Blocks of whole words are encoded on their own, which gives the tokens of the
    whole text for models whose pieces do not cross spaces. The tokens are
    written once; block totals number them, and each window is assembled from
    its blocks, so that no task holds a whole document.
    """
    stride = _check_settings(size, overlap)
    spark = page_texts.sparkSession
    blocks = (_clean_windows(catalog, page_texts, block_words, 0, BLOCK_BITS)
              .withColumn("last", (F.col("window_index") + 1) * F.lit(block_words) >= F.col("n_tokens"))
              .select("id", F.col("window_index").alias("blk"), "last", "language", "category", "text"))

    where = work_dir(spark, "subword-blocks")
    encoded = "id long, blk int, language string, category string, tokens array<int>"
    blocks.mapInArrow(functools.partial(_encode_blocks, model_path), encoded).write.parquet(where)
    rows = spark.read.schema(encoded).parquet(where)

    before = Window.partitionBy("id").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    first = (rows.select("id", "blk", F.size("tokens").cast("long").alias("n")).filter("n > 0")
             .select("id", "blk", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("a")))
    a, z = F.col("a"), F.col("a") + F.col("n")
    i_lo = F.greatest(F.lit(0).cast("long"), F.floor((a - F.lit(size)) / F.lit(stride)).cast("long") + 1)
    i_hi = F.floor((z - 1) / F.lit(stride)).cast("long")

    def part(i: F.Column) -> F.Column:
        s, e = F.greatest(a, i * stride), F.least(z, i * stride + size)
        return F.struct(i.alias("i"), F.slice("tokens", (s - a + 1).cast("int"), (e - s).cast("int")).alias("part"))

    parts = (rows.join(first, ["id", "blk"])
             .select("id", "blk", "language", "category", F.inline(F.transform(F.sequence(i_lo, i_hi), part))))
    windows = parts.groupBy("id", F.col("i").cast("int").alias("chunk_index")).agg(
        F.max("language").alias("language"), F.max("category").alias("category"),
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("blk", "part"))), lambda x: x["part"])).alias("tokens"))
    return to_chunk_rows(windows.mapInArrow(
        functools.partial(_decode_windows, model_path), "id long, chunk_index int, language string, category string, text string"))


# Reference SQL (DuckDB, tables as views): words are the cleaned text split
# at every space; window i holds words [320 i, 320 i + 400).
CHUNK_WORDS_SQL = r"""
WITH c AS (""" + documents.CLEAN_TEXT_SQL + r"""),
t AS (SELECT id, language, category, string_split(cleaned_text, ' ') AS w
      FROM c WHERE cleaned_text IS NOT NULL AND cleaned_text <> ''
        AND id NOT IN (SELECT doc_id FROM page_texts WHERE error IS NOT NULL)),
k AS (SELECT id, language, category, w, unnest(range(0, len(w), 320)) AS p FROM t)
SELECT sha256(id::VARCHAR || '_' || (p // 320)::VARCHAR) AS chunk_id, id::VARCHAR AS doc_id,
       (p // 320)::INTEGER AS chunk_index, array_to_string(w[p + 1:p + 400], ' ') AS text,
       language, category AS source_type
FROM k
"""

TOKEN_WINDOWS_SQL = r"""
WITH c AS (""" + documents.CLEAN_TEXT_SQL + r"""),
t AS (SELECT id, len(string_split(cleaned_text, ' ')) AS n
      FROM c WHERE cleaned_text IS NOT NULL AND cleaned_text <> ''
        AND id NOT IN (SELECT doc_id FROM page_texts WHERE error IS NOT NULL)),
k AS (SELECT id, n, unnest(range(0, n, 320)) AS p FROM t)
SELECT id, (p // 320)::INTEGER AS window_index, p::INTEGER AS start_token,
       least(p + 400, n)::INTEGER AS end_token, n::INTEGER AS n_tokens,
       p > 0 AND least(p + 400, n) = least(p - 320 + 400, n) AS redundant
FROM k
"""

# One token per code point plus start and end tokens: code point k (1-based)
# is token k, so window tokens [320 i, 320 i + 400) hold code points
# max(320 i, 1) .. min(320 i + 400, n + 1) - 1.
CHUNK_CHARACTERS_SQL = r"""
WITH c AS (""" + documents.CLEAN_TEXT_SQL + r"""),
t AS (SELECT id, language, category, cleaned_text AS s, length(cleaned_text) AS n
      FROM c WHERE cleaned_text IS NOT NULL AND cleaned_text <> ''),
k AS (SELECT *, unnest(range(0, n + 2, 320)) AS p FROM t)
SELECT sha256(id::VARCHAR || '_' || (p // 320)::VARCHAR) AS chunk_id, id::VARCHAR AS doc_id,
       (p // 320)::INTEGER AS chunk_index,
       substring(s, greatest(p, 1), least(p + 400, n + 1) - greatest(p, 1)) AS text,
       language, category AS source_type
FROM k
"""

CHUNK_STATS_SQL = r"""
WITH k AS (""" + CHUNK_WORDS_SQL + r""")
SELECT language, source_type, count(*) AS n_chunks, count(DISTINCT doc_id) AS n_docs,
       avg(length(text)) AS avg_chars, max(length(text))::INTEGER AS max_chars,
       count(*) FILTER (WHERE text = '') AS n_empty
FROM k GROUP BY language, source_type
"""
