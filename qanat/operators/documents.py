"""Document text: assembly from decoded pages, rejects, cleaning and profiles.

Page rows are combined in two steps, first within blocks of at most
``2**block_bits`` page numbers and then per document, so a document with a
huge number of pages is concatenated by many tasks before the last step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qanat.functions import text as tx
from qanat.sources.tables import pages_once

BLOCK_BITS = 10


def _ordered_join(items: F.Column, sep: str = "") -> F.Column:
    """Join the ``text`` fields of an array of (order, text) structs in order."""
    return F.array_join(F.transform(F.array_sort(items), lambda x: x["text"]), sep)


def page_blocks(page_texts: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Per (doc_id, block): page text joined in page order, page count, first error.

    Replayed pages are exact copies, so collecting a set of (page_no, text,
    error) drops them without a shuffle of its own.
    """
    p = (page_texts.select("doc_id", "page_no", F.coalesce("text", F.lit("")).alias("text"), "error")
         .withColumn("blk", F.shiftright("page_no", block_bits)))
    g = p.groupBy("doc_id", "blk").agg(F.collect_set(F.struct("page_no", "text", "error")).alias("pages"))
    pages = F.array_sort(F.col("pages"))
    errors = F.filter(pages, lambda x: x["error"].isNotNull())
    return g.select(
        "doc_id", "blk",
        F.array_join(F.transform(pages, lambda x: x["text"]), "").alias("text"),
        F.size("pages").alias("n_pages"),
        F.when(F.size(errors) > 0, F.struct(errors[0]["page_no"].alias("page_no"),
                                            errors[0]["error"].alias("error"))).alias("first_error"),
    )


def assemble_document_text(catalog: DataFrame, page_texts: DataFrame,
                           block_bits: int = BLOCK_BITS) -> DataFrame:
    """Whole raw text of each catalog document that has page rows.

    A document with any decode error gets that error (lowest page) and NULL text.
    Otherwise its pages are joined by page number with no separator, then the
    ends are stripped of whitespace; blank text becomes NULL.
    Columns: id, language, category, raw_text, num_pages, error.
    """
    docs = page_blocks(page_texts, block_bits).groupBy("doc_id").agg(
        _ordered_join(F.collect_list(F.struct("blk", "text"))).alias("joined"),
        F.sum("n_pages").cast("int").alias("num_pages"),
        F.min("first_error").alias("first_error"),
    )
    stripped = tx.strip_ws("joined")
    docs = docs.select(
        F.col("doc_id").alias("id"),
        F.when(F.col("first_error").isNull() & (stripped != ""), stripped).alias("raw_text"),
        "num_pages",
        F.col("first_error.error").alias("error"),
    )
    cat = catalog.select("id", "language", "category")
    return cat.join(docs, "id").select("id", "language", "category", "raw_text", "num_pages", "error")


def extraction_rejects(catalog: DataFrame, assembled: DataFrame) -> DataFrame:
    """Catalog documents that yield no text, with one reason each.

    'no_pages' (no page rows), 'extract_error' (decode failure, error kept) or
    'blank' (only whitespace). Columns: id, reason, error.
    """
    a = assembled.select("id", "raw_text", "error", F.lit(True).alias("has_pages"))
    j = catalog.select("id").join(a, "id", "left")
    reason = (F.when(F.col("has_pages").isNull(), F.lit("no_pages"))
              .when(F.col("error").isNotNull(), F.lit("extract_error"))
              .otherwise(F.lit("blank")))
    return j.filter(F.col("raw_text").isNull()).select("id", reason.alias("reason"), "error")


def page_outcomes(page_texts: DataFrame) -> DataFrame:
    """Per document with page rows: whether any page holds a non-space, and its first decode error.

    One aggregation of two small per-page values, combined map-side, so no
    document's text is ever concatenated to tell blank and failed documents
    apart. ``error`` is that of the lowest failed page.
    Columns: id, has_text, error.
    """
    has_word = F.coalesce(F.col("text"), F.lit("")).rlike(tx.NON_WS_CLASS)
    return (page_texts.groupBy(F.col("doc_id").alias("id")).agg(
                F.max(has_word).alias("has_text"),
                F.min(F.when(F.col("error").isNotNull(), F.struct("page_no", "error"))).alias("first_error"))
            .select("id", "has_text", F.col("first_error.error").alias("error")))


def text_rejects(catalog: DataFrame, page_texts: DataFrame) -> DataFrame:
    """Catalog documents that yield no text, from page flags alone.

    The same rows as ``extraction_rejects`` over the assembled text:
    'no_pages', 'extract_error' (error kept) or 'blank'. Columns: id, reason, error.
    """
    o = page_outcomes(page_texts).withColumn("has_pages", F.lit(True))
    j = catalog.select("id").join(o, "id", "left")
    reason = (F.when(F.col("has_pages").isNull(), F.lit("no_pages"))
              .when(F.col("error").isNotNull(), F.lit("extract_error"))
              .otherwise(F.lit("blank")))
    keep = F.col("has_pages").isNull() | F.col("error").isNotNull() | ~F.col("has_text")
    return j.filter(keep).select("id", reason.alias("reason"), "error")


def normalize_whitespace(assembled: DataFrame) -> DataFrame:
    """Documents with text: every whitespace run becomes one space, ends stripped."""
    return (assembled.filter(F.col("raw_text").isNotNull())
            .select("id", tx.collapse_whitespace("raw_text").alias("text")))


def normalize_arabic_documents(assembled: DataFrame) -> DataFrame:
    """Arabic documents (language exactly 'ar'): marks and tatweel removed, alef folded."""
    return (assembled.filter(F.col("raw_text").isNotNull() & (F.col("language") == "ar"))
            .select("id", tx.normalize_arabic(tx.collapse_whitespace("raw_text")).alias("text")))


def normalize_french_documents(assembled: DataFrame) -> DataFrame:
    """French documents (language exactly 'fr'): guillemets become apostrophes."""
    return (assembled.filter(F.col("raw_text").isNotNull() & (F.col("language") == "fr"))
            .select("id", tx.normalize_french(tx.collapse_whitespace("raw_text")).alias("text")))


def clean_documents(assembled: DataFrame) -> DataFrame:
    """Per-language cleaning of every document with text: the input of chunking.

    Columns: id, language, category, cleaned_text.
    """
    return (assembled.filter(F.col("raw_text").isNotNull())
            .select("id", "language", "category",
                    tx.clean_text("raw_text", "language").alias("cleaned_text")))


def document_size_profile(catalog: DataFrame, page_texts: DataFrame,
                          assembled: DataFrame) -> DataFrame:
    """Pages, blank pages and characters of each catalog document with pages.

    share_of_pages is the document's share of all distinct catalog page rows,
    which shows giant documents before chunking.
    """
    ids = catalog.select(F.col("id").alias("doc_id"))
    pages = pages_once(page_texts).join(ids, "doc_id", "left_semi")
    blank = F.col("text").isNull() | (tx.strip_ws("text") == "")
    per_doc = pages.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count(F.when(blank, 1)).alias("n_blank_pages"),
    )
    all_pages = pages.agg(F.count(F.lit(1))).scalar()
    sizes = assembled.select(F.col("id").alias("doc_id"),
                             F.coalesce(F.char_length("raw_text"), F.lit(0)).cast("long").alias("n_chars"))
    return (per_doc.join(sizes, "doc_id", "left")
            .select(F.col("doc_id").alias("id"), "n_pages", "n_blank_pages",
                    F.coalesce("n_chars", F.lit(0)).cast("long").alias("n_chars"),
                    (F.col("n_pages") / all_pages).alias("share_of_pages")))


def orphan_page_texts(catalog: DataFrame, page_texts: DataFrame) -> DataFrame:
    """Page text of documents that are not in the catalog, per document."""
    ids = catalog.select(F.col("id").alias("doc_id"))
    return (pages_once(page_texts).join(ids, "doc_id", "left_anti")
            .groupBy("doc_id").agg(
                F.count(F.lit(1)).alias("n_pages"),
                F.coalesce(F.sum(F.char_length("text")), F.lit(0)).cast("long").alias("n_chars"),
                F.max("extracted_at").alias("last_extracted_at")))


# Script ranges used to check declared languages: Arabic letters in
# U+0600-U+06FF, U+FB50-U+FDFF and U+FE70-U+FEFF; Latin letters are ASCII
# letters plus U+00C0-U+024F without U+00D7 and U+00F7.
ARABIC_SCRIPT = "[\\x{0600}-\\x{06FF}\\x{FB50}-\\x{FDFF}\\x{FE70}-\\x{FEFF}]"
LATIN_SCRIPT = "[A-Za-z\\x{00C0}-\\x{00D6}\\x{00D8}-\\x{00F6}\\x{00F8}-\\x{024F}]"


def script_language_check(cleaned: DataFrame) -> DataFrame:
    """Compare each document's declared language with the script of its text.

    ``cleaned`` has whole documents or windows of them; letters add up either way.
    """
    c = cleaned.filter(F.col("cleaned_text").isNotNull())
    n_ar = F.char_length(F.regexp_replace("cleaned_text", "[^" + ARABIC_SCRIPT[1:], ""))
    n_la = F.char_length(F.regexp_replace("cleaned_text", "[^" + LATIN_SCRIPT[1:], ""))
    c = c.groupBy("id", "language").agg(F.sum(n_ar).alias("n_ar"), F.sum(n_la).alias("n_la"))
    script = (F.when(F.col("n_ar") > F.col("n_la"), F.lit("ar"))
              .when(F.col("n_la") > 0, F.lit("fr")))
    return (c.withColumn("script", script)
            .select("id", "language", "script",
                    (F.col("script").isNotNull()
                     & ~F.col("script").eqNullSafe(F.col("language"))).alias("mismatch")))


# Reference SQL (DuckDB, tables as views) for the document text queries.
# Whitespace is the Python set: the separator category Z plus U+0009-U+000D,
# U+001C-U+001F and U+0085.
ASSEMBLE_DOCUMENT_TEXT_SQL = r"""
WITH p AS (SELECT DISTINCT doc_id, page_no, text, error FROM page_texts),
d AS (
  SELECT c.id, c.language, c.category,
         string_agg(coalesce(p.text, ''), '' ORDER BY p.page_no) AS joined,
         count(*)::INTEGER AS num_pages,
         arg_min(p.error, p.page_no) FILTER (WHERE p.error IS NOT NULL) AS error
  FROM law_documents c JOIN p ON p.doc_id = c.id
  GROUP BY c.id, c.language, c.category)
SELECT id, language, category,
       CASE WHEN error IS NULL THEN nullif(regexp_replace(joined,
            '^[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+|[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '')
       END AS raw_text,
       num_pages, error
FROM d
"""

CLEAN_TEXT_SQL = r"""
WITH a AS (""" + ASSEMBLE_DOCUMENT_TEXT_SQL + r"""),
w AS (SELECT id, language, category,
             trim(regexp_replace(raw_text, '[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+', ' ', 'g')) AS t
      FROM a WHERE raw_text IS NOT NULL)
SELECT id, language, category,
       CASE WHEN language = 'ar'
              THEN translate(regexp_replace(t, '[\x{0610}-\x{061A}\x{064B}-\x{065F}\x{0640}]', '', 'g'), 'أإآ', 'ااا')
            WHEN language = 'fr' THEN translate(t, '«»', '''''')
            ELSE t END AS cleaned_text
FROM w
"""

ORPHAN_PAGE_TEXTS_SQL = r"""
WITH p AS (SELECT DISTINCT doc_id, page_no, text, extracted_at FROM page_texts)
SELECT doc_id, count(*) AS n_pages, coalesce(sum(length(text)), 0)::BIGINT AS n_chars,
       max(extracted_at) AS last_extracted_at
FROM p WHERE doc_id NOT IN (SELECT id FROM law_documents) GROUP BY doc_id
"""

EXTRACTION_REJECTS_SQL = r"""
WITH a AS (""" + ASSEMBLE_DOCUMENT_TEXT_SQL + r""")
SELECT c.id,
       CASE WHEN a.id IS NULL THEN 'no_pages' WHEN a.error IS NOT NULL THEN 'extract_error' ELSE 'blank' END
         AS reason,
       a.error
FROM law_documents c LEFT JOIN a ON a.id = c.id
WHERE a.raw_text IS NULL
"""

NORMALIZE_WHITESPACE_SQL = r"""
WITH a AS (""" + ASSEMBLE_DOCUMENT_TEXT_SQL + r""")
SELECT id, trim(regexp_replace(raw_text, '[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+', ' ', 'g')) AS text
FROM a WHERE raw_text IS NOT NULL
"""

NORMALIZE_ARABIC_SQL = r"""
WITH a AS (""" + ASSEMBLE_DOCUMENT_TEXT_SQL + r""")
SELECT id, translate(regexp_replace(
         trim(regexp_replace(raw_text, '[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+', ' ', 'g')),
         '[\x{0610}-\x{061A}\x{064B}-\x{065F}\x{0640}]', '', 'g'), 'أإآ', 'ااا') AS text
FROM a WHERE raw_text IS NOT NULL AND language = 'ar'
"""

NORMALIZE_FRENCH_SQL = r"""
WITH a AS (""" + ASSEMBLE_DOCUMENT_TEXT_SQL + r""")
SELECT id, translate(trim(regexp_replace(raw_text, '[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+', ' ', 'g')),
                     '«»', '''''') AS text
FROM a WHERE raw_text IS NOT NULL AND language = 'fr'
"""

DOCUMENT_SIZE_PROFILE_SQL = r"""
WITH p AS (SELECT doc_id, page_no, any_value(text) AS text FROM page_texts
           WHERE doc_id IN (SELECT id FROM law_documents) GROUP BY doc_id, page_no),
per AS (SELECT doc_id, count(*) AS n_pages,
               count(*) FILTER (WHERE text IS NULL
                                OR regexp_matches(text, '^[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]*$'))
                 AS n_blank_pages
        FROM p GROUP BY doc_id),
tot AS (SELECT count(*) AS n FROM p),
a AS (""" + ASSEMBLE_DOCUMENT_TEXT_SQL + r""")
SELECT per.doc_id AS id, n_pages, n_blank_pages, coalesce(length(a.raw_text), 0)::BIGINT AS n_chars,
       n_pages / tot.n AS share_of_pages
FROM per LEFT JOIN a ON a.id = per.doc_id CROSS JOIN tot
"""

SCRIPT_LANGUAGE_CHECK_SQL = r"""
WITH c AS (""" + CLEAN_TEXT_SQL + r"""),
n AS (SELECT id, language,
             length(regexp_replace(cleaned_text, '[^\x{0600}-\x{06FF}\x{FB50}-\x{FDFF}\x{FE70}-\x{FEFF}]', '', 'g'))
               AS n_ar,
             length(regexp_replace(cleaned_text, '[^A-Za-z\x{00C0}-\x{00D6}\x{00D8}-\x{00F6}\x{00F8}-\x{024F}]',
                                   '', 'g')) AS n_la
      FROM c WHERE cleaned_text IS NOT NULL),
s AS (SELECT id, language, CASE WHEN n_ar > n_la THEN 'ar' WHEN n_la > 0 THEN 'fr' END AS script FROM n)
SELECT id, language, script, script IS NOT NULL AND script IS DISTINCT FROM language AS mismatch FROM s
"""
