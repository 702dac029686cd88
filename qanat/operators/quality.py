"""Run checks: table gates, stage counts, previews and reject overviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qanat.operators import chunking, documents


class GateFailed(RuntimeError):
    """A gate found an empty table; later steps of the run must not start."""


def table_gate(table: DataFrame, table_name: str) -> DataFrame:
    """One row: table_name, n_rows (the whole table), passed = n_rows > 0."""
    return table.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table_name).alias("table_name"), "n_rows", (F.col("n_rows") > 0).alias("passed"))


def enforce_gate(gate: DataFrame) -> DataFrame:
    """Evaluate a gate row and raise ``GateFailed`` when it did not pass.

    Returns the gate as a small local DataFrame, so callers can log it
    without recounting the table.
    """
    row = gate.first()
    if row is None or not row["passed"]:
        raise GateFailed(f"gate failed: {row['table_name'] if row else '?'} has no rows")
    return gate.sparkSession.createDataFrame([row], gate.schema)


def stage_counts(catalog: DataFrame, rejects: DataFrame, chunks: DataFrame) -> DataFrame:
    """Rows at each stage of the text job: found, with_text, rejected, chunks.

    Documents with text are the catalog rows that are not rejected.
    """
    found = catalog.agg(F.count(F.lit(1)).alias("n")).select(F.lit("found").alias("stage"), "n")
    with_text = (catalog.select("id").join(rejects.select("id"), "id", "left_anti")
                 .agg(F.count(F.lit(1)).alias("n")).select(F.lit("with_text").alias("stage"), "n"))
    rejected = rejects.agg(F.count(F.lit(1)).alias("n")).select(F.lit("rejected").alias("stage"), "n")
    n_chunks = chunks.agg(F.count(F.lit(1)).alias("n")).select(F.lit("chunks").alias("stage"), "n")
    return (found.unionByName(with_text).unionByName(rejected).unionByName(n_chunks)
            .select("stage", F.col("n").cast("long").alias("n_rows")))


def stage_preview(catalog: DataFrame, page_texts: DataFrame,
                  n_catalog: int = 20, n_text: int = 5, n_chunk: int = 3, width: int = 50) -> DataFrame:
    """A short ordered preview for a run log: titles, texts and first chunks.

    Page flags tell which documents have text. Only the pages of the first few are assembled and cut. A text of
    nothing but a mark has no chunks, so more documents are taken if there are too few with one.
    """
    outcomes = documents.page_outcomes(page_texts).filter("has_text and error is null").select("id")
    n = max(n_text, n_chunk)
    while True:
        ids = [r.id for r in catalog.join(outcomes, "id").select("id").distinct().orderBy("id").limit(n).collect()]
        some = catalog.filter(F.col("id").isin(ids))
        chunks = chunking.chunk_words(some, page_texts.filter(F.col("doc_id").isin(ids))).filter("chunk_index = 0")
        if len(ids) < n or chunks.count() >= n_chunk:
            break
        n *= 4
    shown = ids[:n_text]
    assembled = documents.assemble_document_text(catalog.filter(F.col("id").isin(shown)), page_texts.filter(F.col("doc_id").isin(shown)))
    cat = (catalog.select("id", F.col("title").alias("value")).orderBy("id").limit(n_catalog)
           .withColumn("stage", F.lit("catalog")))
    txt = (assembled.filter(F.col("raw_text").isNotNull())
           .select("id", F.col("raw_text").alias("value")).orderBy("id").limit(n_text)
           .withColumn("stage", F.lit("text")))
    first = (chunks.select(F.col("doc_id").cast("long").alias("id"), F.col("text").alias("value"))
             .orderBy("id").limit(n_chunk).withColumn("stage", F.lit("chunk")))
    return (cat.unionByName(txt).unionByName(first)
            .select("stage", "id", F.substring("value", 1, width).alias("value")))


def reject_summary(download_rejects: DataFrame, extraction_rejects: DataFrame) -> DataFrame:
    """One overview of what a run set aside, counted per (stage, reason)."""
    d = download_rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).withColumn("stage", F.lit("download"))
    e = extraction_rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).withColumn("stage", F.lit("extract"))
    return d.unionByName(e).select("stage", "reason", "n")


# Reference SQL (DuckDB, tables as views).
STAGE_COUNTS_SQL = r"""
WITH a AS (""" + documents.ASSEMBLE_DOCUMENT_TEXT_SQL + r"""),
r AS (""" + documents.EXTRACTION_REJECTS_SQL + r"""),
k AS (""" + chunking.CHUNK_WORDS_SQL + r""")
SELECT 'found' AS stage, count(*)::BIGINT AS n_rows FROM law_documents
UNION ALL SELECT 'with_text', count(raw_text)::BIGINT FROM a
UNION ALL SELECT 'rejected', count(*)::BIGINT FROM r
UNION ALL SELECT 'chunks', count(*)::BIGINT FROM k
"""
