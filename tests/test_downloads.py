"""Downloads, rejects, stored bytes, previews and later runs, on made-up rows."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from qanat import schemas
from qanat.functions import filters
from qanat.operators import fetch, links, quality
from qanat.plans import ingest, queries
from qanat.sources.tables import Tables

START = dt.datetime(2026, 1, 5)


def test_downloads_equal_plain_python(spark):
    found = spark.createDataFrame([(u, title, "civil") for u, title in [
        ("u/stored", "Old"), ("u/a", "New"), ("u/b", "New"), ("u/404", "Gone"), ("u/late", "Late"), ("u/none", "Never"),
        ("u/timeout", "Slow"), ("u/empty", "Empty")]], "pdf_url string, title string, category string")
    tries = [("u/stored", "r1", 1, 200, b"old"), ("u/a", "r1", 1, 503, None), ("u/a", "r1", 2, 200, b"%PDF-a"), ("u/b", "r1", 1, 200, b"%PDF-b"),
             ("u/404", "r1", 1, 404, b"page"), ("u/late", "r2", 1, 500, None), ("u/late", "r1", 1, 200, b"%PDF-late"),
             ("u/timeout", "r1", 1, None, None), ("u/empty", "r1", 1, 200, None), ("u/other", "r1", 1, 200, b"not listed")]
    rows = [(i, run, url, n, START + dt.timedelta(hours=i), status, "x", body, None) for i, (url, run, n, status, body) in enumerate(tries)]
    attempts = spark.createDataFrame(rows + rows[2:4], schemas.FETCH_ATTEMPTS)
    path = "/data/raw/laws/civil/{}.pdf".format
    manifest = spark.createDataFrame([(path("Old"), 3, START, None)], schemas.BLOB_MANIFEST)
    done, rejected, blobs = fetch.download_documents(found, attempts, manifest)
    hashes = {"u/a": b"%PDF-a", "u/b": b"%PDF-b", "u/empty": b"", "u/stored": None}
    assert {r.pdf_url: r.file_hash for r in done.collect()} == {
        u: None if b is None else hashlib.sha256(b).hexdigest() for u, b in hashes.items()}
    assert {r.pdf_url: r.reason for r in rejected.collect()} == {
        "u/404": "status 404", "u/late": "status 500", "u/none": "no response", "u/timeout": "no response"}
    assert sorted((r.filepath, r.category, bytes(r.content)) for r in blobs.collect()) == [
        (path("Empty"), "civil", b""), (path("New"), "civil", b"%PDF-a")]
    pending = links.pending_downloads(links.storage_paths(found.withColumn("language", F.lit("ar"))), manifest)
    assert {r.pdf_url for r in pending.collect()} == {r.pdf_url for r in found.collect()} - {"u/stored"}


def test_filter_passes_all_chosen_keys_and_few_others(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "k")
    chosen = rows.filter("k % 50 = 7")
    passed = {r.k for r in filters.possible_matches(rows, chosen, "k").collect()}
    assert passed >= {r.k for r in chosen.collect()} and len(passed) < 410
    assert filters.possible_matches(rows, chosen.filter("false"), "k").count() == 0


def test_preview_equals_the_whole_tables(spark, sf001, odd):
    for root in (sf001, odd):
        texts = {r.id: r.raw_text for r in queries.assemble_document_text(spark, root).collect() if r.raw_text is not None}
        chunks = {int(r.doc_id): r.text for r in queries.chunk_words(spark, root).collect() if r.chunk_index == 0}
        titles = {r.id: r.title for r in Tables(spark, root).law_documents.collect()}
        want = {(stage, i, values[i][:50]) for stage, values, n in (("catalog", titles, 20), ("text", texts, 5), ("chunk", chunks, 3))
                for i in sorted(values)[:n]}
        assert {tuple(r) for r in queries.stage_preview(spark, root).collect()} == want


def test_preview_looks_further_when_texts_have_no_chunks(spark):
    catalog = spark.createDataFrame([(i, f"T{i}", "ar", "c") for i in range(1, 12)], "id long, title string, language string, category string")
    pages = spark.createDataFrame([(i, 1, "ـ" if i < 9 else "نص", None) for i in range(1, 12)], "doc_id long, page_no int, text string, error string")
    rows = quality.stage_preview(catalog, pages).collect()
    assert [r.id for r in rows if r.stage == "chunk"] == [9, 10, 11] and [r.id for r in rows if r.stage == "text"] == [1, 2, 3, 4, 5]


def test_later_runs_take_in_new_rows_of_the_exported_catalog(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    for table in ("crawl_seeds", "category_rules", "listing_pages", "fetch_attempts", "blob_manifest", "page_texts"):
        t.read(table).write.parquet(str(tmp_path / f"tables/{table}.parquet"))
    catalog, out = str(tmp_path / "tables/law_documents.parquet"), str(tmp_path / "run")
    t.law_documents.filter("id % 2 = 1").write.parquet(catalog)
    first = {r.doc_id for r in ingest.ingest(spark, str(tmp_path / "tables"), out)[0].select("doc_id").distinct().collect()}
    t.law_documents.filter("id % 2 = 0").write.mode("append").parquet(catalog)
    chunks = {r.doc_id for r in ingest.ingest(spark, str(tmp_path / "tables"), out)[0].select("doc_id").distinct().collect()}
    known = {str(r.id) for r in spark.read.parquet(f"{out}/catalog/v000001").select("id").collect()}
    missed = {r.doc_id for r in queries.chunk_words(spark, sf001).select("doc_id").distinct().collect()} - chunks
    assert first < chunks and not missed & known  # a URL that the first run had stored itself keeps its first row
