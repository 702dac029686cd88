"""The scheduled ingestion run: crawl, download, catalog, gate, chunk, gate.

``ingest`` is the one entry point. It takes the stored inputs, the seeds
and title rules, the storage root and the window settings, writes the
links, catalog and chunk tables (plus quarantine and reject tables) under
an output folder, and stops with ``GateFailed`` when a gate finds an empty
table. Every result is written once and read back before later steps use
it, so no stage is computed twice. Rerunning on the same input changes
neither the catalog nor the chunk table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from qanat import schemas
from qanat.functions import text as tx
from qanat.operators import catalog as cat
from qanat.operators import chunking, documents, fetch, gazette, links, quality
from qanat.sources.stores import BlobStore, ChunkTable, VersionedTable
from qanat.sources.tables import Tables


@dataclass
class IngestSettings:
    storage_root: str = tx.DEFAULT_STORAGE_ROOT
    window_size: int = chunking.WINDOW_SIZE
    window_overlap: int = chunking.WINDOW_OVERLAP
    run_time: dt.datetime = field(default_factory=dt.datetime.now)


@dataclass
class IngestReport:
    links: int = 0
    link_rejects: int = 0
    downloaded: int = 0
    download_rejects: int = 0
    catalog_rows: int = 0
    catalog_added: int = 0
    documents_found: int = 0
    documents_with_text: int = 0
    extraction_rejects: int = 0
    chunks_written: int = 0
    chunk_rows: int = 0
    gates: list = field(default_factory=list)


#: Documents that a run adds itself get ids above this one. Those of the exported catalog, a 32-bit series, stay below,
#: so later exports never meet an id that is taken.
OWN_IDS = 1 << 40

EXTRACT_REJECTS = (T.StructType().add("id", "long").add("reason", "string").add("error", "string"))


def save(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a stage result once and continue from the written copy."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def crawl_step(spark: SparkSession, t: Tables, seeds: DataFrame, rules: DataFrame, out: str):
    pages = t.listing_pages.join(seeds.select("seed_name"), "seed_name", "left_semi")
    found = save(spark, links.page_links(pages), f"{out}/anchors")
    table, rejects = links.crawl_listing_links(pages, rules, links=found)
    return save(spark, table, f"{out}/links"), save(spark, rejects, f"{out}/link_rejects")


def download_step(spark: SparkSession, t: Tables, link_table: DataFrame, s: IngestSettings, out: str):
    downloaded, rejected, blobs = fetch.download_documents(link_table, t.fetch_attempts, t.blob_manifest,
                                                           s.storage_root)
    BlobStore(spark, f"{out}/blobs").put(blobs, unique=True)
    return save(spark, downloaded, f"{out}/downloaded"), save(spark, rejected, f"{out}/download_rejects")


def catalog_step(spark: SparkSession, t: Tables, downloaded: DataFrame, link_table: DataFrame,
                 s: IngestSettings, out: str) -> DataFrame:
    """Append to the catalog table what it lacks: first rows of the exported catalog, with their ids, then downloads."""
    table = VersionedTable(spark, f"{out}/catalog", schemas.CATALOG)
    exported = cat.typed_catalog(t.law_documents)
    if table.current_path() is not None:
        exported = exported.join(table.read().select("pdf_url"), "pdf_url", "left_anti")
    table.append(exported)
    stored = table.read()
    incoming = downloaded.join(link_table.select("pdf_url", "title", "category", "language"), "pdf_url")
    incoming = incoming.select("title", "pdf_url", "category", "language", "filepath", "file_hash",
                               "file_size_kb", "downloaded_at",
                               F.lit(s.run_time).cast("timestamp_ntz").alias("created_at"))
    added = cat.insert_if_absent(stored, incoming, "pdf_url", ["title"], ids_above=OWN_IDS)
    table.append(added)
    return table.read()


def text_step(spark: SparkSession, catalog_df: DataFrame, page_texts: DataFrame, s: IngestSettings,
              out: str, report: IngestReport) -> DataFrame:
    """Extract, clean and chunk every catalog document; load new chunks; quarantine failures.

    Counts come from observations on the writes: documents found equal
    documents with text plus rejected ones.
    """
    rejects = documents.text_rejects(catalog_df, page_texts)
    seen = Observation("extraction_rejects")
    VersionedTable(spark, f"{out}/extract_rejects", EXTRACT_REJECTS).replace(
        rejects.observe(seen, F.count(F.lit(1)).alias("n")))
    report.documents_found = catalog_df.count()
    report.extraction_rejects = int(seen.get["n"])
    report.documents_with_text = report.documents_found - report.extraction_rejects
    chunks = chunking.chunk_words(catalog_df, page_texts, s.window_size, s.window_overlap)
    table = ChunkTable(spark, f"{out}/chunks")
    result = table.append_new(chunks, s.window_size, s.window_overlap, unique=True)
    if not result.accepted:
        raise ValueError("the chunk table was written with other window settings")
    report.chunks_written = result.rows_added
    return table.read()


def gazette_step(spark: SparkSession, gazette_texts: DataFrame, out: str) -> DataFrame:
    """Write texts without a body to a reject table and load the articles that the article table lacks."""
    save(spark, gazette.gazette_rejects(gazette_texts), f"{out}/gazette_rejects")
    articles = gazette.gazette_articles(gazette_texts)
    table = VersionedTable(spark, f"{out}/articles", articles.schema)
    table.append(articles.join(table.read().select("text_id", "position"), ["text_id", "position"], "left_anti")
                 .select(*articles.columns))
    return table.read()


def ingest(spark: SparkSession, tables_root: str, out: str, seeds: DataFrame | None = None,
           rules: DataFrame | None = None, settings: IngestSettings | None = None) -> tuple[DataFrame, IngestReport]:
    """Run the whole pipeline; returns the chunk table and a report of counts and gates."""
    s = settings or IngestSettings()
    t = Tables(spark, tables_root)
    seeds = seeds if seeds is not None else t.crawl_seeds
    rules = rules if rules is not None else t.category_rules
    report = IngestReport()

    link_table, link_rejects = crawl_step(spark, t, seeds, rules, out)
    report.links, report.link_rejects = link_table.count(), link_rejects.count()
    downloaded, download_rejects = download_step(spark, t, link_table, s, out)
    report.downloaded, report.download_rejects = downloaded.count(), download_rejects.count()
    catalog_df = catalog_step(spark, t, downloaded, link_table, s, out)

    gate = quality.enforce_gate(quality.table_gate(catalog_df, "law_documents"))
    report.gates.append(gate.first().asDict())
    report.catalog_rows = report.gates[-1]["n_rows"]

    chunks = text_step(spark, catalog_df, t.page_texts, s, out, report)
    gate = quality.enforce_gate(quality.table_gate(chunks, "chunks"))
    report.gates.append(gate.first().asDict())
    report.chunk_rows = report.gates[-1]["n_rows"]
    return chunks, report


def extract_clean_chunk(spark: SparkSession, catalog_df: DataFrame, page_texts: DataFrame, out: str,
                        settings: IngestSettings | None = None) -> tuple[DataFrame, IngestReport]:
    """The text job alone, over a given catalog: returns the chunk table and its counts."""
    report = IngestReport()
    chunks = text_step(spark, catalog_df, page_texts, settings or IngestSettings(), out, report)
    return chunks, report
