"""Named jobs over a storage root: each takes (spark, root) and returns a DataFrame.

These wire the operators to the stored tables under ``root`` (one Parquet
dataset per table). Jobs that write intermediate tables put them in a fresh
folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qanat.operators import (approx, catalog, changes, chunking, documents, fetch, gazette, insights, links, page_frames,
                             quality, retrieval)
from qanat.plans import ingest as ing
from qanat.session import shared_folder, work_dir
from qanat.sources import pdf_text
from qanat.sources.tables import Tables, read_in_ranges


log = logging.getLogger(__name__)


# Link discovery.

def _page_links(t: Tables) -> DataFrame:
    return links.page_links(t.listing_pages)


def _crawl(t: Tables) -> DataFrame:
    return links.crawl_listing_links(t.listing_pages, t.category_rules, links=_page_links(t))[0]


def current_listing_pages(spark: SparkSession, root: str) -> DataFrame:
    return links.current_listing_pages(Tables(spark, root).listing_pages)


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    return links.extract_links(_page_links(Tables(spark, root)))


def resolve_urls(spark: SparkSession, root: str) -> DataFrame:
    return links.resolve_urls(_page_links(Tables(spark, root)))


def assign_category(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return links.assign_category(_page_links(t), t.category_rules).select(
        "page_id", "link_pos", "language", "category")


def crawl_listing_links(spark: SparkSession, root: str) -> DataFrame:
    """Write the links table and the quarantined items; return the links."""
    t = Tables(spark, root)
    return ing.crawl_step(spark, t, t.crawl_seeds, t.category_rules, work_dir(spark, "crawl"))[0]


def storage_paths(spark: SparkSession, root: str) -> DataFrame:
    return links.storage_paths(_crawl(Tables(spark, root)))


def path_collisions(spark: SparkSession, root: str) -> DataFrame:
    return links.path_collisions(Tables(spark, root).law_documents)


def pending_downloads(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return links.pending_downloads(links.storage_paths(_crawl(t)), t.blob_manifest)


def download_schedule(spark: SparkSession, root: str) -> DataFrame:
    return links.download_schedule(pending_downloads(spark, root))


def title_rule_suggestions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return links.title_rule_suggestions(_crawl(t), t.category_rules)


def url_query_variants(spark: SparkSession, root: str) -> DataFrame:
    return links.url_query_variants(_page_links(Tables(spark, root)))


def listing_link_changes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return links.listing_link_changes(_page_links(t), t.listing_pages)


def seed_link_yield(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return links.seed_link_yield(t.crawl_seeds, t.listing_pages, _page_links(t), t.law_documents)


def never_fetched_links(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return links.never_fetched_links(_crawl(t), t.law_documents, t.fetch_attempts)


def approx_distinct_urls_per_seed(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_urls_per_seed(_page_links(Tables(spark, root)))


# Downloads and the catalog.

def download_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return fetch.download_outcomes(Tables(spark, root).fetch_attempts)


def file_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    return fetch.file_fingerprints(Tables(spark, root).fetch_attempts)


def download_documents(spark: SparkSession, root: str) -> DataFrame:
    """Store the bytes by category and the rejected links with their reason; return the downloads."""
    t = Tables(spark, root)
    return ing.download_step(spark, t, _crawl(t), ing.IngestSettings(), work_dir(spark, "downloads"))[0]


def catalog_load(spark: SparkSession, root: str) -> DataFrame:
    """Append the downloads that the catalog lacks to the catalog table; return the table."""
    t = Tables(spark, root)
    crawl = _crawl(t)
    downloaded = fetch.download_documents(crawl, t.fetch_attempts, t.blob_manifest)[0]
    return ing.catalog_step(spark, t, downloaded, crawl, ing.IngestSettings(), work_dir(spark, "catalog"))


def verify_downloads(spark: SparkSession, root: str) -> DataFrame:
    return quality.enforce_gate(quality.table_gate(Tables(spark, root).law_documents, "law_documents"))


def catalog_typed_read(spark: SparkSession, root: str) -> DataFrame:
    """Read the catalog in id ranges of near-equal size."""
    return catalog.catalog_typed_read(read_in_ranges(Tables(spark, root).law_documents))


def weekly_shift_check(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return changes.shift_check(changes.weekly_values(t.law_documents, _chunk_words(t)))


def catalog_summary(spark: SparkSession, root: str) -> DataFrame:
    return catalog.catalog_summary(Tables(spark, root).law_documents)


def catalog_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    return catalog.catalog_quality_rules(Tables(spark, root).law_documents)


def weekly_new_documents(spark: SparkSession, root: str) -> DataFrame:
    return catalog.weekly_new_documents(Tables(spark, root).law_documents)


def category_rule_drift(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.category_rule_drift(t.law_documents, t.category_rules)


def duplicate_content(spark: SparkSession, root: str) -> DataFrame:
    return catalog.duplicate_content(Tables(spark, root).law_documents)


def document_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    return catalog.document_identity_groups(Tables(spark, root).law_documents)


def store_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.store_reconciliation(t.law_documents, t.blob_manifest)


def backfill_file_metadata(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fetch.backfill_file_metadata(t.law_documents, t.blob_manifest)


def changed_documents(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fetch.changed_documents(t.law_documents, t.fetch_attempts)


def host_fetch_stats(spark: SparkSession, root: str) -> DataFrame:
    return fetch.host_fetch_stats(Tables(spark, root).fetch_attempts)


def pdf_text_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Text layer of every stored PDF file."""
    t = Tables(spark, root)
    return pdf_text.extract_pdf_text(t.pdf_files.select("path", F.col("content").alias("body")), key="path")


# Document text.

def _assembled(t: Tables) -> DataFrame:
    return documents.assemble_document_text(t.law_documents, t.page_texts)


def _cleaned(t: Tables) -> DataFrame:
    return documents.clean_documents(_assembled(t))


def _windows(t: Tables) -> DataFrame:
    return chunking.cleaned_windows(t.law_documents, t.page_texts)


def _citations(t: Tables) -> DataFrame:
    stride = chunking.WINDOW_SIZE
    return insights.citation_extraction(
        chunking.cleaned_windows(t.law_documents, t.page_texts, stride, insights.SHARED_WORDS), stride)


def assemble_document_text(spark: SparkSession, root: str) -> DataFrame:
    return _assembled(Tables(spark, root))


def extraction_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents without text and their reason to a table of their own; return it."""
    t = Tables(spark, root)
    return ing.save(spark, documents.text_rejects(t.law_documents, t.page_texts), work_dir(spark, "extraction-rejects"))


def remove_page_frames(spark: SparkSession, root: str) -> DataFrame:
    return page_frames.remove_page_frames(Tables(spark, root).page_texts)


def normalize_whitespace(spark: SparkSession, root: str) -> DataFrame:
    return documents.normalize_whitespace(_assembled(Tables(spark, root)))


def normalize_arabic(spark: SparkSession, root: str) -> DataFrame:
    return documents.normalize_arabic_documents(_assembled(Tables(spark, root)))


def normalize_french(spark: SparkSession, root: str) -> DataFrame:
    return documents.normalize_french_documents(_assembled(Tables(spark, root)))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    return _cleaned(Tables(spark, root))


def document_size_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return documents.document_size_profile(t.law_documents, t.page_texts, _assembled(t))


def orphan_page_texts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return documents.orphan_page_texts(t.law_documents, t.page_texts)


def script_language_check(spark: SparkSession, root: str) -> DataFrame:
    return documents.script_language_check(_windows(Tables(spark, root)))


# Chunking.

def _chunk_words(t: Tables) -> DataFrame:
    return chunking.chunk_words(t.law_documents, t.page_texts)


def chunk_words(spark: SparkSession, root: str) -> DataFrame:
    return _chunk_words(Tables(spark, root))


def token_windows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return chunking.token_windows(t.law_documents, t.page_texts)


def chunk_characters(spark: SparkSession, root: str) -> DataFrame:
    return chunking.chunk_characters(_cleaned(Tables(spark, root)))


def chunk_subwords(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return chunking.chunk_subwords(t.law_documents, t.page_texts, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")


def chunk_stats(spark: SparkSession, root: str) -> DataFrame:
    return chunking.chunk_stats(_chunk_words(Tables(spark, root)))


def approx_chunk_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_chunk_length_quantiles(_chunk_words(Tables(spark, root)))


def approx_frequent_terms(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_frequent_terms(_windows(Tables(spark, root)))


def chunk_review_sample(spark: SparkSession, root: str) -> DataFrame:
    return approx.sample_chunks(_chunk_words(Tables(spark, root)), 0.01, seed=17)


# The text job and the whole run.

def extract_clean_chunk(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    out = work_dir(spark, "text-job")
    chunks, report = ing.extract_clean_chunk(spark, t.law_documents, t.page_texts, out)
    log.info("%s documents found, %s with text, %s chunks written",
             report.documents_found, report.documents_with_text, report.chunks_written)
    return chunks


def verify_chunks(spark: SparkSession, root: str) -> DataFrame:
    chunks = extract_clean_chunk(spark, root)
    return quality.enforce_gate(quality.table_gate(chunks, "chunks"))


def ingest_end_to_end(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "ingest")
    return ing.ingest(spark, root, out)[0]


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.stage_counts(t.law_documents, documents.text_rejects(t.law_documents, t.page_texts),
                                _chunk_words(t))


def stage_preview(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.stage_preview(t.law_documents, t.page_texts)


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    rejected = fetch.download_documents(_crawl(t), t.fetch_attempts, t.blob_manifest)[1]
    return quality.reject_summary(rejected, documents.text_rejects(t.law_documents, t.page_texts))


# Analyses.

def citation_extraction(spark: SparkSession, root: str) -> DataFrame:
    return _citations(Tables(spark, root))


def top_cited_laws(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return insights.top_cited_laws(_citations(t), t.law_documents)


def topics_per_year(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return gazette.topics_per_year(t.gazette_texts, t.topic_terms)


def region_mentions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return gazette.region_mentions(t.gazette_texts, t.region_names)


def legislative_velocity(spark: SparkSession, root: str) -> DataFrame:
    return gazette.legislative_velocity(Tables(spark, root).bills)


def ministry_share(spark: SparkSession, root: str) -> DataFrame:
    return gazette.ministry_share(Tables(spark, root).gazette_texts)


def press_parliament_gap(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return gazette.press_parliament_gap(t.press_articles, t.gazette_texts, t.topic_terms)


def citation_resolution(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return gazette.citation_resolution(_citations(t), t.gazette_texts)


def gazette_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load the articles of every published text; return the article table."""
    return ing.gazette_step(spark, Tables(spark, root).gazette_texts, work_dir(spark, "gazette"))


# Retrieval.

def semantic_search_topk(spark: SparkSession, root: str) -> DataFrame:
    return retrieval.semantic_search_topk(Tables(spark, root).embeddings, k=5)


def language_identification(spark: SparkSession, root: str) -> DataFrame:
    labelled, accuracy = retrieval.language_identification(_cleaned(Tables(spark, root)))
    log.info("held-out accuracy: %s", accuracy)
    return labelled


def chunk_embeddings(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Embed the chunks that the embeddings table lacks; return the table.

    ``table`` is its place. Without one, each storage root has a table of its own under the shared folder, so a
    later run embeds only what is new.
    """
    own = hashlib.sha256(root.encode()).hexdigest()[:16]
    return retrieval.refresh_chunk_embeddings(
        spark, _chunk_words(Tables(spark, root)), table or f"{shared_folder(spark)}/chunk-embeddings-{own}")


def vector_index_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Write the refreshed table of chunk vectors; return it."""
    t = Tables(spark, root)
    return ing.save(spark, retrieval.refresh_vector_index(_chunk_words(t), t.chunk_vectors), work_dir(spark, "vector-index"))


def question_legal_basis(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    chunks = ing.save(spark, _chunk_words(t), work_dir(spark, "chunks"))
    found = ing.save(spark, retrieval.hybrid_retrieval(chunks, t.chunk_vectors, t.questions, k=10), work_dir(spark, "retrieved"))
    return retrieval.question_legal_basis(found, chunks, t.gazette_texts)


def hybrid_retrieval(spark: SparkSession, root: str) -> DataFrame:
    """The ten best chunks for each stored question."""
    t = Tables(spark, root)
    return retrieval.hybrid_retrieval(_chunk_words(t), t.chunk_vectors, t.questions, k=10)


def retrieval_evaluation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return retrieval.retrieval_evaluation(hybrid_retrieval(spark, root), t.questions, t.relevance)
