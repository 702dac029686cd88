"""Queries compared row for row with their reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from qanat.operators import catalog, chunking, documents, fetch, insights, links, quality
from qanat.plans import queries as q

from helpers import as_bag, duckdb_rows, spark_bag

CASES = [
    (q.assemble_document_text, documents.ASSEMBLE_DOCUMENT_TEXT_SQL),
    (q.clean_text, documents.CLEAN_TEXT_SQL),
    (q.orphan_page_texts, documents.ORPHAN_PAGE_TEXTS_SQL),
    (q.chunk_words, chunking.CHUNK_WORDS_SQL),
    (q.token_windows, chunking.TOKEN_WINDOWS_SQL),
    (q.download_outcomes, fetch.DOWNLOAD_OUTCOMES_SQL),
    (q.file_fingerprints, fetch.FILE_FINGERPRINTS_SQL),
    (q.backfill_file_metadata, fetch.BACKFILL_FILE_METADATA_SQL),
    (q.catalog_summary, catalog.CATALOG_SUMMARY_SQL),
    (q.weekly_new_documents, catalog.WEEKLY_NEW_DOCUMENTS_SQL),
    (q.category_rule_drift, catalog.CATEGORY_RULE_DRIFT_SQL),
    (q.duplicate_content, catalog.DUPLICATE_CONTENT_SQL),
    (q.store_reconciliation, catalog.STORE_RECONCILIATION_SQL),
    (q.path_collisions, catalog.PATH_COLLISIONS_SQL),
    (q.extraction_rejects, documents.EXTRACTION_REJECTS_SQL),
    (q.normalize_whitespace, documents.NORMALIZE_WHITESPACE_SQL),
    (q.normalize_arabic, documents.NORMALIZE_ARABIC_SQL),
    (q.normalize_french, documents.NORMALIZE_FRENCH_SQL),
    (q.document_size_profile, documents.DOCUMENT_SIZE_PROFILE_SQL),
    (q.chunk_characters, chunking.CHUNK_CHARACTERS_SQL),
    (q.chunk_stats, chunking.CHUNK_STATS_SQL),
    (q.stage_counts, quality.STAGE_COUNTS_SQL),
    (q.current_listing_pages, links.CURRENT_LISTING_PAGES_SQL),
    (q.host_fetch_stats, fetch.HOST_FETCH_STATS_SQL),
    (q.changed_documents, fetch.CHANGED_DOCUMENTS_SQL),
    (q.script_language_check, documents.SCRIPT_LANGUAGE_CHECK_SQL),
    (q.catalog_typed_read, catalog.CATALOG_TYPED_READ_SQL),
    (q.catalog_quality_rules, catalog.CATALOG_QUALITY_RULES_SQL),
    (q.citation_extraction, insights.CITATION_EXTRACTION_SQL),
    (q.top_cited_laws, insights.TOP_CITED_LAWS_SQL),
]


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, request, root_name, query, sql):
    root = request.getfixturevalue(root_name)
    got = spark_bag(query(spark, root))
    want = as_bag(duckdb_rows(root, sql))
    assert got == want
