"""Declared schemas of the stored tables and of the tables this library writes.

Reads always pass one of these, so no job depends on schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

CRAWL_SEEDS = T.StructType([
    T.StructField("seed_name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("added_at", T.TimestampNTZType()),
])

CATEGORY_RULES = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
])

LISTING_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("seed_name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

FETCH_ATTEMPTS = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("pdf_url", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("error", T.StringType()),
])

# The catalog as exported: file_size_kb is a number written as text.
LAW_DOCUMENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("pdf_url", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("filepath", T.StringType()),
    T.StructField("file_hash", T.StringType()),
    T.StructField("file_size_kb", T.StringType()),
    T.StructField("downloaded_at", T.TimestampNTZType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

# The catalog with its size typed, as catalog jobs write it.
CATALOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("pdf_url", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("filepath", T.StringType()),
    T.StructField("file_hash", T.StringType()),
    T.StructField("file_size_kb", T.DoubleType()),
    T.StructField("downloaded_at", T.TimestampNTZType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

BLOB_MANIFEST = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("sha256", T.StringType()),
])

PAGE_TEXTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

CHUNKS = T.StructType([
    T.StructField("chunk_id", T.StringType()),
    T.StructField("doc_id", T.StringType()),
    T.StructField("chunk_index", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("source_type", T.StringType()),
])

LINKS = T.StructType([
    T.StructField("pdf_url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("link_pos", T.IntegerType()),
])

REGION_NAMES = T.StructType().add("name", "string").add("region", "string").add("language", "string")

TOPIC_TERMS = T.StructType().add("term", "string").add("topic", "string").add("language", "string")

GAZETTE_TEXTS = (T.StructType()
                 .add("text_id", "long").add("kind", "string").add("number", "string").add("title", "string")
                 .add("language", "string").add("issuers", T.ArrayType(T.StringType())).add("published_on", "date")
                 .add("body", "string"))

PRESS_ARTICLES = (T.StructType()
                  .add("article_id", "long").add("outlet", "string").add("language", "string")
                  .add("published_at", "timestamp_ntz").add("text", "string"))

BILLS = (T.StructType()
         .add("bill_id", "long").add("title", "string").add("category", "string").add("introduced_on", "date")
         .add("adopted_on", "date"))

PDF_FILES = T.StructType().add("file_id", "long").add("path", "string").add("content", "binary")

CHUNK_VECTORS = (T.StructType()
                 .add("doc_id", "long").add("chunk_index", "integer").add("embedding", T.ArrayType(T.FloatType())))

QUESTIONS = (T.StructType()
             .add("question_id", "long").add("language", "string").add("text", "string")
             .add("embedding", T.ArrayType(T.FloatType())).add("only_language", "string").add("only_category", "string"))

RELEVANCE = T.StructType().add("question_id", "long").add("doc_id", "long").add("relevant", "boolean")

TABLES = {
    "crawl_seeds": CRAWL_SEEDS,
    "category_rules": CATEGORY_RULES,
    "listing_pages": LISTING_PAGES,
    "fetch_attempts": FETCH_ATTEMPTS,
    "law_documents": LAW_DOCUMENTS,
    "blob_manifest": BLOB_MANIFEST,
    "page_texts": PAGE_TEXTS,
    "embeddings": EMBEDDINGS,
    "region_names": REGION_NAMES,
    "topic_terms": TOPIC_TERMS,
    "gazette_texts": GAZETTE_TEXTS,
    "press_articles": PRESS_ARTICLES,
    "bills": BILLS,
    "pdf_files": PDF_FILES,
    "chunk_vectors": CHUNK_VECTORS,
    "questions": QUESTIONS,
    "relevance": RELEVANCE,
}
