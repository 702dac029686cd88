"""Readers for the stored tables, always with a declared schema.

``Tables`` gives lazy access to the raw tables of one storage root, and the
``*_once`` helpers apply the replay rules of each log: rows that share their
key are exact copies, so one copy is kept.
"""

from __future__ import annotations

import functools
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qanat import schemas


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read ``<root>/<name>.parquet`` (or another file format) with its declared schema."""
    schema = schemas.TABLES[name]
    suffix = f".{fmt}" if fmt in ("parquet", "orc", "json") else ""
    return spark.read.format(fmt).schema(schema).load(f"{root.rstrip('/')}/{name}{suffix}")


def read_catalog_jdbc(spark: SparkSession, url: str, table: str, num_partitions: int,
                      lower_id: int, upper_id: int, properties: dict | None = None) -> DataFrame:
    """Read a catalog table over JDBC in ``num_partitions`` parallel id ranges.

    The bounds only decide the split points; rows outside them are still read.
    Columns are cast to the declared catalog schema, so the database's own
    types never leak into the jobs.
    """
    df = spark.read.jdbc(url, table, column="id", lowerBound=lower_id, upperBound=upper_id,
                         numPartitions=num_partitions, properties=properties or {})
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name)
                      for f in schemas.LAW_DOCUMENTS.fields])


class Tables:
    """Lazy, schema-declared access to the tables under one storage root."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name, self.fmt)

    @cached_property
    def crawl_seeds(self) -> DataFrame:
        return self.read("crawl_seeds")

    @cached_property
    def category_rules(self) -> DataFrame:
        return self.read("category_rules")

    @cached_property
    def listing_pages(self) -> DataFrame:
        return self.read("listing_pages")

    @cached_property
    def fetch_attempts(self) -> DataFrame:
        return self.read("fetch_attempts")

    @cached_property
    def law_documents(self) -> DataFrame:
        return self.read("law_documents")

    @cached_property
    def blob_manifest(self) -> DataFrame:
        return self.read("blob_manifest")

    @cached_property
    def page_texts(self) -> DataFrame:
        return self.read("page_texts")

    @cached_property
    def embeddings(self) -> DataFrame:
        return self.read("embeddings")

    @cached_property
    def region_names(self) -> DataFrame:
        return self.read("region_names")

    @cached_property
    def topic_terms(self) -> DataFrame:
        return self.read("topic_terms")

    @cached_property
    def gazette_texts(self) -> DataFrame:
        return self.read("gazette_texts")

    @cached_property
    def press_articles(self) -> DataFrame:
        return self.read("press_articles")

    @cached_property
    def bills(self) -> DataFrame:
        return self.read("bills")

    @cached_property
    def pdf_files(self) -> DataFrame:
        return self.read("pdf_files")

    @cached_property
    def chunk_vectors(self) -> DataFrame:
        return self.read("chunk_vectors")

    @cached_property
    def questions(self) -> DataFrame:
        return self.read("questions")

    @cached_property
    def relevance(self) -> DataFrame:
        return self.read("relevance")


def attempts_once(fetch_attempts: DataFrame) -> DataFrame:
    """The attempt log with each replayed ``attempt_id`` kept once."""
    return fetch_attempts.dropDuplicates(["attempt_id"])


def pages_once(page_texts: DataFrame) -> DataFrame:
    """Page texts with each replayed ``(doc_id, page_no)`` kept once."""
    return page_texts.dropDuplicates(["doc_id", "page_no"])


def usable_listing_pages(listing_pages: DataFrame) -> DataFrame:
    """Listing fetches that can be parsed: status 200, html present, one row per page_id."""
    return (listing_pages
            .filter((F.col("status") == 200) & F.col("html").isNotNull())
            .dropDuplicates(["page_id"]))


def id_ranges(table: DataFrame, key: str, n: int) -> list[Column]:
    """Conditions that deal the rows into ``n`` ranges of ``key`` with near-equal numbers of rows.

    The limits come from a quantile sketch, so gaps and dense stretches of ids do not matter.
    Each row meets exactly one condition; a null key belongs to the first range.
    """
    points = table.approxQuantile(key, [i / n for i in range(1, n)], 1 / (20 * n)) if n > 1 else []
    edges, k = sorted({int(p) for p in points}), F.col(key)
    if not edges:
        return [F.lit(True)]
    inner = [(k > a) & (k <= b) for a, b in zip(edges, edges[1:])]
    return [k.isNull() | (k <= edges[0]), *inner, k > edges[-1]]


def read_in_ranges(table: DataFrame, key: str = "id", n: int = 8) -> DataFrame:
    """The whole table, read by tasks that each take one range of ``key``; the filters reach the scan."""
    return functools.reduce(DataFrame.unionByName, [table.filter(own) for own in id_ranges(table, key, n)])
