"""Sketches and samples: distinct URLs, chunk-length quantiles, frequent terms, review samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14


def url_sketches(links: DataFrame, by: str = "seed_name", run: str | None = None,
                 lg_k: int = HLL_LG_K) -> DataFrame:
    """HyperLogLog sketches of distinct ``pdf_url`` per key (and run), as binary columns.

    Sketches from separate runs merge with ``merge_url_sketches``, so a
    count over many weekly crawls never rescans old pages.
    """
    keys = [by] + ([run] if run else [])
    return links.groupBy(*keys).agg(F.hll_sketch_agg("pdf_url", lg_k).alias("sketch"))


def merge_url_sketches(sketches: DataFrame, by: str = "seed_name") -> DataFrame:
    """Union sketches per key and estimate the distinct count: (key, est_urls)."""
    return sketches.groupBy(by).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("double").alias("est_urls"))


def approx_distinct_urls_per_seed(links: DataFrame) -> DataFrame:
    """Estimated distinct document URLs per seed, from mergeable sketches."""
    per_page = url_sketches(links, "seed_name", run="page_id")
    return merge_url_sketches(per_page, "seed_name")


def approx_chunk_length_quantiles(chunks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of chunk length per language.

    ``percentile_approx`` keeps a bounded-size summary per group and task,
    so it returns lengths of real chunks within 1/accuracy of the rank.
    """
    q = F.percentile_approx(F.char_length("text"), [0.5, 0.9, 0.99], accuracy)
    return (chunks.groupBy("language").agg(q.alias("q"))
            .select("language", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


def approx_frequent_terms(cleaned: DataFrame, support: float = 0.01) -> DataFrame:
    """Terms with at least ``support`` of their language's term occurrences.

    Counting is a map-side combined word count, so a term that makes up a
    large share of all words costs no more than any other; the counts are
    exact, which is within any error bound a sketch would allow.
    """
    terms = (cleaned.filter(F.col("cleaned_text").isNotNull())
             .select("language", F.explode(F.split("cleaned_text", " ")).alias("term"))
             .filter(F.col("term") != ""))
    counts = terms.groupBy("language", "term").agg(F.count(F.lit(1)).alias("est_count"))
    totals = counts.groupBy("language").agg(F.sum("est_count").alias("n_terms"))
    # One row per language; adaptive execution broadcasts it from its measured size.
    return (counts.join(totals, "language")
            .filter(F.col("est_count") >= F.col("n_terms") * support)
            .select("language", "term", "est_count"))


def sample_chunks(chunks: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Bernoulli sample of chunks: each kept independently with probability ``fraction``.

    The draw is a hash of (seed, chunk_id), so the same seed and input give
    the same sample however the data is partitioned or re-run.
    """
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col("chunk_id")), F.lit(1 << 30)).cast("double")
         / F.lit(float(1 << 30)))
    return chunks.filter(u < F.lit(fraction))
