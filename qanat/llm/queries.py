"""One (spark, root) function for each operator, applied to its whole table.

``root`` holds one Parquet dataset per table. The functions return digests
(hashes, counts and ids) of what the operators produce, so that large outputs
can be compared without storing them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qanat.llm import (bpe, decontamination, exact_topk, licences, main_text, repeated_passages, sharding, simhash,
                       token_counts, toxicity)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def shard_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of near-equal size over all documents, equal texts together."""
    placed = sharding.shard_documents(_table(spark, root, "documents"), n_shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat ten-word passages of the benchmark."""
    found = decontamination.find_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Byte-pair ids of every document with the tokenizer in TOKENIZER_DIR, and what they decode to."""
    encoded = bpe.encode_documents(_table(spark, root, "documents"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return exact_topk.exact_topk(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def licence_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Where and how surely each document states a licence."""
    found = licences.find_licences(_table(spark, root, "documents"))
    named = F.filter("matches", lambda m: m["named"])

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    places = named["first_word"]
    return found.select("doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
                        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
                        labels(named).alias("base_labels"), labels(F.col("matches")).alias("labels"),
                        F.coalesce(F.array_max(F.col("matches")["score"]), F.lit(0.0)).alias("score"))


def unigram_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under the unigram vocabulary in TOKENIZER_DIR."""
    model = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    return token_counts.count_tokens(_table(spark, root, "documents"), model)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    return toxicity.score_documents(_table(spark, root, "documents"), _table(spark, root, "labels"))


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that also start elsewhere."""
    found = repeated_passages.remove_repeated(_table(spark, root, "documents"))
    return found.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans",
                        F.sha2(F.col("cut.kept"), 256).alias("kept_sha256"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page, without menus, adverts and the rest of its frame."""
    return main_text.extract_main_text(_table(spark, root, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))
