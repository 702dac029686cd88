"""Turn raw documents into token ids that a language model can be trained on.

Each stage takes (spark, docs, root) and works on all documents that the one before
it left. ``root`` also holds the labels and the benchmark. All stages but the last
return the columns of their input. ``run`` writes every stage's result to the shared
folder and reads it back, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from qanat.llm import bpe, decontamination, repeated_passages, simhash, toxicity
from qanat.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents with a toxic passage."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{root}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that several documents share; a document of nothing else goes."""
    return repeated_passages.without_repeated(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document with the tokenizer in TOKENIZER_DIR, and the text they decode to."""
    return bpe.encode_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
