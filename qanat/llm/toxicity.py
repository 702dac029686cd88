"""Score documents for toxicity with a recurrent network learned from labelled ones.

The network (see ``toxicity_model``) is fitted on the driver to a bounded sample of
labelled documents and then scores whole texts in parallel.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qanat.llm.text import in_parts
from qanat.llm.toxicity_model import WindowClassifier, train

#: Training texts of each class, at most; characters of a short text; and characters of all longer
#: ones of a class. They only bound the sample to learn from; every text is scored whole.
SAMPLE, SAMPLE_CHARACTERS, LONG_CHARACTERS = 1500, 4000, 500_000


def held_out() -> Column:
    """Whether a document is kept for testing: a fifth of all ids, by their CRC-32."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame) -> WindowClassifier:
    """Fit the classifier to labelled documents that are not held out.

    ``labels`` has doc_id and toxic (0 or 1; others are ignored). The sample takes the
    documents with the smallest hashes of their ids, so it is the same in every run. Longer
    texts follow after all short ones, whole, as far as their bound allows. If none fits, the start
    of one is used.
    """
    known = labels.filter(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", "toxic").distinct()
    sizes = docs.filter(F.length("text") > 0).groupBy("doc_id").agg(F.max(F.length("text")).alias("size"))
    usable = known.join(sizes, "doc_id")
    toxic = {}
    for value in (0, 1):
        chosen = (usable.filter(F.col("toxic") == value)
                  .orderBy(F.col("size") > SAMPLE_CHARACTERS, F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).collect())
        left, own = LONG_CHARACTERS, {}
        for r in chosen:
            long = r["size"] if r["size"] > SAMPLE_CHARACTERS else 0
            if long <= left:
                left -= long
                own[r.doc_id] = value
        toxic |= own or {r.doc_id: value for r in chosen[:1]}
    rows = (docs.filter(F.col("doc_id").isin(list(toxic))).select("doc_id", F.substring("text", 1, LONG_CHARACTERS).alias("text"))
            .groupBy("doc_id").agg(F.max("text").alias("text")).collect()) if toxic else []
    rows.sort(key=lambda r: r.doc_id)
    return train([r.text for r in rows], [toxic[r.doc_id] for r in rows])


def toxicity(model: WindowClassifier, docs: DataFrame, text: str = "text") -> Column:
    """The score of each text, from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return in_parts(lambda part: pa.array(shared.value.score(part.to_pylist()), pa.float64()), texts)

    return score.asNondeterministic()(text)  # so that no filter runs it twice


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.5 on) of every document.

    Only texts enter the score. A text without words, null included, scores 0. If the
    labels name one class only, every text gets that class. Repeated rows are each
    scored; other columns are ignored.
    """
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity(learn(docs, labels), docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below 0.5, with all their columns."""
    mark = "_toxicity"
    while mark in docs.columns:
        mark += "_"
    return docs.withColumn(mark, toxicity(learn(docs, labels), docs)).filter(F.col(mark) < 0.5).drop(mark)
