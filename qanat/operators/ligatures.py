"""Put right Arabic words in which a PDF decoder returned the letters of a ligature in the wrong order.

A decoder that does so does it in a whole document. What is right is learned from the corpus: of
two words that differ in this order alone, the more frequent one is taken as right.

1. All words are counted. Each is listed under the form it takes with its ligatures reversed.
2. A document's words vote: a word that is rarer than the one it may stand for says that the document is
   damaged, and a word with a ligature that is more frequent than its reversed form says that it is not.
3. In damaged documents, each word is replaced by the most frequent one that has this reversed form.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qanat.functions.batches import in_parts

#: The letter lam, and those that follow it in a ligature: alef, jeem, hah, khah, meem, alef maksura, yeh.
LAM, FOLLOWERS = "ل", "اجحخمىي"


def reverse_ligatures(text: Column | str) -> Column:
    """The text as a decoder returns it that reverses ligatures."""
    return F.regexp_replace(text, f"{LAM}([{FOLLOWERS}])", f"$1{LAM}")


def repair_ligatures(texts: DataFrame) -> DataFrame:
    """(id, text, n_repaired) for rows of ``id`` and ``text``, words being what stands between spaces.

    Number and order of words stay, and each word keeps its letters. Null texts are left out.
    """
    texts = texts.filter(F.col("text").isNotNull()).select("id", "text")
    # A word without lam has no ligature in any order.
    words = (texts.select("id", F.explode(F.filter(F.split("text", " "), lambda w: w.contains(LAM))).alias("word"))
             .groupBy("id", "word").agg(F.count(F.lit(1)).alias("n")))
    counts = words.groupBy("word").agg(F.sum("n").alias("total"))
    reversed_form = reverse_ligatures("word")
    likely = (counts.withColumn("seen_as", reversed_form).groupBy("seen_as")
              .agg(F.max(F.struct("total", "word")).alias("right")))
    # A word with a ligature is whole where its reversed form is rarer; its own form may also stand for another word.
    other = counts.select(F.col("word").alias("reversed"), F.col("total").alias("n_reversed"))
    known = (counts.withColumn("reversed", reversed_form).join(other, "reversed", "left")
             .join(likely, F.col("word") == F.col("seen_as"), "left")
             .select("word", F.when(F.col("right.word") != F.col("word"), F.col("right.word")).alias("right"),
                     ((F.col("right.word") != F.col("word")) & (F.col("right.total") > F.col("total"))).alias("damaged"),
                     ((F.col("reversed") != F.col("word")) & (F.col("total") > F.coalesce("n_reversed", F.lit(0)))).alias("whole")))
    votes = F.sum(F.col("n") * (F.coalesce("damaged", F.lit(False)).cast("int") - F.col("whole").cast("int")))
    repairs = (words.join(known, "word").groupBy("id").agg(
        votes.alias("votes"), F.collect_list(F.when(F.col("right").isNotNull(), F.struct("word", "right"))).alias("repairs"))
        .filter("votes > 0").drop("votes"))

    schema = T.StructType([texts.schema["id"], T.StructField("text", T.StringType()), T.StructField("n_repaired", T.LongType())])
    return texts.join(repairs, "id", "left").select("id", "text", "repairs").mapInArrow(_apply, schema)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts with their repairs made, a bounded amount of text at a time."""
    for b in in_parts(batches, "text"):
        out, changed = [], []
        for text, own in zip(b["text"], b["repairs"], strict=True):
            right = {r["word"]: r["right"] for r in own.as_py() or ()}
            before = text.as_py().split(" ") if right else []
            out.append(" ".join(right.get(w, w) for w in before) if right else text.as_py())
            changed.append(sum(w in right for w in before))
        yield pa.RecordBatch.from_arrays([b["id"], pa.array(out, pa.string()), pa.array(changed, pa.int64())],
                                         names=["id", "text", "n_repaired"])
