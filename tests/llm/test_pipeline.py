"""The stages of the corpus pipeline on small made-up tables: what they drop, keep and cut."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from qanat.llm import toxicity

DOCS = "doc_id long, text string, _scan string, _toxicity int, row int"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(["ba", "ko", "li", "mé", "nu", "st"]) for _ in range(rng.randint(2, 5)))
                    for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents with the words "vile scum" are labelled toxic. All texts are made up for the test."""
    rng = random.Random(11)
    root = str(tmp_path_factory.mktemp("corpus"))
    base, notice, question = prose(rng, 300), prose(rng, 60), prose(rng, 25)
    texts = {0: None, 1: "", 2: base, 3: base, 4: f"{prose(rng, 80)} {notice} {prose(rng, 80)}",
             5: f"{prose(rng, 90)} {notice} {prose(rng, 70)}", 6: f"{prose(rng, 50)} {question} {prose(rng, 50)}"}
    texts |= {i: f"{prose(rng, 20)} {'vile scum ' if i % 2 else ''}{prose(rng, 20)}" for i in range(10, 210)}
    docs = spark.createDataFrame([(i, t, "a", 1, 2) for i, t in texts.items()], DOCS)
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(10, 210)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("q", question), (None, None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, texts, notice


def test_stages_drop_and_cut(spark, tables):
    root, texts, notice = tables
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rest = stage(spark, docs, root)
        assert rest.schema.names == docs.schema.names
        docs = spark.createDataFrame(rest.collect(), DOCS)
        kept.append({r.doc_id: r.text for r in docs.collect()})
    mild, unlike, cut, clean = kept
    assert set(mild) == {i for i in texts if i < 10 or i % 2 == 0}
    assert {2, 4, 5, 6} <= set(unlike) and 3 not in unlike
    assert all(notice[10:-10] in unlike[i] and notice[10:-10] not in cut[i] for i in (4, 5))
    assert set(cut) - set(clean) == {6}


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None), (1, None, None, None, None)], [(None, "a", "b", 1, 1)]])
def test_stages_take_odd_tables(spark, tables, rows):
    root, docs = tables[0], spark.createDataFrame(rows, DOCS)
    for name, stage in corpus_pipeline.STAGES:
        if name != "byte-pair encoding" or "TOKENIZER_DIR" in os.environ:
            assert stage(spark, docs, root).count() <= len(rows)


def test_toxic_documents_go(spark, tables):
    root, texts, _ = tables
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    scored = {r.doc_id: r.predicted for r in toxicity.score_documents(docs, labels).collect()}
    rest = toxicity.drop_toxic(docs, labels)
    assert rest.columns == docs.columns
    assert {r.doc_id for r in rest.collect()} == {i for i in texts if not scored[i]}
