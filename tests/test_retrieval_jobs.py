"""Vector refreshes, the legal basis of answers and host outages, on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from helpers import counting_reads

from qanat import schemas
from qanat.operators import fetch, retrieval
from qanat.plans import queries
from qanat.sources.stores import VersionedTable
from qanat.streaming import jobs

CHUNKS = "chunk_id string, doc_id string, chunk_index int, text string"


def test_vector_refresh_encodes_only_what_is_missing(spark):
    chunks = spark.createDataFrame([(f"c{d}{i}", str(d), i, text) for d in (1, 2) for i, text in enumerate(["same", "b", ""])], CHUNKS)
    kept, zero = [0.5] * 32, [0.0] * 32
    stored = spark.createDataFrame([(1, 0, kept), (1, 0, kept), (1, 1, zero), (1, 2, None), (2, 9, kept), (7, 0, kept)],
                                   "doc_id long, chunk_index int, embedding array<float>")
    first = retrieval.refresh_vector_index(chunks, stored)
    rows = {(r.doc_id, r.chunk_index): r for r in first.collect()}
    assert set(rows) == {(d, i) for d in (1, 2) for i in range(3)} and first.count() == 6
    assert {k for k, r in rows.items() if not r.is_new} == {(1, 0)} and rows[1, 0].embedding == kept
    assert rows[1, 1].embedding == rows[2, 1].embedding and all(len(r.embedding) == 32 and any(r.embedding) for r in rows.values())
    again = {(r.doc_id, r.chunk_index): r for r in retrieval.refresh_vector_index(chunks, first.drop("is_new")).collect()}
    assert {k: r.embedding for k, r in again.items()} == {k: r.embedding for k, r in rows.items()}
    assert not any(r.is_new for r in again.values())


def test_later_embedding_runs_embed_nothing(spark, tmp_path):
    chunks = spark.createDataFrame([("a", "1", 0, "x"), ("b", "1", 1, "y")], CHUNKS)

    def encoder(texts):
        raise AssertionError(texts)

    for n in (1, 2):
        assert retrieval.refresh_chunk_embeddings(spark, chunks.filter(f"chunk_index < {n}"), str(tmp_path / "table")).count() == n
    assert retrieval.refresh_chunk_embeddings(spark, chunks, str(tmp_path / "table"), encoder).count() == 2


def test_legal_basis_of_a_question(spark):
    retrieved = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 5, "b"), (3, 1, "c")], "question_id long, rank int, chunk_id string")
    chunks = spark.createDataFrame([("a", "1", 0, "loi n° 17.95 et loi n° 17.95, article 3"), ("b", "1", 1, "dahir n° 1-58-250, loi n° 17.95"),
                                    ("c", "2", 0, "loi n° 99.99"), ("d", "3", 0, "loi n° 17.95")], CHUNKS)
    day = dt.date(2020, 1, 1)
    texts = [(8, "loi", "17.95", "A", day), (8, "loi", "17.95", "A", day), (9, "loi", "17-95", "later", dt.date(2021, 1, 1)), (3, "dahir", "1.58.250", "B", day)]
    found = retrieval.question_legal_basis(retrieved, chunks, spark.createDataFrame(
        texts, "text_id long, kind string, number string, title string, published_on date"))
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 3, 2, 1, "dahir", "1.58.250", "B"), (1, 8, 1, 2, "loi", "17.95", "A"), (2, 3, 5, 1, "dahir", "1.58.250", "B"), (2, 8, 5, 1, "loi", "17.95", "A")]


def outages_in_python(attempts):
    hosts = defaultdict(list)
    for attempt_id, url, at, status in attempts.values():
        hosts[url.split("/")[2]].append((at, attempt_id, status in (None, 403, 429, 500, 502, 503, 504)))
    out = []
    for host, rows in hosts.items():
        run = []
        for at, attempt_id, failed in [*sorted(rows), (None, None, False)]:
            if failed:
                run.append((at, attempt_id))
                continue
            if len(run) >= 3:
                out.append((host, run[0][1], run[0][0], len(run), at))
            run = []
    return sorted(out)


def test_outages_do_not_depend_on_batches(spark, tmp_path):
    rng = random.Random(7)
    start = dt.datetime(2026, 1, 5)
    attempts = {i: (i, f"https://{rng.choice('ab')}.example/{i % 9}", start + dt.timedelta(hours=rng.randrange(300)),
                    rng.choice([None, 503, 429, 500, 403, 200, 404])) for i in range(600)}
    schema = "attempt_id long, pdf_url string, requested_at timestamp_ntz, status int"
    rows = [*attempts.values(), *list(attempts.values())[:50]]
    rng.shuffle(rows)
    for part in range(3):
        spark.createDataFrame(rows[part::3], schema).write.mode("append").parquet(str(tmp_path / "in"))
        for _ in range(2):  # a restart with nothing new
            jobs.log_host_attempts(spark, str(tmp_path / "in"), str(tmp_path / "checkpoint"), str(tmp_path / "log"))
    log = VersionedTable(spark, str(tmp_path / "log"), jobs.HOST_ATTEMPTS).read()
    assert log.count() == len(attempts)
    assert sorted(tuple(r) for r in fetch.host_outages(log).collect()) == outages_in_python(attempts)


def best_in_python(chunks, vectors, questions, k):
    words = {c[0]: c[3].lower().split() for c in chunks}
    out = {}
    for qid, _, text, asked, language, category in questions:
        terms, scores = set((text or "").lower().split()), []
        for chunk_id, doc, i, _, lang, cat in chunks:
            if language not in (None, lang) or category not in (None, cat):
                continue
            same = [words[c[0]] for c in chunks if c[4] == lang]
            mean = sum(map(len, same)) / len(same)
            df = {t: sum(t in w for w in same) for t in terms}
            idf = {t: math.log(1 + (len(same) - n + 0.5) / (n + 0.5)) if n else 0 for t, n in df.items()}
            tf = {t: words[chunk_id].count(t) for t in terms}
            norm = 1.2 * (0.25 + 0.75 * len(words[chunk_id]) / mean)
            keywords = sum(idf[t] * 2.2 * tf[t] / (tf[t] + norm) for t in terms) / max(sum(x * 2.2 for x in idf.values()), 1e-9)
            v = vectors.get((int(doc), i))
            similarity = np.dot(v, asked) / np.linalg.norm(v) / np.linalg.norm(asked) if v and asked else 0
            scores.append((-round((similarity + keywords) / 2, 9) + 0.0, chunk_id))
        out |= {(qid, rank): (chunk_id, -score) for rank, (score, chunk_id) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_retrieval_finds_the_best_chunks_of_every_question(spark, monkeypatch):
    """Several blocks of questions, words in few and in most chunks, equal chunks, and missing vectors."""
    monkeypatch.setattr(retrieval, "QUESTION_BLOCK", 12)
    rng = random.Random(3)
    names = [f"w{i}" for i in range(60)]

    def text(n):
        return " ".join(names[min(int(rng.expovariate(0.15)), 59)] for _ in range(n))

    chunks = [(f"c{i:03}", str(i // 4), i % 4, text(rng.randrange(1, 40)), rng.choice(["fr", "fr", "ar", None]), rng.choice("xy")) for i in range(300)]
    chunks += [(f"d{i:03}", str(100 + i), 0, *chunks[7][3:]) for i in range(20)]
    vectors = {(int(c[1]), c[2]): [rng.gauss(0, 1) for _ in range(4)] for c in chunks if rng.random() < 0.8}
    questions = [(i, "fr", text(6) if i else None, rng.choice([None, [rng.gauss(0, 1) for _ in range(4)]]), rng.choice([None, "fr", "ar"]),
                  rng.choice([None, None, "x"])) for i in range(40)]
    found = retrieval.hybrid_retrieval(
        spark.createDataFrame(chunks, schemas.CHUNKS).repartition(3),
        spark.createDataFrame([(*place, v) for place, v in vectors.items()], "doc_id long, chunk_index int, embedding array<double>"),
        spark.createDataFrame(questions, "question_id long, language string, text string, embedding array<double>, "
                              "only_language string, only_category string"), k=5)
    got, want = {(r.question_id, r["rank"]): (r.chunk_id, r.score) for r in found.collect()}, best_in_python(chunks, vectors, questions, 5)
    assert got.keys() == want.keys()
    assert all(got[key][0] == want[key][0] and abs(got[key][1] - want[key][1]) < 1e-8 for key in want)


def test_scoring_keeps_only_chunks_that_can_be_among_the_best():
    questions = pd.DataFrame({"question_id": range(500), "embedding": [[1.0, 0.0]] * 500, "only_language": None, "only_category": None,
                              "words": [["port"]] * 500})
    scorer = retrieval._Retriever(questions, pa.array(["port"]), {"fr": np.array([1.0])}, {"fr": 1.0}, 2, 0.5, 1.2, 0.75)
    chunks = pd.DataFrame({"chunk_id": [f"{i:04}" for i in range(1000)], "doc_id": range(1000), "language": "fr", "category": "x", "length": 1,
                           "embedding": [np.array([1.0, i]) for i in range(1000)], "terms": [np.array([0])] * 1000, "counts": [np.array([1])] * 1000})
    best = scorer._search(chunks, "fr", np.full(500, -np.inf))
    assert len(best) == 2 * 500 and set(best["doc_id"]) == {0, 1}
    assert scorer._search(chunks[10:], "fr", np.full(500, best["score"].min())).empty


def test_few_pairs_are_scored_exactly(monkeypatch):
    rng = np.random.default_rng(5)
    asked, stored = rng.normal(size=(300, 16)), rng.normal(size=(8000, 16))
    questions = pd.DataFrame({"question_id": range(300), "embedding": list(asked), "only_language": None, "only_category": None,
                              "words": [["port"]] * 300})
    scorer = retrieval._Retriever(questions, pa.array(["port"]), {"fr": np.array([1.0])}, {"fr": 1.0}, 5, 0.5, 1.2, 0.75)
    chunks = pd.DataFrame({"chunk_id": [f"{i:04}" for i in range(8000)], "doc_id": range(8000), "language": "fr", "category": "x", "length": 1,
                           "embedding": list(stored), "terms": [np.array([0])] * 8000, "counts": [np.array([1])] * 8000})
    scored, best = [], scorer._best
    monkeypatch.setattr(scorer, "_best", lambda question, *rest: scored.append(len(question)) or best(question, *rest))
    found = next(scorer.search(chunks[at:at + 2000] for at in range(0, 8000, 2000))).groupby("question_id")["doc_id"].agg(set)
    cosine = asked @ stored.T / np.linalg.norm(stored, axis=1)
    assert all(found[i] == set(np.argsort(-cosine[i])[:5]) for i in range(300))
    assert sum(scored) < 300 * 8000 / 500


def test_the_encoder_hashes_a_repeated_word_once():
    words = [f"word{i}" for i in range(50)]
    before = retrieval._word_places.cache_info().misses
    vectors = retrieval.hashing_encoder([" ".join(words * 20), " ".join(words), ""])
    assert retrieval._word_places.cache_info().misses - before == 50
    assert np.allclose(vectors[0], vectors[1]) and np.allclose(np.linalg.norm(vectors, axis=1), 1)


def test_chunks_are_cut_once_for_retrieval_and_for_legal_basis(spark, sf001, monkeypatch):
    cut, n = counting_reads(queries.chunk_words(spark, sf001))
    monkeypatch.setattr(queries, "_chunk_words", lambda t: cut)
    queries.question_legal_basis(spark, sf001).collect()
    assert n.value == queries.chunk_words(spark, sf001).count()


def test_evaluation_covers_the_questions_of_all_blocks_and_reads_the_text_once(spark, monkeypatch):
    monkeypatch.setattr(retrieval, "QUESTION_BLOCK", 5)
    chunks, n = counting_reads(spark.createDataFrame([(f"c{i}", str(i), 0, f"loi w{i}", "fr", "x") for i in range(20)], schemas.CHUNKS))
    questions = spark.createDataFrame([(i, "fr", f"w{i}", None, None, None) for i in range(20)], schemas.QUESTIONS)
    found = retrieval.hybrid_retrieval(chunks, spark.createDataFrame([], schemas.CHUNK_VECTORS), questions, k=1)
    relevance = spark.createDataFrame([(i, i, True) for i in range(20)], schemas.RELEVANCE)
    r = retrieval.retrieval_evaluation(found, questions, relevance).first()
    assert (r.n_questions, r.hit_rate, r.recall, r.mrr) == (20, 1.0, 1.0, 1.0) and n.value == 20
