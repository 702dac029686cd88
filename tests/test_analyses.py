"""Citations, nearest neighbours, language identification, sketches and sampling."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
from helpers import counting_reads
from pyspark.sql import functions as F

from qanat.operators import approx, chunking, documents, insights, retrieval
from qanat.sources.tables import Tables

CITATION = re.compile(
    r"(?<![^\W_])(?:article (?:[0-9]+|premier)|(?:المادة|الفصل) [0-9]+|loi n° [0-9]+\.[0-9]+"
    r"|dahir n° [0-9]+-[0-9]+-[0-9]+|ظهير رقم [0-9]+\.[0-9]+\.[0-9]+)", re.IGNORECASE | re.ASCII)


def brute_citations(text):
    out = Counter()
    for m in CITATION.finditer(text):
        s = m.group(0)
        low = s.lower()
        kind = "loi" if low.startswith("loi") else "dahir" if low.startswith(("dahir", "ظهير")) else "article"
        ref = re.search(r"([0-9][0-9.\-]*|premier)$", s, re.IGNORECASE).group(1)
        out[(kind, ref.lower() if ref.lower() == "premier" else ref)] += 1
    return out


def test_citations_on_made_up_text(spark):
    # Made-up legal sentences with every citation form and near misses.
    texts = [(1, "Vu l'Article 12 et l'article premier, la loi n° 17.95 et le dahir n° 1-58-250; "
                 "xarticle 3 ne compte pas, ARTICLE 7 compte, Loi n° 5.1 aussi."),
             (2, "المادة 12 و الفصل 3 من ظهير رقم 1.04.22 و المادة 12"),
             (3, None)]
    df = spark.createDataFrame(texts, "id long, cleaned_text string")
    got = {(r.id, r.kind, r.ref): r.n for r in insights.citation_extraction(df).collect()}
    want = {(i, k, r): n for i, t in texts if t for (k, r), n in brute_citations(t).items()}
    assert got == want
    assert got[(1, "article", "premier")] == 1 and got[(2, "article", "12")] == 2


def test_citations_across_windows_count_once(spark):
    # Made-up pages: citations lie across window ends, page ends and next to each other.
    text = ("dahir n° 1-58-250 article 12 loi n° 17.95 x article 12 y dahir n° 1-58-250 z loi n° 17.95 article premier " * 3).split(" ")
    pages = [(1, i, " ".join(text[i * 5:i * 5 + 5]) + " ", None, None) for i in range(len(text) // 5 + 1)]
    pages = spark.createDataFrame(pages, "doc_id long, page_no int, text string, error string, extracted_at timestamp_ntz")
    catalog = spark.createDataFrame([(1, "fr", "c")], "id long, language string, category string")
    want = {k: n for k, n in brute_citations(" ".join(text)).items()}
    for stride in (3, 4, 7, 400):
        windows = chunking.cleaned_windows(catalog, pages, stride, insights.SHARED_WORDS)
        assert {(r.kind, r.ref): r.n for r in insights.citation_extraction(windows, stride).collect()} == want


def test_citations_on_stored_text(spark, sf001):
    t = Tables(spark, sf001)
    cleaned = documents.clean_documents(documents.assemble_document_text(t.law_documents, t.page_texts))
    got = {(r.id, r.kind, r.ref): r.n for r in insights.citation_extraction(cleaned).collect()}
    want = {}
    for r in cleaned.collect():
        for (k, ref), n in brute_citations(r.cleaned_text or "").items():
            want[(r.id, k, ref)] = n
    assert got == want and len(got) > 0


def test_semantic_top_k_matches_numpy(spark, sf001):
    t = Tables(spark, sf001)
    rows = [r for r in t.embeddings.collect()]
    got = {(r.query_id, r.rank): (r.neighbor_id, r.score)
           for r in retrieval.semantic_search_topk(t.embeddings, k=5, block_rows=64).collect()}
    usable = [(r.vec_id, np.array(r.embedding, dtype=np.float64)) for r in rows
              if r.embedding is not None and all(x is not None and x == x for x in r.embedding)
              and np.linalg.norm(np.array(r.embedding, dtype=np.float64)) > 0]
    for qid, qv in usable[:60]:
        cands = [(-(qv @ cv) / (np.linalg.norm(qv) * np.linalg.norm(cv)), cid) for cid, cv in usable
                 if cid != qid and len(cv) == len(qv)]
        cands.sort()
        for rank, (neg, cid) in enumerate(cands[:5], start=1):
            nid, score = got[(qid, rank)]
            assert abs(score + neg) < 1e-9
            if nid != cid:
                assert abs(-neg - score) < 1e-12


def test_language_identification_accuracy(spark, sf001):
    t = Tables(spark, sf001)
    cleaned = documents.clean_documents(documents.assemble_document_text(t.law_documents, t.page_texts))
    out, accuracy = retrieval.language_identification(cleaned)
    assert accuracy >= 0.98
    assert {r.predicted for r in out.collect()} <= {"ar", "fr"}


def test_frequent_terms_and_sketches(spark, sf001):
    t = Tables(spark, sf001)
    cleaned = documents.clean_documents(documents.assemble_document_text(t.law_documents, t.page_texts))
    counts = {}
    for r in cleaned.collect():
        for w in r.cleaned_text.split(" "):
            if w:
                counts.setdefault(r.language, Counter())[w] += 1
    got = {(r.language, r.term): r.est_count for r in approx.approx_frequent_terms(cleaned).collect()}
    for lang, c in counts.items():
        n = sum(c.values())
        for term, k in c.items():
            if k >= 0.01 * n:
                assert abs(got[(lang, term)] - k) <= 0.001 * n
            if k < 0.005 * n:
                assert (lang, term) not in got


def test_sample_is_deterministic_and_bernoulli(spark):
    chunks = spark.range(200000).select(F.col("id").cast("string").alias("chunk_id"))
    a = approx.sample_chunks(chunks, 0.01, seed=3)
    n = a.count()
    assert abs(n - 2000) <= 4 * (2000 ** 0.5) + 1
    b = approx.sample_chunks(chunks.repartition(13), 0.01, seed=3)
    assert sorted(r.chunk_id for r in a.collect()) == sorted(r.chunk_id for r in b.collect())


def test_language_identification_builds_each_text_once(spark):
    # Made-up texts of both languages.
    rows = [(i, *(("fr", "la loi") if i % 3 else ("ar", "\u0642\u0627\u0646\u0648\u0646"))) for i in range(30)]
    cleaned, n = counting_reads(spark.createDataFrame(rows, "id long, language string, cleaned_text string"))
    out, accuracy = retrieval.language_identification(cleaned)
    assert accuracy == 1 and all(r.label == r.predicted for r in out.collect()) and n.value == len(rows)


def test_scores_of_a_block_are_held_in_parts():
    rng = np.random.default_rng(1)
    own, others = (pd.DataFrame({"id": np.arange(2000) + a, "v": list(rng.normal(size=(2000, 8)))}) for a in (0, 2000))
    tracemalloc.start()
    found = retrieval._block_top_k(5)(own, others)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 5 * 2000 and peak < 2000 * 2000 * 8
