"""Published texts: articles, cited texts, terms, issuers and bills, on made-up rows."""

from __future__ import annotations

import datetime as dt

from qanat import schemas
from qanat.operators import gazette, retrieval

DAY = dt.date(2024, 5, 1)
TEXTS = [  # made up for the test
    (1, "loi", "17.95", "t", "fr", ["Ministère  des Ports", "ministère des ports", "Ministère de l'Eau"], DAY,
     "Vu la loi\n  ARTICLE premier \r\nDe «l'eau»\nArticle 2 bis\nsuite Article 3\n Article 3 \n\nArticle 3\nfin"),
    (1, "loi", "17.95", "t", "fr", ["Ministère  des Ports", "ministère des ports", "Ministère de l'Eau"], DAY,
     "Vu la loi\n  ARTICLE premier \r\nDe «l'eau»\nArticle 2 bis\nsuite Article 3\n Article 3 \n\nArticle 3\nfin"),
    (2, "dahir", "1.04.22", "t", "ar", None, DAY, "المادة 7\nأكادير، بأكادير"),
    (3, "dahir", "1-04-22", "t", "fr", [], dt.date(2020, 1, 1), " \n "),
    (4, "loi", None, "t", "fr", [None, " "], DAY, None),
]


def texts(spark):
    return spark.createDataFrame(TEXTS, schemas.GAZETTE_TEXTS)


def test_articles_open_at_heading_lines_only(spark):
    rows = {(r.text_id, r.position): (r.article_no, r.text) for r in gazette.gazette_articles(texts(spark)).collect()}
    assert rows == {
        (1, 0): (None, "Vu la loi"), (1, 1): ("1", "De 'l'eau' Article 2 bis suite Article 3"),
        (1, 2): ("3", ""), (1, 3): ("3", "fin"), (2, 1): ("7", "اكادير، باكادير")}
    assert {(r.text_id, r.reason) for r in gazette.gazette_rejects(texts(spark)).collect()} == {
        (3, "blank body"), (4, "no body")}


def test_citations_meet_numbers_written_either_way(spark):
    cited = spark.createDataFrame([(9, "dahir", "1-04-22", 2), (9, "loi", "17.95", 1), (9, "loi", "1.1", 1), (9, "article", "3", 1)],
                                  "id long, kind string, ref string, n long")
    got = {(r.kind, r.ref): (r.n_texts, r.text_id) for r in gazette.citation_resolution(cited, texts(spark)).collect()}
    assert got == {("dahir", "1-04-22"): (2, 3), ("loi", "17.95"): (1, 1), ("loi", "1.1"): (0, None)}


def test_terms_are_whole_words_and_the_longest_counts(spark):
    names = spark.createDataFrame([("Port", "A", "fr"), ("Port Neuf", "B", "fr"), ("أكادير", "C", "ar"), ("Nulle", "D", "fr")],
                                  schemas.REGION_NAMES)
    rows = [(1, "loi", "1", "t", "fr", None, DAY, "PORT, port\nneuf. Portuaire (Port)"), TEXTS[2]]
    got = {r.region: (r.n_mentions, r.n_texts)
           for r in gazette.region_mentions(spark.createDataFrame(rows, schemas.GAZETTE_TEXTS), names).collect()}
    assert got == {"A": (2, 1), "B": (1, 1), "C": (1, 1), "D": (0, 0)}


def test_joint_texts_count_for_each_ministry(spark):
    got = {(r.year, r.ministry): (r.n_texts, round(r.share, 3)) for r in gazette.ministry_share(texts(spark)).collect()}
    assert got == {(2024, "ministère des ports"): (1, 0.333), (2024, "ministère de l'eau"): (1, 0.333)}


def test_misdated_bills_do_not_enter_the_days(spark):
    bills = spark.createDataFrame(
        [(1, "a", "x", DAY, dt.date(2024, 5, 11)), (2, "b", "x", DAY, dt.date(2024, 4, 1)), (3, "c", "x", DAY, None)], schemas.BILLS)
    r = gazette.legislative_velocity(bills).first()
    assert (r.n_bills, r.n_adopted, r.n_misdated, r.mean_days) == (3, 2, 1, 10.0)


def test_a_question_equal_to_its_chunk_finds_it(spark):
    # Made-up chunks: the second repeats the question word for word and has its vector.
    chunks = spark.createDataFrame(
        [("a", "1", 0, "port et eau", "fr", "x"), ("b", "2", 0, "droit du port", "fr", "x"), ("c", "3", 0, "droit du port", "ar", "x")],
        schemas.CHUNKS)
    vectors = spark.createDataFrame([(1, 0, [1.0, 0.0]), (2, 0, [0.0, 1.0]), (3, 0, None)], schemas.CHUNK_VECTORS)
    questions = spark.createDataFrame([(7, "fr", "Droit du port", [0.0, 2.0], "fr", None), (8, "fr", "eau", None, None, "y")],
                                      schemas.QUESTIONS)
    found = retrieval.hybrid_retrieval(chunks, vectors, questions, k=2)
    rows = found.orderBy("question_id", "rank").collect()
    assert [(r.question_id, r.doc_id) for r in rows] == [(7, 2), (7, 1)] and abs(rows[0].similarity - 1) < 1e-9
    relevance = spark.createDataFrame([(7, 2, True), (7, 9, True), (8, 1, True), (7, 1, None)], schemas.RELEVANCE)
    r = retrieval.retrieval_evaluation(found, questions, relevance).first()
    assert (r.n_questions, r.hit_rate, r.recall, r.mrr) == (2, 0.5, 0.25, 0.5)
