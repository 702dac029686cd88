"""Cleaning, naming and id functions against hand-derived vectors."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from qanat.functions import text as tx


def one(spark, col, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(col).collect()]


CLEAN_CASES = [
    (None, "fr", None),
    ("", "fr", None),
    (" \n\t", "fr", ""),
    ("a\n\nb c\u001fd", "en", "a b c d"),
    ("a​b", "en", "a​b"),
    ("« loi » l’acte", "fr", "' loi ' l’acte"),
    ("«loi»", "FR", "«loi»"),
    ("«loi»", None, "«loi»"),
    ("أإآٱ", "ar", "اااٱ"),
    ("قَـانُون", "ar", "قانون"),
    ("a ـ b", "ar", "a  b"),
    ("َ a", "ar", " a"),
    ("ةىٰﻷ١", "ar", "ةىٰﻷ١"),
]


@pytest.mark.parametrize("text,lang,want", CLEAN_CASES)
def test_clean_text_vectors(spark, text, lang, want):
    got = one(spark, tx.clean_text("t", "l"), [(text, lang)], "t string, l string")
    assert got == [want]


def test_whitespace_class_is_python_whitespace(spark):
    chars = [chr(c) for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    df = spark.createDataFrame([(c,) for c in chars], "c string")
    got = {r.c for r in df.filter(F.col("c").rlike("^" + tx.WS_CLASS + "$")).collect()}
    assert got == {c for c in chars if c.isspace()}


NAME_CASES = [
    ("Code pénal", "Code pénal.pdf"),
    ("Loi n° 65.99 / l'acte", "Loi n 6599  lacte.pdf"),
    ("Loi 1.2", "Loi 12.pdf"),
    ("Loi 12", "Loi 12.pdf"),
    ("", ".pdf"),
    ("???", ".pdf"),
    (None, "unknown.pdf"),
    ("!" * 10 + "a" * 100, "a" * 80 + ".pdf"),
]


@pytest.mark.parametrize("title,want", NAME_CASES)
def test_safe_file_name(spark, title, want):
    assert one(spark, tx.safe_file_name("t"), [(title,)], "t string") == [want]


def test_size_kb_rounds_half_to_even(spark):
    got = one(spark, tx.size_kb("n"), [(0,), (128,), (384,), (1536,)], "n long")
    assert got == [0.0, 0.12, 0.38, 1.5]


def test_chunk_id_vectors(spark):
    got = one(spark, tx.chunk_id("d", "i"), [(7, 0), (7, 1)], "d long, i int")
    assert got == ["5bdbbb076bd2057a0f0d541889637b72f7fedfe0a507a30040f2cec745f2870a",
                   "d416da5401da2833be05b4740d423cf301c987bb4b91e835292daadc3713cb6e"]
    assert got[0] == hashlib.sha256(b"7_0").hexdigest()


def test_parse_number(spark):
    got = one(spark, tx.parse_number("s"), [("12.5",), ("",), ("abc",), (None,), ("3",)], "s string")
    assert got == [12.5, None, None, None, 3.0]


def test_week_start_is_monday(spark):
    import datetime as dt
    got = one(spark, tx.week_start("t"), [(dt.datetime(2025, 1, 8, 13, 5),), (dt.datetime(2025, 1, 6, 0, 0),)],
              "t timestamp_ntz")
    assert got == [dt.datetime(2025, 1, 6), dt.datetime(2025, 1, 6)]
