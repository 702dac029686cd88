"""Page frames, chunks that survive edits, and reversed ligatures, on made-up texts."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from qanat.operators import documents, ligatures, page_frames, stable_chunks
from qanat.sources.tables import Tables


def same_line(a: str, b: str, pages: int) -> bool:
    x, y = (re.findall("[0-9]+", t) for t in (a, b))
    return (re.sub("[0-9]+", "0", a) == re.sub("[0-9]+", "0", b)
            and all(m == n or (max(len(m), len(n)) <= 38 and int(n) - int(m) in (0, pages)) for m, n in zip(x, y, strict=True)))


def frames_in_python(pages):
    written = sorted((no, [" ".join(line.split()) for line in text.split("\n") if line.strip()]) for no, text in pages.items() if text.strip())
    out = {no: (text, None, None) for no, text in pages.items()}
    for i, (no, own) in enumerate(written):
        near = written[max(0, i - 2):i] + written[i + 1:i + 3]
        header, footer = (own[k] if any(same_line(own[k], other[k], n - no) for n, other in near) else None for k in (0, -1))
        lines = re.findall(r"[^\n]*\n|[^\n]+\Z", pages[no])
        full = [k for k, line in enumerate(lines) if line.strip()]
        gone = {full[0]} if header is not None else set()
        gone |= {full[-1]} if footer is not None else set()
        out[no] = ("".join(line for k, line in enumerate(lines) if k not in gone), header, footer)
    return out


@pytest.mark.parametrize("block_bits", [10, 1, 0])
def test_page_frames(spark, block_bits):
    rng = random.Random(4)
    docs = {1: {2: "Law 12\n only"}, 2: {1: "  ", 2: "Law\nText\n- 2 -"}}
    for d in range(3, 40):
        docs[d] = {}
        for no in sorted(rng.sample(range(1, 60), 12)):
            lines = [rng.choice(["Gazette  No 5", f"Page {no}", f"Page {no + 3} of {rng.choice(['60', '060'])}", "", "Own " + str(rng.random())]),
                     *rng.choices(["text", "", " ", "Gazette No 5"], k=rng.randrange(4)),
                     rng.choice([f"- {no} -", "- 7 -", "end", f"99999999999999999999999999999999999999999{no}"])]
            docs[d][no] = rng.choice(["\n".join(lines), "\n".join(lines) + "\n", lines[0], " \n\n"])
    rows = [(d, no, text) for d, pages in docs.items() for no, text in pages.items()] + [(1, 9, None), (2, 2, docs[2][2])]
    found = page_frames.remove_page_frames(spark.createDataFrame(rows, "doc_id long, page_no int, text string"), block_bits)
    want = {(d, no, *row) for d, pages in docs.items() for no, row in frames_in_python(pages).items()}
    got = [tuple(r) for r in found.select("doc_id", "page_no", "text", "header", "footer").collect()]
    assert set(got) == want and len(got) == len(want)


def test_an_edit_changes_few_chunks(spark):
    rng = random.Random(5)
    texts = {i: " ".join(rng.choice("abcdefghij") * rng.randrange(1, 9) for _ in range(n))
             for i, n in enumerate([1, 119, 120, 320, 321, 400, 401, 640, *[rng.randrange(1000, 5000) for _ in range(60)]])}
    edited = {}
    for i, text in texts.items():
        words = text.split(" ")
        words.insert(len(words) // 2, "new")
        edited[i] = " ".join(words)
    before, after = (stable_chunks.stable_chunks(spark.createDataFrame([*t.items(), (900, None), (901, "")], "id long, cleaned_text string"))
                     for t in (texts, edited))
    rows = sorted(tuple(r) for r in stable_chunks.chunks_to_embed(after, before).collect())
    for i, text in edited.items():
        chunks = [r[2].split(" ") for r in rows if r[0] == i]
        assert [r[1] for r in rows if r[0] == i] == list(range(len(chunks)))
        assert max(map(len, chunks)) <= 400 and min(map(len, chunks[:-1]), default=120) >= 120
        assert all(b[:80] == a[-80:] for a, b in zip(chunks, chunks[1:]))
        assert " ".join(chunks[0] + [w for c in chunks[1:] for w in c[80:]]) == text
    assert {r[0] for r in rows} == set(texts)
    assert sum(r[3] for r in rows) / len(texts) <= 3
    assert stable_chunks.chunks_to_embed(before, before).filter("needs_embedding").count() == 0


def test_reversed_ligatures(spark, sf001, odd):
    """Every fourth document is damaged; of its words, most must come back, and other words must stay."""
    for root in (sf001, odd):
        t = Tables(spark, root)
        cleaned = documents.clean_documents(documents.assemble_document_text(t.law_documents, t.page_texts))
        texts = cleaned.filter("language = 'ar' and cleaned_text is not null").select("id", F.col("cleaned_text").alias("text"))
        damaged = texts.withColumn("text", F.when(F.col("id") % 4 == 0, ligatures.reverse_ligatures("text")).otherwise(F.col("text")))
        right, seen = ({r.id: r.text.split(" ") for r in df.collect()} for df in (texts, damaged))
        repaired = {r.id: (r.text.split(" "), r.n_repaired) for r in ligatures.repair_ligatures(damaged).collect()}
        assert repaired.keys() == right.keys()
        hurt = restored = others = spoilt = 0
        for i, words in right.items():
            got, n = repaired[i]
            assert len(got) == len(words) and n == sum(a != b for a, b in zip(got, seen[i], strict=True))
            for a, b, c in zip(words, seen[i], got, strict=True):
                assert sorted(b) == sorted(c)
                if a != b:
                    hurt, restored = hurt + 1, restored + (a == c)
                else:
                    others, spoilt = others + 1, spoilt + (a != c)
        assert hurt and restored >= 0.8 * hurt and spoilt <= 0.001 * others, (restored, hurt, spoilt, others)
    assert ligatures.repair_ligatures(damaged.filter("false")).count() == 0


def test_texts_are_repaired_in_parts():
    n, text = 40, "\u0644\u0627 " * 20000
    batch = pa.RecordBatch.from_pydict({"id": range(n), "text": [text] * n, "repairs": [[{"word": "\u0644\u0627", "right": "\u0627\u0644"}]] * n})
    parts = list(ligatures._apply(iter([batch])))
    assert len(parts) > 1 and sum(b.num_rows for b in parts) == n
    assert parts[0]["text"][0].as_py() == "\u0627\u0644 " * 20000 and parts[0]["n_repaired"][0].as_py() == 20000


def test_cuts_hash_each_word_once(monkeypatch):
    seen = []
    whole = stable_chunks.xxhash.xxh3_64_intdigest
    monkeypatch.setattr(stable_chunks.xxhash, "xxh3_64_intdigest", lambda w: seen.append(w) or whole(w))
    stable_chunks.cuts(["la", "loi", "du", "port"] * 500, 320, 120)
    assert sorted(seen) == ["du", "la", "loi", "port"]
