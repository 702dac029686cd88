"""Chunking against a plain-Python reading of the window law, on made-up and stored pages."""

from __future__ import annotations

import hashlib
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from qanat.operators import chunking, documents
from qanat.sources.tables import Tables

WS = re.compile(r"\s+")


def brute_chunks(catalog, pages, size=400, overlap=80):
    """Chunks computed the slow way: join whole documents, clean them, split at spaces."""
    stride = size - overlap
    by_doc = {}
    for r in pages:
        by_doc.setdefault(r["doc_id"], {})[r["page_no"]] = r
    out = {}
    for doc, lang, cat in catalog:
        rows = by_doc.get(doc)
        if not rows or any(r["error"] is not None for r in rows.values()):
            continue
        raw = "".join((rows[p]["text"] or "") for p in sorted(rows)).strip()
        if not raw:
            continue
        c = " ".join(raw.split())
        if lang == "ar":
            c = re.sub("[\u0610-\u061a\u064b-\u065f\u0640]", "", c).translate(str.maketrans("أإآ", "ااا"))
        elif lang == "fr":
            c = c.translate(str.maketrans("«»", "''"))
        if c == "":
            continue
        toks = c.split(" ")
        for i in range(-(-len(toks) // stride)):
            cid = hashlib.sha256(f"{doc}_{i}".encode()).hexdigest()
            out[cid] = (str(doc), i, " ".join(toks[stride * i: stride * i + size]), lang, cat)
    return out


def as_dict(df):
    return {r.chunk_id: (r.doc_id, r.chunk_index, r.text, r.language, r.source_type) for r in df.collect()}


# Made-up pages that hit the boundary cases: words cut by page breaks, blank
# and empty pages between them, pages without any space, marks standing alone,
# a decode error, a replayed page and an empty document.
PAGES = [
    (1, 1, "alpha be", None), (1, 2, "ta gamma ", None), (1, 3, "   ", None), (1, 4, "delta", None),
    (1, 5, "", None), (1, 6, "epsi", None), (1, 7, "lon\n", None), (1, 7, "lon\n", None),
    (2, 1, " َ ب ـ ج", None), (2, 2, None, None), (2, 3, "أإآ د", None),
    (3, 1, "text", None), (3, 0, None, "code=2: format error"),
    (4, 1, " \n ", None), (4, 2, " ", None),
    (5, 1, "َ", None),
    (6, 1, "«x» y’z", None),
    # A page of white space ends a word; an empty page does not.
    (8, 1, "abc", None), (8, 2, "  \n", None), (8, 3, "def gh", None), (8, 4, "", None), (8, 5, "i", None),
    (7, 1000, "far", None), (7, 3, "away ", None), (7, 2000000, "page", None),
]
CATALOG = [(1, "fr", "c1"), (2, "ar", "c2"), (3, "fr", "c1"), (4, "fr", "c1"), (5, "ar", "c2"),
           (6, "fr", "c3"), (7, "FR", "c3"), (8, "fr", "c3")]


@pytest.fixture(scope="module")
def made_up(spark):
    pages = spark.createDataFrame(
        [(d, p, t, e, None) for d, p, t, e in PAGES],
        "doc_id long, page_no int, text string, error string, extracted_at timestamp_ntz")
    cat = spark.createDataFrame(CATALOG, "id long, language string, category string")
    rows = [dict(doc_id=d, page_no=p, text=t, error=e) for d, p, t, e in PAGES]
    return pages, cat, rows


@pytest.mark.parametrize("size,overlap", [(400, 80), (3, 1), (2, 0), (5, 4)])
@pytest.mark.parametrize("block_bits", [0, 1, 10])
def test_made_up_pages(made_up, size, overlap, block_bits):
    pages, cat, rows = made_up
    got = as_dict(chunking.chunk_words(cat, pages, size, overlap, block_bits))
    assert got == brute_chunks(CATALOG, rows, size, overlap)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stored_tables(spark, name):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], name)
    t = Tables(spark, root)
    catalog = [(r.id, r.language, r.category) for r in t.law_documents.collect()]
    rows = [r.asDict() for r in t.page_texts.collect()]
    for bits in (2, 10):
        assert as_dict(chunking.chunk_words(t.law_documents, t.page_texts, block_bits=bits)) == \
            brute_chunks(catalog, rows)


def test_window_law(made_up):
    pages, cat, _ = made_up
    w = chunking.token_windows(cat, pages, 3, 1).collect()
    for r in w:
        assert r.start_token == 2 * r.window_index
        assert r.end_token == min(2 * r.window_index + 3, r.n_tokens)
    per_doc = {}
    for r in w:
        per_doc.setdefault(r.id, []).append(r)
    for rs in per_doc.values():
        n = rs[0].n_tokens
        assert len(rs) == -(-n // 2)


def test_no_python_in_word_chunking(made_up):
    pages, cat, _ = made_up
    plan = chunking.chunk_words(cat, pages)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def brute_characters(cleaned, size=400, overlap=80):
    stride = size - overlap
    out = {}
    for doc, lang, cat, text in cleaned:
        if not text:
            continue
        toks = ["<s>"] + list(text) + ["</s>"]
        for i in range(-(-len(toks) // stride)):
            window = [t for t in toks[stride * i: stride * i + size] if t not in ("<s>", "</s>")]
            out[hashlib.sha256(f"{doc}_{i}".encode()).hexdigest()] = (str(doc), i, "".join(window), lang, cat)
    return out


def test_chunk_characters(spark):
    # Made-up cleaned texts around the window edges: 319 code points leaves an
    # empty last chunk, 398 fills the first window, astral characters count once.
    texts = [(1, "fr", "c", "a" * 319), (2, "fr", "c", "b" * 398), (3, "ar", "c", "ج" * 1000),
             (4, "fr", "c", "x\U0001F600y" * 200), (5, "fr", "c", ""), (6, "fr", "c", None)]
    df = spark.createDataFrame(texts, "id long, language string, category string, cleaned_text string")
    got = as_dict(chunking.chunk_characters(df))
    assert got == brute_characters(texts)
    assert got[hashlib.sha256(b"1_1").hexdigest()][2] == ""


def test_assemble_and_rejects(made_up):
    pages, cat, _ = made_up
    a = {r.id: r for r in documents.assemble_document_text(cat, pages).collect()}
    assert a[1].raw_text == "alpha beta gamma    deltaepsilon" and a[1].num_pages == 7
    assert a[3].raw_text is None and a[3].error == "code=2: format error"
    assert a[4].raw_text is None and a[4].error is None
    rej = {r.id: r.reason for r in documents.extraction_rejects(cat, documents.assemble_document_text(cat, pages))
           .collect()}
    assert rej == {3: "extract_error", 4: "blank"}
    extra = cat.unionByName(cat.sparkSession.createDataFrame([(99, "fr", "c")], cat.schema))
    rej2 = {r.id: r.reason for r in documents.extraction_rejects(
        extra, documents.assemble_document_text(extra, pages)).collect()}
    assert rej2[99] == "no_pages"


def test_page_flag_rejects_equal_assembled_rejects(spark, made_up):
    pages, cat, _ = made_up
    extra = cat.unionByName(cat.sparkSession.createDataFrame([(99, "fr", "c")], cat.schema))
    tables = [(extra, pages)]
    for name in ("sf0.01", "odd"):
        t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], name))
        tables.append((t.law_documents, t.page_texts))
    for catalog, page_texts in tables:
        want = documents.extraction_rejects(catalog, documents.assemble_document_text(catalog, page_texts))
        got = documents.text_rejects(catalog, page_texts)
        assert sorted(got.collect()) == sorted(want.collect())
        assert got.count() > 0


def test_skewed_document_spreads_over_blocks(spark):
    # One made-up document with many pages next to small ones; small blocks force
    # the two-level scan across many blocks.
    rows = [(1, p, f"w{p} x{p}" + (" " if p % 3 else ""), None, None) for p in range(1, 3001)]
    rows += [(d, 1, "solo text", None, None) for d in range(2, 40)]
    pages = spark.createDataFrame(rows, "doc_id long, page_no int, text string, error string, "
                                        "extracted_at timestamp_ntz")
    cat = spark.createDataFrame([(d, "fr", "c") for d in range(1, 40)], "id long, language string, category string")
    got = as_dict(chunking.chunk_words(cat, pages, block_bits=4))
    want = brute_chunks([(d, "fr", "c") for d in range(1, 40)],
                        [dict(doc_id=r[0], page_no=r[1], text=r[2], error=None) for r in rows])
    assert got == want


def test_subwords_of_blocks_equal_those_of_whole_texts(spark, tmp_path):
    """Blocks of 7 words give the windows of the whole token sequence, start and end tokens included."""
    import sentencepiece as spm
    words = "la loi du dahir relatif aux articles premier et suivants".split()
    texts = {1: " ".join(words[k * k % 10] for k in range(200)), 2: "loi", 3: " ".join(words * 2), 4: "\u4e00 loi \u4e00\u4e8c"}
    model = io.BytesIO()
    spm.SentencePieceTrainer.train(sentence_iterator=iter([texts[1], texts[3]] * 20), model_writer=model, vocab_size=60,
                                   model_type="bpe", hard_vocab_limit=False, minloglevel=2)
    (tmp_path / "m.model").write_bytes(model.getvalue())
    sp = spm.SentencePieceProcessor(model_proto=model.getvalue())
    want = {}
    for doc, text in texts.items():
        tokens = [sp.bos_id(), *sp.encode(text), sp.eos_id()]
        for i in range(-(-len(tokens) // 8)):
            want[str(doc), i] = sp.decode([t for t in tokens[8 * i:8 * i + 10] if t not in (sp.bos_id(), sp.eos_id())])
    catalog = spark.createDataFrame([(i, "fr", "c") for i in texts], "id long, language string, category string")
    rows = [(i, n, part, None) for i, text in texts.items() for n, part in enumerate((text[:25], text[25:]))]
    pages = spark.createDataFrame(rows, "doc_id long, page_no int, text string, error string")
    got = chunking.chunk_subwords(catalog, pages, str(tmp_path / "m.model"), 10, 2, block_words=7).collect()
    assert len(got) == len(want) and {(r.doc_id, r.chunk_index): r.text for r in got} == want


def test_subwords_are_encoded_for_little_text_at_a_time(tmp_path):
    """A batch of long blocks leaves the encoder in parts, and so do its tokens the decoder."""
    import pyarrow as pa
    import sentencepiece as spm
    model = io.BytesIO()
    spm.SentencePieceTrainer.train(sentence_iterator=iter(["la loi du dahir"] * 20), model_writer=model, vocab_size=30,
                                   model_type="bpe", hard_vocab_limit=False, minloglevel=2)
    (tmp_path / "m.model").write_bytes(model.getvalue())
    n, text = 300, "la loi " * 4000
    batch = pa.RecordBatch.from_pydict({"id": list(range(n)), "blk": [0] * n, "last": [True] * n, "language": ["fr"] * n,
                                        "category": ["c"] * n, "text": [text] * n})
    encoded = list(chunking._encode_blocks(str(tmp_path / "m.model"), iter([batch])))
    assert sum(b.num_rows for b in encoded) == n and max(b.num_rows for b in encoded) * len(text) <= 1 << 20
    whole = pa.Table.from_batches(encoded).combine_chunks().rename_columns(["id", "chunk_index", "language", "category", "tokens"])
    decoded = list(chunking._decode_windows(str(tmp_path / "m.model"), iter(whole.to_batches())))
    assert len(decoded) > 1 and [t for b in decoded for t in b["text"].to_pylist()] == [text.strip()] * n
