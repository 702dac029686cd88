"""Operators on documents against brute-force versions, on made-up rows that include odd ones."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from qanat.llm import (bpe, decontamination, licences, repeated_passages, sharding, simhash, token_counts, toxicity,
                       toxicity_model)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(["ba", "ko", "li", "mé", "nu", "st"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts: null, empty, blank, long, copied, nearly copied and sharing a passage."""
    rng = random.Random(5)
    base, notice = prose(rng, 300), prose(rng, 60)
    texts = [None, "", " \n ", "x", base, base, base.replace("ba ", "bo ", 1), prose(rng, 20_000), notice,
             f"{prose(rng, 50)} {notice} {prose(rng, 50)}", f"Aé{notice}\n{prose(rng, 9)}", "ab" * 300,
             f"{notice[:-1]}! {notice}", "Same short text", "same SHORT text"]
    texts += [prose(rng, rng.randint(1, 200)) for _ in range(30)]
    return [(i, t) for i, t in enumerate(texts)] + [(4, base)]  # a repeated row


@pytest.fixture(scope="module")
def docs(spark, corpus):
    # The other columns have names that the operators use for their own.
    return spark.createDataFrame([(i, t, "h", 1, "s") for i, t in corpus], "doc_id long, text string, h1 string, row int, shard string")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.filter("false")


def test_shards_keep_copies_together_and_number_rows_without_gaps(docs, corpus, nothing):
    rows = sharding.shard_documents(docs, 4).collect()
    assert len(rows) == len(corpus) and sharding.shard_documents(nothing, 4).count() == 0
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    where = {}
    for r in rows:
        where.setdefault((r["text_crc32"], r["size"]), set()).add(r["shard"])
    assert all(len(s) == 1 for s in where.values())


def test_smallest_capacity_equals_trying_all_cuts():
    rng = np.random.default_rng(3)
    for _ in range(50):
        sizes = rng.integers(0, 30, rng.integers(1, 12))
        n = len(sizes)
        best = min(max(sizes[:a].sum(), sizes[a:b].sum(), sizes[b:].sum()) for a in range(n + 1) for b in range(a, n + 1))
        assert sharding.smallest_capacity(sizes, 3) == best
        a, b = sharding.cut(sizes, 3)
        assert max(sizes[:a].sum(), sizes[a:b].sum(), sizes[b:].sum()) == best


def test_benchmark_words_equal_a_plain_search(spark, docs, corpus, nothing):
    notice = corpus[8][1]
    items = [(1, notice), (1, notice), (2, "Same, short"), (3, None), (4, "..."), (10, " ".join(notice.split()[5:20]).upper())]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated)
           for r in decontamination.find_contamination(docs, benchmark).collect()}
    want = set()
    for i, text in corpus:
        words, hit, found = WORD.findall((text or "").translate(LOWER)), set(), set()
        for item, own in items:
            own = WORD.findall((own or "").translate(LOWER))
            width = min(10, len(own))
            for w in {tuple(own[k:k + width]) for k in range(len(own) - width + 1)} if own else ():
                for k in range(len(words) - width + 1):
                    if tuple(words[k:k + width]) == w:
                        hit |= set(range(k, k + width))
                        found.add(str(item))
        want.add((i, len(words), len(hit), tuple(sorted(found)), bool(hit)))
    assert got == want
    clean = {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()}
    assert clean == {i for i, *_, bad in want if not bad}
    assert decontamination.drop_contaminated(docs, nothing.select(F.col("doc_id").alias("item_id"), "text")).count() == len(corpus)


def test_a_benchmark_in_several_blocks_finds_the_same(spark, docs, corpus, monkeypatch):
    notice = corpus[8][1].split()
    items = [(i, " ".join(notice[5 * i:5 * i + 15])) for i in range(8)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def found():
        return sorted((r.doc_id, r.n_words, r.n_hit, tuple(r["items"]))
                      for r in decontamination.find_contamination(docs, benchmark).collect())

    whole = found()
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 200)
    assert found() == whole and any(hit for _, _, hit, _ in whole)


def test_spans_point_into_the_original_text():
    index = decontamination.BenchmarkIndex([("a", "Three ÉTÉ words")])
    _, spans, items = index.scan("No!  three--ÉTÉ\nWORDS, no")
    (_, _, start, end), = spans
    assert "No!  three--ÉTÉ\nWORDS, no"[start:end] == "three--ÉTÉ\nWORDS" and items == ["a"]


@pytest.mark.parametrize("size", [1, 2, 3, 5, 10])
def test_windows_of_few_different_words(size):
    rng = random.Random(size)
    items = [(str(i), " ".join(rng.choices("abc", k=rng.randint(0, 2 * size + 3)))) for i in range(12)] + [(None, "c b a")]
    index = decontamination.BenchmarkIndex(items, size)
    for k in range(60):
        index.STRETCH = 7 if k % 2 else 1 << 16
        words, hit, found = rng.choices("abcd", k=rng.randint(0, 40)), set(), set()
        for item, own in items:
            own = own.split()
            width = min(size, len(own))
            for first in range(len(own) - width + 1 if own else 0):
                for at in range(len(words) - width + 1):
                    if words[at:at + width] == own[first:first + width]:
                        hit |= set(range(at, at + width))
                        found |= {item} - {None}
        n_words, spans, ids = index.scan(" ".join(words))
        assert (n_words, ids) == (len(words), sorted(found))
        assert {w for first, last, *_ in spans for w in range(first, last + 1)} == hit


def brute_fingerprint(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", (text or "").translate(LOWER)) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    label = {p: p for p in prints}
    for _ in prints:
        for p in prints:
            for q in prints:
                if (p ^ q).bit_count() <= 3:
                    label[p] = label[q] = min(label[p], label[q])
    return label


def test_near_duplicates_equal_comparing_all_pairs(docs, corpus, nothing):
    prints = [(i, brute_fingerprint(t)) for i, t in corpus]
    label = components(sorted({p for _, p in prints}))
    smallest = {}
    for i, p in prints:
        smallest[label[p]] = min(i, smallest.get(label[p], i))
    got = sorted((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == sorted((i, p, smallest[label[p]]) for i, p in prints)
    kept = simhash.keep_one_of_each_group(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(smallest.values())) and kept.columns == docs.columns
    assert simhash.near_duplicates(nothing).count() == 0


def test_crowded_values_lose_no_link(spark, monkeypatch):
    """With a low bound on a crowd, members are filed under finer masks, and the groups stay the same."""
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    prints = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(60)}
    monkeypatch.setattr(simhash, "CROWD", 3)
    rows = []
    fixed = [(0, p) for p in prints]
    while fixed:  # the levels as fingerprint_links runs them, without Spark
        filed = sorted((simhash.signed(m), simhash.signed(p & m), simhash.signed(p)) for f, p in fixed for m in simhash.masks(f))
        import pyarrow as pa
        batches = [pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*filed[i:i + 50], strict=True)], names=["m", "v", "p"])
                   for i in range(0, len(filed), 50)]
        found = [r for b in simhash.link_runs(iter(batches)) for r in b.to_pylist()]
        rows += [(r["a"] % (1 << 64), r["b"] % (1 << 64)) for r in found if r["b"] is not None]
        fixed = [(r["mask"] % (1 << 64), r["a"] % (1 << 64)) for r in found if r["b"] is None]
        if len(simhash.masks(fixed[0][0]) if fixed else ()) < 16:
            monkeypatch.setattr(simhash, "CROWD", 2048)
    label = {p: p for p in prints}
    for _ in prints:
        for a, b in rows:
            label[a] = label[b] = min(label[a], label[b])
    assert label == components(sorted(prints))


def test_byte_pairs_equal_the_tokenizers_library(docs, corpus, nothing):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = sorted(((r.doc_id, r.ids, r.decoded) for r in bpe.encode_documents(docs, path).collect()), key=str)
    assert got == sorted(((i, library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in corpus), key=str)
    own = bpe.encoder(path)
    rng = random.Random(2)
    for _ in range(500):
        text = "".join(rng.choice(["a", "ab", " ", "\n", "'s", "é", "中", "\x1c", "7", "<|endoftext|>", "​", "!"]) for _ in range(20))
        ids = np.frombuffer(own.encode(text), "<i4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids and own.decode(ids) == text
    assert bpe.encode_documents(nothing, path).count() == 0


def test_unigram_counts_equal_the_tokenizers_library(docs, corpus):
    from tokenizers import Tokenizer, models, pre_tokenizers
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scores = token_counts.counter(path).scores
    vocabulary = [("<unk>", 0.0)] + [(f"<0x{b:02X}>", min(scores.values())) for b in range(256)] + list(scores.items())
    library = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    library.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always")
    got = sorted((r.doc_id, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect())
    assert got == sorted((i, len(library.encode(t or "").ids)) for i, t in corpus)


def test_licences(spark):
    rows = [(1, "Licensed under CC BY-NC 4.0. CC-BY; All rights  reserved"), (2, None), (3, "by cc, all rights are reserved"),
            (4, "Licensed under the Apache License, Version 2.0."), (5, "the GNU General Public License"),
            (6, "Released under the old MIT License"), (7, ""), (8, "MIT License. Licensed under the MIT License; released today"),
            (9, "Licensed under the Apache License 2.0"), (10, "the license of MIT, an Apache server")]
    found = {r.doc_id: r for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    places = {i: sorted((m.label, m.first_word) for m in r.matches) for i, r in found.items()}
    assert places == {1: [("cc-by", 2), ("cc-by", 7), ("reserved", 9)], 2: [], 3: [], 4: [("apache", 3)], 5: [("gpl", 2)], 6: [("mit", 4)],
                      7: [], 8: [("mit", 0), ("mit", 5)], 9: [("apache", 3)], 10: []}
    assert found[4].matches[0].score == 1 and [m.score for m in found[8].matches] == [0.4, 0.8]
    assert (found[1].n_words, found[2].n_words, found[7].n_words) == (12, 0, 0)


def test_licences_equal_a_plain_search(spark, nothing):
    rng = random.Random(8)
    table = [("one", "free", "free"), ("two", "a free free text", "free free"), ("three", "public text of a free public text", "public text"),
             ("late", "x x x x free license", "free license")]
    own = licences.read_templates(spark.createDataFrame([*table, table[0]], "label string, text string, phrase string"))
    assert len(own) == len(table)
    templates = licences.PHRASES + licences.STATEMENTS + own
    texts = [None, "", "free", "license free license", "é free Free FREE"]
    for _ in range(150):
        words = []
        for _ in range(rng.randint(1, 6)):
            t = rng.choice(templates).text.split()
            at = rng.randrange(len(t))
            words += rng.choice([t, t[at:], t[:at], ["free"], ["public", "text"]])
        texts.append(rng.choice([" ", "-", ". "]).join(w.title() if rng.random() < 0.3 else w for w in words))
    want = {}
    for i, text in enumerate(texts):
        words = WORD.findall((text or "").translate(LOWER))
        want[i] = sorted((t.label, t in licences.PHRASES, k, round(sum(
            0 <= k - t.phrase_at + j < len(words) and words[k - t.phrase_at + j] == w for j, w in enumerate(t.words)) / len(t.words), 9))
            for t in templates for k in range(len(words)) if words[k:k + len(t.phrase.split())] == t.phrase.split())
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    got = {r.doc_id: sorted((m.label, m.named, m.first_word, round(m.score, 9)) for m in r.matches)
           for r in licences.find_licences(docs, licences.STATEMENTS + own).collect()}
    assert got == want
    assert licences.find_licences(nothing).count() == 0


def cuts_in_python(texts):
    """(id, bytes, bytes removed, runs, hash of the rest) by counting every string of the length."""
    length, starts = repeated_passages.LENGTH, {}
    data = [(i, (t or "").encode()) for i, t in texts]
    for _, d in data:
        for k in range(len(d) - length + 1):
            starts[d[k:k + length]] = starts.get(d[k:k + length], 0) + 1
    cuts = []
    for i, d in data:
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if starts[d[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        runs = sum(1 for k, g in enumerate(gone) if g and (not k or not gone[k - 1]))
        cuts.append((i, len(d), sum(gone), runs, hashlib.sha256(bytes(c for c, g in zip(d, gone, strict=True) if not g)).hexdigest()))
    return sorted(cuts)


def cuts_found(docs):
    return sorted((r.doc_id, r.cut.n_bytes, r.cut.n_removed, r.cut.n_spans, hashlib.sha256(r.cut.kept).hexdigest())
                  for r in repeated_passages.remove_repeated(docs).collect())


def test_a_notice_in_thousands_of_texts(spark):
    """Some texts also share the words before or after it, or only a part of it."""
    rng = random.Random(6)
    notice = " ".join(str(rng.random()) for _ in range(14))
    ends = ["".join(rng.choices("abcé ", k=rng.randrange(60))) for _ in range(600)]
    texts = [(i, rng.choice(ends) + notice[rng.choice([0, 0, 0, 40]):] + (rng.choice(ends) if i % 2 else f"{i} own")) for i in range(5000)]
    assert cuts_found(spark.createDataFrame(texts, "doc_id long, text string")) == cuts_in_python(texts)


def test_repeated_passages_equal_comparing_all_strings(docs, corpus, nothing, monkeypatch):
    want = cuts_in_python(corpus)
    assert cuts_found(docs) == want
    monkeypatch.setattr(repeated_passages, "CROWD", 1)  # divide all surroundings
    assert cuts_found(docs) == want
    left = repeated_passages.without_repeated(docs)
    emptied = {i for i, n, removed, *_ in want if n and n == removed}
    assert {r.doc_id for r in left.collect()} == {i for i, _ in corpus} - emptied and left.columns == docs.columns
    assert repeated_passages.remove_repeated(nothing).count() == 0


def test_texts_are_cut_in_one_pass_through_python(docs, capsys):
    """Two passes would keep two workers for each core, each with texts of its own."""
    repeated_passages.without_repeated(docs).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_toxic_words_are_learned_from_labels(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):  # made-up insults among made-up words
        words = prose(rng, rng.randint(5, 120)).split()
        if i % 4 == 0:
            for _ in range(2):
                words.insert(rng.randrange(len(words)), rng.choice(["grumbolt", "grumbolty", "Snorkfen", "snorkfens"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame([(i, t, "toxic") for i, t, _ in rows] + [(900, None, ""), (901, "", "")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(5, None)], "doc_id long, toxic int")
    scored = {r.doc_id: r for r in toxicity.score_documents(docs, labels).collect()}
    tested = [(scored[i].predicted, y) for i, _, y in rows if scored[i].held_out]
    assert len(tested) > 50 and sum(p == y for p, y in tested) / len(tested) >= 0.95
    assert scored[900].score == scored[901].score == 0 and all(0 <= r.score <= 1 for r in scored.values())


def test_toxicity_of_long_texts_and_of_few_labels(spark, nothing):
    """Made-up insults in texts that are all longer than the usual sample."""
    rng = random.Random(9)
    rows = [(i, f"{prose(rng, 400)} {'grumbolt snorkfen' if i % 2 else 'dear friend'} {prose(rng, 450)}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert min(len(t) for _, t in rows) > toxicity.SAMPLE_CHARACTERS
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int")
    scored = toxicity.score_documents(docs, labels).collect()
    assert sum(r.predicted == r.doc_id % 2 for r in scored) >= 55
    for value in (0, 1):  # one class only
        assert {r.predicted for r in toxicity.score_documents(docs, labels.filter(F.col("toxic") == value)).collect()} == {value}
    assert toxicity.score_documents(nothing, labels).count() == toxicity.drop_toxic(nothing, labels).count() == 0


def test_long_pieces_leave_no_store():
    counts = token_counts.UnigramCounter({token_counts.SPACE: -1.0, "a": -2.0, "aa": -3.0})
    assert counts.count(["a" * 501, "aa a", None, "a" * 501]) == [252, 4, 0, 252]
    assert set(counts.counts) == {"▁aa", "▁a"}


def test_gradient_of_the_network():
    model = toxicity_model.WindowClassifier([b"ba", b"ko"], seed=1)
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    words, ids, y = [b"ba", b"ko", b"li"], np.array([[0, 1, 2, 1], [2, 0, -1, -1]]), np.array([1.0, 0.0])
    _, gradient = model.gradients(words, ids, y)
    for name in ("x", "h", "look", "out", "bias", "word"):
        where = np.unravel_index(np.abs(gradient[name]).argmax(), gradient[name].shape)
        ends = []
        for step in (1e-2, -2e-2):
            model.p[name][where] += step
            ends.append(model.gradients(words, ids, y)[0])
        model.p[name][where] += 1e-2
        assert (ends[0] - ends[1]) / 2e-2 == pytest.approx(gradient[name][where], rel=0.05)
