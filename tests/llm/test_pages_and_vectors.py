"""Main texts of made-up pages, and exact neighbours against a full comparison."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from qanat.llm import exact_topk, hard_negatives, main_text

ARTICLE = "<article><h1>Title &amp; more</h1><p>First\n  <b>bo</b>ld<p>Second<br>line</p></article>"


def page(body: str, menu: str = "Home") -> str:
    return f"<html><head><title>t</title><style>p{{}}</style></head><body><div>{menu}</div>{body}<p>Legal  notice</p></body></html>"


def test_frames_shared_with_the_nearest_page_go(spark):
    rows = [(1, "http://a.org/x/1", page("<p>One</p>")), (2, "http://a.org/x/2?q", page("<p>Two &eacute;</p>")),
            (3, "http://b.org/", page("<p>Alone</p>")), (4, None, None), (5, "http://a.org/x/3", ""),
            (6, "http://A.org/x/11", page(ARTICLE)), (6, "http://A.org/x/11", page(ARTICLE))]
    pages = spark.createDataFrame([(*r, "h") for r in rows], "page_id long, url string, html string, host string")
    got = sorted((r.page_id, r.text) for r in main_text.extract_main_text(pages).collect())
    whole = "Title & more\nFirst bold\nSecond line"
    assert got == [(1, "One"), (2, "Two é"), (3, "Home\nAlone\nLegal notice"), (4, ""), (5, ""), (6, whole), (6, whole)]
    assert main_text.extract_main_text(pages.filter("false")).count() == 0


def test_markup_that_is_never_content():
    body = ("<nav><a>Menu</a></nav><div class='cookie-notice'>Accept?</div><main><header><h1>Head</h1></header><p>Text</p>"
            "<section id=comments><p>First!</p></section><form>Name</form><p>End</main><aside>More</aside><script>if (a<b) x()</script>")
    assert main_text.main_text(body, None) == "Head\nText\nEnd"


def test_wrappers_of_the_whole_page():
    article = "<nav>Menu</nav><div>Login</div><article><h1>Head</h1><p>Text</p></article>"
    plain = "<nav>Menu</nav><h1>Head</h1><p>Text</p><div class='sidebar'><p>More</p></div><footer>Notice</footer>"
    for start, end in (("<form id='aspnetForm' action='.'>", "</form>"), ("<div class='page has-sidebar'>", "</div>")):
        for body in (article, article.replace("article", "main"), plain):
            assert main_text.main_text(f"<body>{start}{body}{end}</body>", None) == "Head\nText", (start, body)
    for start, end in (("<div class='user-comments'>", "</div>"), ("<form class=ad-box>", "</form>"), ("<aside>", "</aside>"),
                       ("<div id=sidebar>", "</div>")):
        assert main_text.main_text(f"<p>Own</p>{start}<article>Other</article>{end}", None) == "Own"


def test_a_copy_of_the_neighbour_keeps_its_text():
    copy = page("<p>One</p>")
    assert main_text.main_text(copy, [main_text.line_hash(t) for _, t in main_text.lines(copy)]) == "Home\nOne\nLegal notice"


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(3)
    for _ in range(100):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(9))] for _ in range(2))
        places = sorted(main_text.shared_lines(a, b))
        longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                longest[i + 1][j + 1] = longest[i][j] + 1 if x == y else max(longest[i][j + 1], longest[i + 1][j])
        rest = iter(b)
        assert len(places) == longest[-1][-1] and all(a[i] in rest for i in places)


def test_neighbours_equal_comparing_all_vectors(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.random()]) for _ in range(5)]) for i in range(300)]
    rows += [(300, None), (301, [1.0, None, 0.0, 0.0, 0.0]), (302, [math.inf] * 5), (303, [float("nan")] * 5), (304, []),
             (305, [0.0] * 5), (306, [1.0, 2.0]), rows[7]]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, score int")
    monkeypatch.setattr(exact_topk, "BLOCK_ROWS", 100)
    monkeypatch.setattr(exact_topk, "QUERY_COMPONENTS", 50)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in exact_topk.exact_topk(vectors, F.col("vec_id") % 5 == 0, 4).collect()}
    import numpy as np
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in rows
             if v and all(x is not None and math.isfinite(x) for x in v)}
    want = {}
    for q in (i for i in whole if i % 5 == 0):
        others = [(-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
        want |= {(q, rank): (i, -score) for rank, (score, i) in enumerate(sorted(others)[:4], 1)}
    assert got == want
    assert exact_topk.exact_topk(vectors.filter("false"), F.col("vec_id") % 5 == 0).count() == 0


def test_headlines_and_topics_inside_articles_stay():
    for start, end in (('<header class="entry-header">', "</header>"), ('<div class="article-header">', "</div>"), ("<div class=header>", "</div>")):
        assert main_text.main_text(f"<article>{start}<h1>Headline</h1>{end}<p>Body text</p></article>", None) == "Headline\nBody text"
    assert main_text.main_text("<article><p class='market-share'>Half of all sales</p></article>", None) == "Half of all sales"
    for name in ("share-buttons", "comments", "reader-comments", "ad_slot", "related"):
        assert main_text.main_text(f"<article><p>Text</p><div class='x {name}'>Added</div></article>", None) == "Text"


def test_plain_pages_lose_what_neighbours_share(spark):
    """Made-up hosts whose pages are nothing but div elements, so that only the comparison can find their frame."""
    rng = random.Random(2)
    rows, want = [], {}
    for host in range(4):
        top, bottom = ([f"{side} {host} {i}" for i in range(rng.randrange(1, 5))] for side in ("Top", "Bottom"))
        for i in range(12):
            own = [f"Text {host} {i} {k}" for k in range(rng.randrange(1, 6))]
            rows.append((host * 100 + i, f"http://h{host}.org/news/{i}", "".join(f"<div>{t}</div>" for t in top + own + bottom)))
            want[host * 100 + i] = "\n".join(own)
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()} == want


def test_alignment_of_long_pages(monkeypatch):
    rng = random.Random(3)
    pairs = [([rng.randrange(9) for _ in range(rng.randrange(60))] for _ in range(2)) for _ in range(40)]
    pairs = [tuple(p) for p in pairs]
    whole = [main_text.shared_lines(a, b) for a, b in pairs]
    monkeypatch.setattr(main_text, "TABLE", 8)
    for (a, b), places in zip(pairs, whole, strict=True):
        halved, rest = main_text.shared_lines(a, b), iter(b)
        assert len(halved) == len(places) and all(a[k] in rest for k in sorted(halved))


def negatives_in_python(rows, n_positives=5, k=10):
    """Windows by sorting all rows for each anchor."""
    once = {}
    for vec_id, vector, label in rows:
        if vec_id is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            once[vec_id] = min(once.get(vec_id, (vector, str(label))), (vector, str(label)))
    whole = {v: ([math.floor(256 * x) for x in vector], label) for v, (vector, label) in once.items()}
    out = []
    for a, (query, label) in whole.items():
        if a % 10 == 0:
            scored = sorted((-sum(x * y for x, y in zip(query, v, strict=True)), b, other == label)
                            for b, (v, other) in whole.items() if b != a and len(v) == len(query))
            for p, b, _ in [s for s in scored if s[2]][:n_positives]:
                near = [(n, c) for n, c, same in scored if not same and -30 * p <= -100 * n <= -90 * p][:k]
                out += [(a, b, rank, c, -p, -n) for rank, (n, c) in enumerate(near, start=1)]
    return sorted(out)


def test_negatives_equal_a_full_comparison(spark, monkeypatch):
    rng = random.Random(8)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 1.0, rng.random()]) for _ in range(4)], rng.randrange(3)) for i in range(400)]
    rows += [(i, [0.25, 1.0, 0.5, 0.5], i % 2) for i in range(400, 520)]  # one vector many times
    rows += [(600, [0.0] * 4, 1), (610, [1.0] * 4, 9), (620, [1.0, 1.0], 1), (621, [1.0, 1.0], 1), (622, [0.5, 0.5], 0), rows[3], rows[10],
             (700, None, 1), (710, [1.0, None, 1.0, 1.0], 1), (720, [math.nan] * 4, 1), (730, [math.inf] * 4, 1), (740, [], 1),
             (750, [1.0] * 4, None), (None, [1.0] * 4, 1)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, score string")
    want = negatives_in_python(rows)
    for block in (8192, 50):
        monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
        monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", block)
        assert sorted(tuple(r) for r in hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()) == want
    assert hard_negatives.hard_negatives(df.filter("false"), F.lit(True)).count() == 0
