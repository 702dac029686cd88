"""Link extraction, URL resolution, categories and validation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from qanat.operators import links
from qanat.sources.listing_html import resolve_reference, scan_page

PAGE = "https://laws.example/fr/resources/1"

ANCHORS = [
    ('<a href="/api/uploads/a.pdf#p=2"> Code </a>', [("Code", "https://laws.example/api/uploads/a.pdf")]),
    ('<a href="api/uploads/a.pdf"><b>Loi</b> 12</a>',
     [("Loi", "https://laws.example/fr/resources/api/uploads/a.pdf")]),
    ('<a href="../api/uploads/a b.pdf?v=2"> <b>Loi</b></a>', [("", "https://laws.example/fr/api/uploads/a b.pdf?v=2")]),
    ('<a href="//cdn.example/api/uploads/a.pdf"></a>', [("", "https://cdn.example/api/uploads/a.pdf")]),
    ('<a href="/files/a.pdf">Loi</a>', []),
    ('<!-- <a href="/api/uploads/x.pdf">x</a> --><script>var a="<a href=\'/api/uploads/y.pdf\'>";</script>', []),
    ('<a href="/API/uploads/x.pdf">x</a>', []),
    ('<base href="https://other.example/root/"><a href="api/uploads/x.pdf?a=1&amp;b=2">T &amp; U </a>',
     [("T & U", "https://other.example/root/api/uploads/x.pdf?a=1&b=2")]),
    ('<a href="/api/uploads/1.pdf"><i class="ico"></i>Titre</a><a href="/api/uploads/1.pdf">Titre</a>',
     [("Titre", "https://laws.example/api/uploads/1.pdf"), ("Titre", "https://laws.example/api/uploads/1.pdf")]),
]


@pytest.mark.parametrize("html,want", ANCHORS)
def test_scan_page(html, want):
    got = [(title, url) for _, _, title, url in scan_page(PAGE, html)]
    assert got == want


RFC_BASE = "http://a/b/c/d;p?q"
RFC_EXAMPLES = {
    "g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g",
    "//g": "http://g", "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y", "#s": "http://a/b/c/d;p?q#s",
    "": "http://a/b/c/d;p?q", ".": "http://a/b/c/", "..": "http://a/b/", "../g": "http://a/b/g",
    "../../../g": "http://a/g", "/./g": "http://a/g", "g.": "http://a/b/c/g.", "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/", "g/../h": "http://a/b/c/h", "g;x=1/../y": "http://a/b/c/y",
}


@pytest.mark.parametrize("ref,want", list(RFC_EXAMPLES.items()))
def test_rfc3986_examples(ref, want):
    assert resolve_reference(RFC_BASE, ref) == want


def test_empty_reference_drops_base_fragment():
    assert resolve_reference("https://x.example/a?p=1#frag", "") == "https://x.example/a?p=1"


def test_categories_and_validation(spark):
    # Made-up links: one rule title, one unknown title, a French seed and odd languages.
    rows = [(1, 0, "T1", "civil_ar", "ar", "u1"), (1, 1, "T2", "civil_ar", "ar", "u2"),
            (2, 0, "T1", "penal_fr", "fr", "u3"), (3, 0, "T1", "penal_fr", "FR", ""),
            (4, 0, "T1 ", "civil_ar", "ar", None)]
    items = spark.createDataFrame(rows, "page_id long, link_pos int, title string, seed_name string, "
                                        "language string, pdf_url string")
    rules = spark.createDataFrame([("T1", "famille")], "title string, category string")
    out = links.validate_items(links.assign_category(items, rules))
    got = {(r.page_id, r.link_pos): (r.category, r.kept, r.reason) for r in out.collect()}
    assert got == {(1, 0): ("famille", True, None), (1, 1): ("general", True, None),
                   (2, 0): ("penal_fr", True, None), (3, 0): ("penal_fr", False, "missing_url"),
                   (4, 0): ("general", False, "missing_url")}


def test_crawl_keeps_lowest_occurrence(spark, sf001):
    from qanat.sources.tables import Tables
    t = Tables(spark, sf001)
    found = links.page_links(t.listing_pages).cache()
    table, rejects = links.crawl_listing_links(t.listing_pages, t.category_rules, links=found)
    rows = found.withColumnRenamed("url", "page_url").collect()
    best = {}
    for r in rows:
        if not r.pdf_url:
            continue
        k = (r.page_url, r.link_pos, r.page_id)
        if r.pdf_url not in best or k < best[r.pdf_url]:
            best[r.pdf_url] = k
    got = {r.pdf_url: (r.page_url, r.link_pos, r.page_id) for r in table.collect()}
    assert got == best
    assert table.count() == table.select("pdf_url").distinct().count()
    n_items = found.count()
    assert links.validate_items(links.assign_category(found, t.category_rules)).filter("kept").count() \
        + rejects.count() == n_items


def test_usable_pages_only(spark, odd):
    from qanat.sources.tables import Tables
    t = Tables(spark, odd)
    found = links.page_links(t.listing_pages)
    bad = t.listing_pages.filter((F.col("status") != 200) | F.col("html").isNull()).select("page_id")
    ok_ids = t.listing_pages.filter((F.col("status") == 200) & F.col("html").isNotNull()).select("page_id")
    assert found.join(bad.join(ok_ids, "page_id", "left_anti"), "page_id").count() == 0
    assert found.count() == found.select("page_id", "link_pos").distinct().count()
