"""Catalog versions, weekly shifts, id ranges and request plans against plain Python, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from bisect import bisect_right
from collections import defaultdict

from qanat.operators import changes, links
from qanat.sources.tables import id_ranges, read_in_ranges


def test_ranges_of_skewed_ids(spark):
    ids = [None, -5, *range(1000), *(10**9 + i * 10**6 for i in range(1000)), *[7] * 3]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    sizes = [df.filter(own).count() for own in id_ranges(df, "id", 4)]
    assert len(sizes) == 4 and sum(sizes) == len(ids) and max(sizes) < 1.2 * len(ids) / 4
    assert sorted(r.id or 0 for r in read_in_ranges(df, n=4).collect()) == sorted(i or 0 for i in ids)
    for few in ([], [(3,)], [(None,)]):
        assert read_in_ranges(spark.createDataFrame(few, "id long")).count() == len(few)


def test_version_diff_equals_a_full_comparison(spark):
    rng = random.Random(1)
    old = {i: [i, rng.choice(["a", "a ", None]), rng.choice([1.5, None])] for i in range(0, 3000, 2)}
    new = {i: list(row) for i, row in old.items() if i % 31}
    for i in rng.sample(sorted(new), 40):
        new[i] = [i, rng.choice(["a", "b", None]), rng.choice([1.5, 2.5, None])]
    new |= {i: [i, "new", None] for i in (1, 3, -9)}
    want = {}
    for i in old.keys() | new.keys():
        if i not in new or i not in old:
            want[i] = ("removed" if i in old else "inserted", None)
        elif differ := [c for c, a, b in zip(("id", "title", "bucket"), old[i], new[i], strict=True) if a != b]:
            want[i] = ("changed", sorted(differ))
    schema = "id long, title string, bucket double"
    a, b = (spark.createDataFrame([tuple(r) for r in v.values()], schema) for v in (old, new))
    assert {r.id: (r.change, r.changed_columns) for r in changes.version_diff(a, b).collect()} == want
    assert changes.version_diff(a, a).count() == 0
    assert changes.version_diff(a.filter("false"), b).filter("change = 'inserted'").count() == len(new)


def test_shifts_between_weeks(spark):
    rng = random.Random(2)
    start = dt.datetime(2026, 1, 5)
    weeks = {("size", 0): [rng.gauss(10, 2) for _ in range(5000)], ("size", 1): [rng.gauss(10, 2) for _ in range(4000)],
             ("size", 3): [rng.gauss(11, 2) for _ in range(6000)], ("length", 0): [1.0] * 30, ("length", 1): [1.0] * 20 + [2.0] * 20,
             ("length", 2): [5.0], ("once", 2): [1.0, 2.0]}
    rows = [(m, start + dt.timedelta(weeks=w), v) for (m, w), values in weeks.items() for v in values]
    got = {(r.measure, (r.week_start - start).days // 7): r
           for r in changes.shift_check(spark.createDataFrame(rows, "measure string, week_start timestamp_ntz, value double")).collect()}
    assert set(got) == {("size", 1), ("size", 3), ("length", 1), ("length", 2)}
    for (measure, week), row in got.items():
        a = sorted(weeks[measure, max(w for m, w in weeks if m == measure and w < week)])
        b = sorted(weeks[measure, week])
        exact = max(abs(bisect_right(a, x) / len(a) - bisect_right(b, x) / len(b)) for x in a + b)
        assert abs(row.distance - exact) <= 0.02 and row.n_values == len(b)
    assert {k for k, r in got.items() if r.shifted} == {("size", 3), ("length", 1)}


def test_one_request_a_second_for_each_host(spark):
    urls = [f"https://large.example/{i}" for i in range(3000)] + ["https://small.example/a", "no address", "https://b.example/x"]
    rows = links.download_schedule(spark.createDataFrame([(u, "p") for u in urls], "pdf_url string, filepath string")).collect()
    seconds = defaultdict(list)
    for r in rows:
        seconds[r.host].append(r.start_second)
    assert sorted(r.pdf_url for r in rows) == sorted(urls)
    assert all(sorted(own) == list(range(len(own))) for own in seconds.values())


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_title_suggestions_equal_comparing_all_titles(spark):
    rng = random.Random(3)
    letters = "ابتثج é"
    rules = ["", "ا", "اب", *{"".join(rng.choices(letters, k=rng.choice([3, 5, 8, 20]))) for _ in range(25)}]
    titles = set(rules[3:6])
    for rule in rules * 12:
        title = list(rule)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(title) + 1)
            title[at:at + rng.randrange(2)] = rng.choice(["", rng.choice(letters)])
        titles.add("".join(title))
    found = links.title_rule_suggestions(
        spark.createDataFrame([(f"u{i}", t, "ar") for i, t in enumerate(titles)] + [("fr", rules[5] + "x", "fr"), ("no", None, "ar")],
                              "pdf_url string, title string, language string"),
        spark.createDataFrame([(r, f"c{i}") for i, r in enumerate(rules)], "title string, category string"))
    want = {(t, r, edits(t, r)) for t in titles - set(rules) for r in rules if edits(t, r) <= 2}
    rows = found.collect()
    assert {(r.title, r.rule_title, r.distance) for r in rows} == want and len(rows) == len(want)
