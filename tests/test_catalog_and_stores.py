"""Catalog loads, ids, identity groups, versioned stores and the chunk settings guard."""

from __future__ import annotations

import datetime as dt

from helpers import counting_reads
from pyspark.sql import functions as F

from qanat.operators import catalog
from qanat.session import work_dir
from qanat.sources.stores import BlobStore, ChunkTable, VersionedTable
from qanat.sources.tables import Tables

CAT = "id long, pdf_url string, title string, category string, language string"


def test_insert_if_absent_first_wins_and_ids_above_max(spark):
    target = spark.createDataFrame([(5, "u1", "A", "c", "ar")], CAT)
    incoming = spark.createDataFrame(
        [("u1", "B", "c", "ar"), ("u2", "Z", "c", "fr"), ("u2", "D", "c", "fr"), ("u3", "E", "c", "fr")],
        "pdf_url string, title string, category string, language string")
    added = catalog.insert_if_absent(target, incoming, "pdf_url", ["title"]).collect()
    got = {r.pdf_url: (r.title, r.id) for r in added}
    assert set(got) == {"u2", "u3"} and got["u2"][0] == "D"
    assert all(i > 5 for _, i in got.values()) and len({i for _, i in got.values()}) == 2


def test_assign_ids_distinct_and_no_single_partition_exchange(spark):
    rows = spark.range(5000).select(F.concat(F.lit("u"), F.col("id").cast("string")).alias("k"))
    out = catalog.assign_ids(rows, "k", 100, buckets=16)
    ids = [r.id for r in out.collect()]
    assert len(ids) == len(set(ids)) == 5000 and min(ids) == 101 and max(ids) == 5100
    plan = out._jdf.queryExecution().executedPlan().toString()
    big_side = plan.split("BroadcastExchange")[0]
    assert "SinglePartition" not in big_side
    again = {r.k: r.id for r in catalog.assign_ids(rows.repartition(7), "k", 100, buckets=16).collect()}
    assert again == {r.k: r.id for r in out.collect()}


def union_find_groups(rows):
    """Components of (id, file_hash, filepath) rows the slow way: {id: (smallest id, size)}."""
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for i, h, p in rows:
        for key in (("h", h), ("p", p)):
            if key[1] is None:
                continue
            if key in first:
                a, b = find(first[key]), find(i)
                parent[max(a, b)] = min(a, b)
            else:
                first[key] = i
    groups = {}
    for i, _, _ in rows:
        groups.setdefault(find(i), []).append(i)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


def test_identity_groups_match_union_find(spark, sf001):
    t = Tables(spark, sf001)
    rows = [tuple(r) for r in t.law_documents.select("id", "file_hash", "filepath").collect()]
    got = {r.id: (r.group_id, r.group_size) for r in catalog.document_identity_groups(t.law_documents).collect()}
    assert got == union_find_groups(rows)


def test_identity_groups_settle_a_long_chain(spark):
    # Made-up rows: a chain of 300 rows where each shares its hash with one
    # neighbour and its path with the other, numbered so that the smallest id
    # sits in the middle; plus rows with no keys and a separate pair.
    order = list(range(150, 300)) + list(range(0, 150))
    rows = [(order[j], f"h{j // 2}", f"p{(j + 1) // 2}") for j in range(300)]
    rows += [(1000, None, None), (1001, None, "solo"), (1002, "x", None), (1003, "x", "y")]
    df = spark.createDataFrame(rows, "id long, file_hash string, filepath string")
    got = {r.id: (r.group_id, r.group_size) for r in catalog.document_identity_groups(df).collect()}
    want = union_find_groups(rows)
    assert got == want
    assert want[0] == (0, 300) and want[1003] == (1002, 2)


def test_chunk_table_guard_and_idempotent_loads(spark):
    table = ChunkTable(spark, work_dir(spark, "test-chunks"))
    rows = [(f"c{i}", str(i // 3), i % 3, f"t{i}", "fr", "s") for i in range(9)]
    df = spark.createDataFrame(rows, "chunk_id string, doc_id string, chunk_index int, text string, "
                                     "language string, source_type string")
    assert table.append_new(df.filter("chunk_index = 0"), 400, 80).rows_added == 3
    assert table.append_new(df, 400, 80).rows_added == 6
    assert table.append_new(df.withColumn("text", F.lit("X")), 400, 80).rows_added == 0
    refused = table.append_new(df, 512, 64)
    assert not refused.accepted and refused.rows_added == 0
    assert sorted(r.text for r in table.read().collect()) == sorted(r[3] for r in rows)


def test_loads_read_only_the_text_of_new_chunks(spark):
    table, read = ChunkTable(spark, work_dir(spark, "test-new-text")), spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    ids = ["a", "a", None, None, "b", "c", "d"]
    rows = spark.createDataFrame([(c, "1", i, f"t{c}", "fr", "s") for i, c in enumerate(ids)], table.schema)
    path = work_dir(spark, "test-new-text-rows")
    rows.write.parquet(path)
    load = spark.read.parquet(path).withColumn("text", counted("text"))
    some = F.col("chunk_id").isin("a", "b")
    assert table.append_new(load.filter(some), 400, 80, stored=True).rows_added == 2
    before = read.value
    assert table.append_new(load.filter(some), 400, 80, stored=True).rows_added == 0 and read.value == before
    assert table.append_new(load, 400, 80, stored=True).rows_added == 3  # a null id is in no table, and counts once
    assert sorted(r.text for r in table.read().collect()) == ["tNone", "ta", "tb", "tc", "td"]


def test_replace_documents(spark):
    table = ChunkTable(spark, work_dir(spark, "test-merge"))
    schema = "chunk_id string, doc_id string, chunk_index int, text string, language string, source_type string"
    old = spark.createDataFrame([("a0", "1", 0, "x", "fr", "s"), ("a1", "1", 1, "y", "fr", "s"),
                                 ("b0", "2", 0, "z", "fr", "s"), ("c0", "3", 0, "gone", "fr", "s")], schema)
    table.append_new(old, 400, 80)
    new = spark.createDataFrame([("a0", "1", 0, "x2", "fr", "s"), ("b0", "2", 0, "z", "fr", "s")], schema)
    assert table.replace_documents(new) == 2
    assert sorted(tuple(r) for r in table.read().collect()) == sorted(tuple(r) for r in new.collect())
    assert table.replace_documents(new) == 0


def test_a_merge_computes_the_current_chunks_once(spark):
    table = ChunkTable(spark, work_dir(spark, "test-merge-once"))
    rows = [(f"{d}-{i}", str(d), i, "x", "fr", "s") for d in range(5) for i in range(3)]
    old = spark.createDataFrame(rows, table.schema)
    table.append_new(old, 400, 80)
    current, n = counting_reads(old.withColumn("text", F.when(F.col("doc_id") == "2", "y").otherwise(F.col("text"))))
    assert table.replace_documents(current) == 1 and n.value == len(rows)
    assert sorted((r.doc_id, r.text) for r in table.read().collect()) == sorted((r[1], "y" if r[1] == "2" else "x") for r in rows)


def test_blob_store_roundtrip_keeps_odd_names(spark):
    store = BlobStore(spark, work_dir(spark, "test-blobs"))
    # Made-up files: an empty one and names starting with '.' and '_'.
    blobs = spark.createDataFrame([("/r/c/.pdf", bytearray(b""), "c"), ("/r/c/_x.pdf", bytearray(b"ab"), "c"),
                                   ("/r/d/y.pdf", bytearray(b"abc"), "d")],
                                  "filepath string, content binary, category string")
    store.put(blobs)
    store.put(blobs)
    cat = spark.createDataFrame([(1, "/r/c/.pdf"), (2, "/r/c/_x.pdf"), (3, "/r/d/y.pdf"), (4, "/r/d/z.pdf")],
                                "id long, filepath string")
    got = {r.id: (r.found, r.size_bytes) for r in store.lookup(cat).collect()}
    assert got == {1: (True, 0), 2: (True, 2), 3: (True, 3), 4: (False, None)}


def test_versioned_table_replace_keeps_old_version(spark):
    t = VersionedTable(spark, work_dir(spark, "test-versions"), spark.range(1).schema)
    t.append(spark.range(3))
    first = t.current_path()
    t.replace(spark.range(10, 12))
    assert sorted(r.id for r in t.read().collect()) == [10, 11]
    assert sorted(r.id for r in spark.read.parquet(first).collect()) == [0, 1, 2]


def test_catalog_load_keeps_stored_rows(spark, sf001):
    from qanat.operators import fetch, links
    t = Tables(spark, sf001)
    crawl = links.crawl_listing_links(t.listing_pages, t.category_rules)[0]
    downloaded = fetch.download_documents(crawl, t.fetch_attempts, t.blob_manifest)[0]
    run = dt.datetime(2027, 1, 4)
    full, added = catalog.catalog_load(t.law_documents, downloaded, crawl, run)
    stored = {r.pdf_url: (r.id, r.title, r.created_at) for r in t.law_documents.collect()}
    got = {r.pdf_url: (r.id, r.title, r.created_at) for r in full.collect()}
    assert all(got[u] == v for u, v in stored.items())
    new = [r for r in added.collect()]
    assert all(r.id > max(v[0] for v in stored.values()) and r.created_at == run for r in new)
    assert len(got) == len(stored) + len(new)
