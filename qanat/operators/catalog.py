"""The document catalog: typed reads, insert-if-absent loads, ids and checks.

The catalog keeps one row per ``pdf_url``. Loads only add URLs it lacks and
never change stored rows; new rows get ids above the stored maximum from a
hash-bucketed numbering, so no step gathers all new rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from qanat.functions import text as tx
from qanat.session import work_dir

ID_BUCKETS = 256


def typed_catalog(law_documents: DataFrame) -> DataFrame:
    """The stored catalog with ``file_size_kb`` typed as double (NULL when it does not parse)."""
    cols = [tx.parse_number("file_size_kb").alias("file_size_kb") if c == "file_size_kb" else F.col(c)
            for c in law_documents.columns]
    return law_documents.select(*cols)


def catalog_typed_read(law_documents: DataFrame) -> DataFrame:
    """Typed catalog plus ``size_ok``: the size text is NULL or parses as a number.

    Language and category are kept exactly as stored.
    """
    size = tx.parse_number("file_size_kb")
    cols = [size.alias(c) if c == "file_size_kb" else F.col(c) for c in law_documents.columns]
    ok = F.col("file_size_kb").isNull() | size.isNotNull()
    return law_documents.select(*cols, ok.alias("size_ok"))


def assign_ids(new_rows: DataFrame, key: str, start_after, buckets: int = ID_BUCKETS) -> DataFrame:
    """Give each new row a distinct id greater than ``start_after``.

    Rows are spread over ``buckets`` by a hash of ``key``; a bucket's ids
    start after the sizes of the buckets before it, and rows are numbered
    by key inside their bucket. Only the per-bucket counts meet in one
    place, and the same input always gets the same ids.
    ``start_after`` is a number or a one-value Column (a scalar subquery).
    """
    b = new_rows.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    rn = F.row_number().over(Window.partitionBy("_bucket").orderBy(key))
    base = start_after if isinstance(start_after, F.Column) else F.lit(start_after)
    numbered = b.join(F.broadcast(offsets), "_bucket").withColumn(
        "id", (base + F.col("_offset") + rn).cast("long"))
    return numbered.drop("_bucket", "_offset")


def max_id(catalog: DataFrame) -> F.Column:
    """The greatest stored id as a scalar subquery (0 for an empty catalog)."""
    return F.coalesce(catalog.agg(F.max("id")).scalar(), F.lit(0).cast("long"))


def first_per_key(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per key, the one with the lowest ``order`` tuple (first occurrence wins)."""
    other = [c for c in rows.columns if c != key and c not in order]
    best = rows.groupBy(key).agg(F.min(F.struct(*order, *other)).alias("_r"))
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in order + other]).select(*rows.columns)


def insert_if_absent(target: DataFrame, incoming: DataFrame, key: str, order: list[str],
                     buckets: int = ID_BUCKETS, ids_above: int = 0) -> DataFrame:
    """Rows to append: incoming keys the target lacks, first occurrence per key, new ids.

    ``incoming`` has the target's columns without ``id``; the result has ``id``
    first, then the incoming columns. New ids are greater than every stored one and than ``ids_above``.
    """
    fresh = incoming.join(target.select(key), key, "left_anti")
    fresh = first_per_key(fresh, key, order)
    return assign_ids(fresh, key, F.greatest(max_id(target), F.lit(ids_above)), buckets).select("id", *incoming.columns)


def catalog_load(law_documents: DataFrame, downloaded: DataFrame, links: DataFrame,
                 run_time: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Catalog job: (the whole catalog after the load, the rows it appended).

    Incoming rows are downloads with their link's title, category and
    language; URLs already stored keep their stored row untouched.
    """
    target = typed_catalog(law_documents)
    incoming = downloaded.join(links.select("pdf_url", "title", "category", "language"), "pdf_url")
    incoming = incoming.select("title", "pdf_url", "category", "language", "filepath", "file_hash",
                               "file_size_kb", "downloaded_at",
                               F.lit(run_time).cast("timestamp_ntz").alias("created_at"))
    added = insert_if_absent(target, incoming, "pdf_url", ["title"])
    return target.unionByName(added), added


def catalog_summary(law_documents: DataFrame) -> DataFrame:
    """Documents, fingerprinted documents, total size and insert span per (category, language)."""
    c = typed_catalog(law_documents)
    return c.groupBy("category", "language").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count("file_hash").alias("n_hashed"),
        F.coalesce(F.sum("file_size_kb"), F.lit(0.0)).alias("total_kb"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    )


def weekly_new_documents(law_documents: DataFrame) -> DataFrame:
    """New documents per weekly window (Monday 00:00) and category, by language."""
    return (law_documents.withColumn("week_start", tx.week_start("created_at"))
            .groupBy("week_start", "category").agg(
                F.count(F.lit(1)).alias("n_docs"),
                F.count(F.when(F.col("language") == "ar", 1)).alias("n_ar"),
                F.count(F.when(F.col("language").isin("fr", "FR"), 1)).alias("n_fr")))


def category_rule_drift(law_documents: DataFrame, category_rules: DataFrame) -> DataFrame:
    """Arabic catalog rows whose stored category differs from today's title rule."""
    rules = category_rules.select("title", F.col("category").alias("rule"))
    ar = law_documents.filter(F.col("language") == "ar").join(rules, "title", "left")
    rule = F.coalesce("rule", F.lit("general"))
    return (ar.filter(~F.col("category").eqNullSafe(rule))
            .select("id", "title", F.col("category").alias("stored_category"), rule.alias("rule_category")))


def duplicate_content(law_documents: DataFrame) -> DataFrame:
    """Catalog files with identical bytes under several URLs, grouped by content hash."""
    g = law_documents.filter(F.col("file_hash").isNotNull()).groupBy("file_hash").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.array_sort(F.collect_list("id")).alias("ids"),
        F.countDistinct("category").alias("n_categories"))
    return g.filter(F.col("n_docs") >= 2)


def store_reconciliation(law_documents: DataFrame, blob_manifest: DataFrame) -> DataFrame:
    """Every path of the catalog or the file store: 'ok', 'missing_file' or 'orphan_file'."""
    cat = law_documents.groupBy(F.col("filepath").alias("path")).agg(F.count(F.lit(1)).alias("n_catalog_rows"))
    store = blob_manifest.select("path", "length", F.lit(True).alias("in_store"))
    j = cat.join(store, "path", "full")
    in_store = F.coalesce("in_store", F.lit(False))
    n = F.coalesce("n_catalog_rows", F.lit(0)).cast("long")
    status = (F.when(in_store & (n > 0), F.lit("ok")).when(n > 0, F.lit("missing_file"))
              .otherwise(F.lit("orphan_file")))
    return j.select("path", n.alias("n_catalog_rows"), in_store.alias("in_store"), status.alias("status"),
                    "length")


def catalog_quality_rules(law_documents: DataFrame, root: str = tx.DEFAULT_STORAGE_ROOT) -> DataFrame:
    """Each validation rule's checked and failing row counts.

    Row rules are counted in one aggregate over the catalog. Rows sharing a
    pdf_url (NULL included) are counted from the per-URL row counts, which
    combine on the map side, so no catalog row is joined or moved for it.
    """
    fetch_set = [F.col("file_hash").isNull(), F.col("file_size_kb").isNull(), F.col("downloaded_at").isNull()]
    all_null = fetch_set[0] & fetch_set[1] & fetch_set[2]
    none_null = ~fetch_set[0] & ~fetch_set[1] & ~fetch_set[2]
    prefix = F.concat(F.lit(root.rstrip("/") + "/"), F.col("category"), F.lit("/"))
    rules = {
        "url_present": F.col("pdf_url").isNull() | (F.col("pdf_url") == ""),
        "hash_format": F.col("file_hash").isNotNull() & ~F.col("file_hash").rlike("^[0-9a-f]{64}\\z"),
        "size_numeric": F.col("file_size_kb").isNotNull() & tx.parse_number("file_size_kb").isNull(),
        "fetch_fields_together": ~(all_null | none_null),
        "language_known": ~F.coalesce(F.col("language").isin("ar", "fr"), F.lit(False)),
        "path_matches_category": ~F.coalesce(F.startswith(F.col("filepath"), prefix), F.lit(False)),
    }
    agg = law_documents.agg(F.count(F.lit(1)).alias("n_checked"),
                            *[F.count(F.when(cond, 1)).alias(name) for name, cond in rules.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in rules)
    per_row = agg.selectExpr("n_checked", f"stack({len(rules)}, {stack}) as (rule, n_failed)")
    per_url = law_documents.groupBy("pdf_url").agg(F.count(F.lit(1)).alias("n"))
    shared = per_url.agg(
        F.lit("url_unique").alias("rule"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_checked"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("n_failed"))
    return (shared.unionByName(per_row)
            .select("rule", F.col("n_checked").cast("long").alias("n_checked"),
                    F.col("n_failed").cast("long").alias("n_failed"), (F.col("n_failed") == 0).alias("passed")))


def document_identity_groups(law_documents: DataFrame, work: str | None = None) -> DataFrame:
    """Connected components of catalog rows linked by equal hash or shared path.

    Every row carries a label, the id of a row in its component, starting
    with its own. Each round:

    - every key (hash or path) takes the smallest label among its rows, and
      every row the smallest label among its keys (propagation);
    - every label's own row takes the smallest of those new labels among the
      rows that point to it, so whole trees merge at once (hooking);
    - every row takes its label's label (pointer jumping).

    Labels only decrease and stay inside their component, so the rounds
    repeat, without a cap, until no label changes; hooking and jumping make
    a chain of n rows settle in about log n rounds. Each round is a few
    grouped aggregates, which combine on the map side, and joins on unique
    row ids. Its labels are written under ``work`` (by default a fresh
    folder under the cluster's checkpoint folder) and read back, which cuts
    lineage and keeps size estimates from compounding across rounds.
    Columns: id, group_id (smallest id in the component), group_size.
    """
    spark = law_documents.sparkSession
    work = work or work_dir(spark, "identity-groups")
    edges = (law_documents.select("id", F.concat(F.lit("h:"), "file_hash").alias("k"))
             .filter(F.col("k").isNotNull())
             .unionByName(law_documents.select("id", F.concat(F.lit("p:"), "filepath").alias("k"))
                          .filter(F.col("k").isNotNull())))
    labels = law_documents.select("id", F.col("id").alias("label"))
    n_round = 0
    while True:
        key_label = edges.join(labels, "id").groupBy("k").agg(F.min("label").alias("kl"))
        cand = (edges.join(key_label, "k").groupBy("id").agg(F.min("kl").alias("nl"))
                .join(labels, "id", "right")
                .select("id", "label", F.least(F.coalesce("nl", "label"), F.col("label")).alias("cand")))
        hook = cand.groupBy(F.col("label").alias("id")).agg(F.min("cand").alias("hook"))
        hooked = (cand.join(hook, "id", "left")
                  .select("id", F.col("label").alias("old"), F.least("cand", F.coalesce("hook", "cand")).alias("label")))
        parent = hooked.select(F.col("id").alias("label"), F.col("label").alias("pl"))
        new = (hooked.join(parent, "label", "left")
               .select("id", "old", F.least("label", F.coalesce("pl", "label")).alias("label")))
        n_round += 1
        path = f"{work}/round-{n_round:04d}"
        seen = Observation(f"identity-round-{n_round}")
        (new.observe(seen, F.count(F.when(F.col("label") != F.col("old"), 1)).alias("changed"))
         .select("id", "label").write.mode("overwrite").parquet(path))
        labels = spark.read.schema("id long, label long").parquet(path)
        if seen.get["changed"] == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("group_id"), "group_size")


# Reference SQL (DuckDB, tables as views).
CATALOG_SUMMARY_SQL = r"""
SELECT category, language, count(*) AS n_docs, count(file_hash) AS n_hashed,
       coalesce(sum(TRY_CAST(file_size_kb AS DOUBLE)), 0.0) AS total_kb,
       min(created_at) AS first_created, max(created_at) AS last_created
FROM law_documents GROUP BY category, language
"""

WEEKLY_NEW_DOCUMENTS_SQL = r"""
SELECT date_trunc('week', created_at) AS week_start, category, count(*) AS n_docs,
       count(*) FILTER (WHERE language = 'ar') AS n_ar,
       count(*) FILTER (WHERE language IN ('fr', 'FR')) AS n_fr
FROM law_documents GROUP BY 1, 2
"""

CATEGORY_RULE_DRIFT_SQL = r"""
SELECT d.id, d.title, d.category AS stored_category, coalesce(r.category, 'general') AS rule_category
FROM law_documents d LEFT JOIN category_rules r ON r.title = d.title
WHERE d.language = 'ar' AND d.category IS DISTINCT FROM coalesce(r.category, 'general')
"""

DUPLICATE_CONTENT_SQL = r"""
SELECT file_hash, count(*) AS n_docs, list_sort(list(id)) AS ids, count(DISTINCT category) AS n_categories
FROM law_documents WHERE file_hash IS NOT NULL GROUP BY file_hash HAVING count(*) >= 2
"""

STORE_RECONCILIATION_SQL = r"""
WITH c AS (SELECT filepath AS path, count(*) AS n FROM law_documents GROUP BY filepath)
SELECT coalesce(c.path, m.path) AS path, coalesce(c.n, 0) AS n_catalog_rows, m.path IS NOT NULL AS in_store,
       CASE WHEN c.path IS NOT NULL AND m.path IS NOT NULL THEN 'ok'
            WHEN c.path IS NOT NULL THEN 'missing_file' ELSE 'orphan_file' END AS status,
       m.length
FROM c FULL JOIN blob_manifest m ON m.path = c.path
"""

PATH_COLLISIONS_SQL = r"""
SELECT filepath, count(*) AS n_docs, min(id) AS first_id, list_sort(list(pdf_url)) AS pdf_urls
FROM law_documents GROUP BY filepath HAVING count(*) >= 2
"""

# A decimal number as text: optional sign, digits with an optional point, optional exponent.
_NUMBER_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

CATALOG_TYPED_READ_SQL = r"""
SELECT id, title, pdf_url, category, language, filepath, file_hash,
       CASE WHEN regexp_full_match(trim(file_size_kb), '""" + _NUMBER_PATTERN + r"""')
            THEN TRY_CAST(trim(file_size_kb) AS DOUBLE) END AS file_size_kb,
       downloaded_at, created_at,
       file_size_kb IS NULL OR regexp_full_match(trim(file_size_kb), '""" + _NUMBER_PATTERN + r"""') AS size_ok
FROM law_documents
"""

CATALOG_QUALITY_RULES_SQL = r"""
WITH u AS (SELECT pdf_url, count(*) AS n FROM law_documents GROUP BY pdf_url),
d AS (SELECT count(*) AS n_checked,
             count(*) FILTER (WHERE pdf_url IS NULL OR pdf_url = '') AS url_present,
             count(*) FILTER (WHERE file_hash IS NOT NULL AND NOT regexp_full_match(file_hash, '[0-9a-f]{64}'))
               AS hash_format,
             count(*) FILTER (WHERE file_size_kb IS NOT NULL
                              AND NOT regexp_full_match(trim(file_size_kb), '""" + _NUMBER_PATTERN + r"""'))
               AS size_numeric,
             count(*) FILTER (WHERE NOT ((file_hash IS NULL AND file_size_kb IS NULL AND downloaded_at IS NULL)
                                      OR (file_hash IS NOT NULL AND file_size_kb IS NOT NULL
                                          AND downloaded_at IS NOT NULL))) AS fetch_fields_together,
             count(*) FILTER (WHERE language IS NULL OR language NOT IN ('ar', 'fr')) AS language_known,
             count(*) FILTER (WHERE filepath IS NULL OR category IS NULL
                              OR NOT starts_with(filepath, '/data/raw/laws/' || category || '/'))
               AS path_matches_category
      FROM law_documents),
r AS (SELECT 'url_unique' AS rule, (SELECT count(*) FROM law_documents) AS n_checked,
             (SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM u)::BIGINT AS n_failed
      UNION ALL SELECT 'url_present', n_checked, url_present FROM d
      UNION ALL SELECT 'hash_format', n_checked, hash_format FROM d
      UNION ALL SELECT 'size_numeric', n_checked, size_numeric FROM d
      UNION ALL SELECT 'fetch_fields_together', n_checked, fetch_fields_together FROM d
      UNION ALL SELECT 'language_known', n_checked, language_known FROM d
      UNION ALL SELECT 'path_matches_category', n_checked, path_matches_category FROM d)
SELECT rule, n_checked, n_failed, n_failed = 0 AS passed FROM r
"""
