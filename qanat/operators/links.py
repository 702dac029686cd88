"""Link discovery: from fetched listing pages to categorised, validated document links.

Steps, each a DataFrame -> DataFrame function:

1. ``current_listing_pages``: latest usable fetch per listing URL.
2. ``page_links``: one row per document anchor of every usable page
   (the only Python stage, Arrow-batched), with its absolute URL.
3. ``assign_category``: title-rule lookup for Arabic pages, seed name otherwise.
4. ``validate_items``: kept or rejected with one reason.
5. ``crawl_listing_links``: one row per URL, from its lowest
   (page_url, link_pos, page_id) occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qanat.functions import text as tx
from qanat.sources.listing_html import extract_page_links
from qanat.sources.tables import usable_listing_pages

def current_listing_pages(listing_pages: DataFrame) -> DataFrame:
    """The usable fetch with the greatest (fetched_at, page_id) of each exact URL."""
    u = usable_listing_pages(listing_pages)
    latest = u.groupBy("url").agg(
        F.max(F.struct("fetched_at", "page_id", "seed_name", "language", "html")).alias("r"))
    return latest.select("url", "r.page_id", "r.seed_name", "r.language", "r.fetched_at", "r.html")


def page_links(listing_pages: DataFrame) -> DataFrame:
    """Every document anchor of every usable page, in page order, with its URL.

    Columns: page_id, url (the page's), seed_name, language, fetched_at,
    link_pos, href, title, pdf_url.
    """
    pages = usable_listing_pages(listing_pages)
    return extract_page_links(pages, keep=["page_id", "url", "seed_name", "language", "fetched_at"])


def extract_links(links: DataFrame) -> DataFrame:
    """The anchors as parsed: page_id, link_pos, href, title."""
    return links.select("page_id", "link_pos", "href", "title")


def resolve_urls(links: DataFrame) -> DataFrame:
    """Absolute document URL of each anchor: page_id, link_pos, pdf_url."""
    return links.select("page_id", "link_pos", "pdf_url")


def assign_category(links: DataFrame, category_rules: DataFrame) -> DataFrame:
    """Category of each link: exact-title rule for language 'ar' (else 'general'),
    the seed name for every other language, 'FR' and NULL included."""
    rules = category_rules.select("title", F.col("category").alias("rule_category"))
    j = links.join(rules, "title", "left")
    category = (F.when(F.col("language") == "ar", F.coalesce("rule_category", F.lit("general")))
                .otherwise(F.col("seed_name")))
    return j.withColumn("category", category).drop("rule_category")


def validate_items(items: DataFrame) -> DataFrame:
    """Mark each item kept or rejected: 'missing_url' first, then 'missing_category'."""
    reason = (F.when(F.col("pdf_url").isNull() | (F.col("pdf_url") == ""), F.lit("missing_url"))
              .when(F.col("category").isNull() | (F.col("category") == ""), F.lit("missing_category")))
    return items.withColumn("reason", reason).withColumn("kept", F.col("reason").isNull())


def first_occurrence(items: DataFrame, key: str, order: list[str], payload: list[str]) -> DataFrame:
    """One row per ``key``: the row with the lowest ``order`` tuple.

    A min over a struct is a partial aggregate, so a key repeated on a large
    share of all rows is combined on the map side before the shuffle.
    """
    best = items.groupBy(key).agg(F.min(F.struct(*order, *payload)).alias("r"))
    return best.select(key, *[F.col(f"r.{c}").alias(c) for c in order + payload])


def crawl_listing_links(listing_pages: DataFrame, category_rules: DataFrame,
                        links: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Crawl job: (links table, quarantined items).

    Links: one row per pdf_url from its lowest (page_url, link_pos, page_id)
    occurrence. Quarantine: every rejected item with its reason.
    """
    raw = links if links is not None else page_links(listing_pages)
    items = validate_items(assign_category(raw, category_rules))
    kept = items.filter("kept").withColumnRenamed("url", "page_url")
    table = first_occurrence(kept, "pdf_url", ["page_url", "link_pos", "page_id"],
                             ["title", "category", "language"])
    table = table.select("pdf_url", "title", "category", "language", "page_url", "page_id", "link_pos")
    rejects = items.filter(~F.col("kept")).select(
        "page_id", "link_pos", "pdf_url", "title", "category", "language", "reason")
    return table, rejects


def storage_paths(links: DataFrame, root: str = tx.DEFAULT_STORAGE_ROOT) -> DataFrame:
    """Storage path of each link: ``<root>/<category>/<safe title>.pdf``."""
    name = tx.safe_file_name("title")
    return links.select("pdf_url", name.alias("safe_name"),
                        tx.storage_path("category", name, root).alias("filepath"))


def pending_downloads(paths: DataFrame, blob_manifest: DataFrame) -> DataFrame:
    """Links whose storage path is not in the file store listing."""
    stored = blob_manifest.select(F.col("path").alias("filepath"))
    return paths.join(stored, "filepath", "left_anti").select("pdf_url", "filepath")


#: Parts into which the links of a host are dealt before they are numbered.
HOST_PARTS = 1024


def download_schedule(pending: DataFrame) -> DataFrame:
    """When to request each pending document: pdf_url, host and seconds from the start of the run.

    Every host gets one request a second, without gaps. Links are numbered within parts of
    their host, and each part starts where the ones before it end, so no task numbers a whole large host.
    """
    part = F.pmod(F.xxhash64("pdf_url"), F.lit(HOST_PARTS))
    links = pending.select("pdf_url", tx.url_host("pdf_url").alias("host"), part.alias("part"))
    earlier = Window.partitionBy("host").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (links.groupBy("host", "part").agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("host").alias("of_host"), F.col("part").alias("of_part"),
                      F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy("host", "part").orderBy("pdf_url")) - 1
    same = F.col("host").eqNullSafe(F.col("of_host")) & (F.col("part") == F.col("of_part"))
    return (links.withColumn("place", place).join(starts, same)
            .select("pdf_url", "host", (F.col("start") + F.col("place")).alias("start_second")))


#: Typing errors up to which a title suggests a rule. Titles are compared through one segment more.
ERRORS = 2


def title_rule_suggestions(links: DataFrame, category_rules: DataFrame) -> DataFrame:
    """Arabic links without a title rule whose title is within two typing errors of one.

    A rule's title is cut into three segments. Two errors leave one of them whole, at most two places from
    where it was. So each distinct link title is looked up by the few pieces that could be such a segment, and
    only titles that share one are compared. Columns: pdf_url, title, rule_title, category, distance.
    """
    missed = links.filter(F.col("language") == "ar").join(category_rules.select("title"), "title", "left_anti")
    start, end = (F.floor((F.col("segment") + i) * F.col("length") / (ERRORS + 1)).cast("int") for i in (0, 1))

    def piece(text: str, shift: Column) -> Column:
        return F.substring(F.col(text), start + shift + 1, end - start)

    def every(first: Column | int, last: Column | int) -> Column:
        return F.explode(F.sequence(*(x if isinstance(x, Column) else F.lit(x) for x in (first, last))))

    key = ["length", "segment", "piece"]
    rules = (category_rules.select(F.col("title").alias("rule_title"), "category", F.char_length("title").alias("length"),
                                   every(0, ERRORS).alias("segment"))
             .withColumn("piece", piece("rule_title", F.lit(0))))
    size = F.char_length("title")
    looked_up = (missed.select("title").distinct()
                 .select("title", every(F.greatest(size - ERRORS, F.lit(0)), size + ERRORS).alias("length"))
                 .select("*", every(0, ERRORS).alias("segment")).select("*", every(-ERRORS, ERRORS).alias("shift"))
                 .filter((start + F.col("shift") >= 0) & (end + F.col("shift") <= size))
                 .withColumn("piece", piece("title", F.col("shift"))))
    near = (looked_up.join(rules, key).select("title", "rule_title", "category").distinct()
            .withColumn("distance", F.levenshtein("title", "rule_title", ERRORS)).filter("distance > 0"))
    return missed.join(near.withColumnRenamed("category", "suggested"), "title").select(
        "pdf_url", "title", "rule_title", F.col("suggested").alias("category"), "distance")


def path_collisions(catalog: DataFrame) -> DataFrame:
    """Storage paths held by several catalog rows, which would share one file."""
    g = catalog.groupBy("filepath").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.min("id").alias("first_id"),
        F.array_sort(F.collect_list("pdf_url")).alias("pdf_urls"),
    )
    return g.filter(F.col("n_docs") >= 2)


def url_query_variants(links: DataFrame) -> DataFrame:
    """Document URLs that differ only in their query string, grouped by base URL."""
    urls = links.select("pdf_url").distinct().withColumn(
        "base_url", F.substring_index("pdf_url", "?", 1))
    g = urls.groupBy("base_url").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.array_sort(F.collect_list("pdf_url")).alias("variants"))
    return g.filter(F.col("n_variants") >= 2)


def listing_link_changes(links: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """URLs added to or removed from each listing page between its two latest fetches."""
    u = usable_listing_pages(listing_pages).select("url", "page_id", "fetched_at")
    rank = F.row_number().over(Window.partitionBy("url").orderBy(F.desc("fetched_at"), F.desc("page_id")))
    last_two = u.withColumn("rk", rank).filter(F.col("rk") <= 2)
    pair = last_two.groupBy("url").agg(
        F.max(F.when(F.col("rk") == 1, F.col("page_id"))).alias("latest_page_id"),
        F.max(F.when(F.col("rk") == 2, F.col("page_id"))).alias("previous_page_id"),
    ).filter(F.col("previous_page_id").isNotNull())
    urls = links.select("page_id", "pdf_url").distinct()
    new = urls.join(pair.select("url", F.col("latest_page_id").alias("page_id"),
                                "latest_page_id", "previous_page_id"), "page_id")
    old = urls.join(pair.select("url", F.col("previous_page_id").alias("page_id"),
                                "latest_page_id", "previous_page_id"), "page_id")
    keys = ["url", "pdf_url", "latest_page_id", "previous_page_id"]
    added = new.select(*keys).join(old.select(*keys), keys, "left_anti").withColumn("change", F.lit("added"))
    removed = old.select(*keys).join(new.select(*keys), keys, "left_anti").withColumn("change", F.lit("removed"))
    return added.unionByName(removed).select("url", "pdf_url", "change", "latest_page_id", "previous_page_id")


def seed_link_yield(crawl_seeds: DataFrame, listing_pages: DataFrame, links: DataFrame,
                    catalog: DataFrame) -> DataFrame:
    """Pages parsed, anchors, distinct and new URLs and empty titles per seed."""
    pages = (usable_listing_pages(listing_pages).groupBy("seed_name")
             .agg(F.countDistinct("page_id").alias("n_pages")))
    known = catalog.select("pdf_url").distinct().withColumn("known", F.lit(True))
    lk = links.join(known, "pdf_url", "left")
    per_seed = lk.groupBy("seed_name").agg(
        F.count(F.lit(1)).alias("n_anchors"),
        F.countDistinct("pdf_url").alias("n_urls"),
        F.count(F.when(F.col("title") == "", 1)).alias("n_empty_titles"),
        F.countDistinct(F.when(F.col("known").isNull(), F.col("pdf_url"))).alias("n_new_urls"),
    )
    out = crawl_seeds.select("seed_name").join(pages, "seed_name", "left").join(per_seed, "seed_name", "left")
    return out.select("seed_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                                     ["n_pages", "n_anchors", "n_urls", "n_empty_titles", "n_new_urls"]])


def never_fetched_links(links_table: DataFrame, catalog: DataFrame, fetch_attempts: DataFrame) -> DataFrame:
    """Discovered links that are neither catalogued nor ever attempted."""
    seen = catalog.select("pdf_url").unionByName(fetch_attempts.select("pdf_url"))
    return links_table.join(seen, "pdf_url", "left_anti").select("pdf_url", "title", "category", "page_url")


# Reference SQL (DuckDB, tables as views).
CURRENT_LISTING_PAGES_SQL = r"""
WITH u AS (SELECT DISTINCT url, page_id, seed_name, language, fetched_at, html
           FROM listing_pages WHERE status = 200 AND html IS NOT NULL)
SELECT url, page_id, seed_name, language, fetched_at, html FROM u
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC NULLS LAST, page_id DESC NULLS LAST) = 1
"""
