"""Document downloads: retry outcomes, fingerprints, stored-file skips and rejects.

Responses are read from the attempt log (one row per HTTP attempt, written
by the fetcher), so every function here is a pure DataFrame transform and
a retried Spark task never fetches twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qanat.functions import text as tx
from qanat.functions.filters import possible_matches
from qanat.session import work_dir
from qanat.sources.tables import attempts_once

# Statuses that the fetch policy retries (a timeout, NULL status, is retried too).
RETRY_STATUSES = [403, 429, 500, 502, 503, 504]
MAX_ATTEMPTS = 4


def download_outcomes(fetch_attempts: DataFrame) -> DataFrame:
    """Per (run_id, pdf_url): attempts used, final status, success, retry and give-up flags."""
    a = attempts_once(fetch_attempts)
    g = a.groupBy("run_id", "pdf_url").agg(
        F.countDistinct("attempt").cast("int").alias("attempts"),
        F.max(F.struct("attempt", "status", "requested_at")).alias("last"),
    )
    return outcome_columns(g)


def outcome_columns(g: DataFrame) -> DataFrame:
    """Outcome flags from (run_id, pdf_url, attempts, last struct)."""
    final = F.col("last.status")
    retryable = final.isNull() | final.isin(RETRY_STATUSES)
    return g.select(
        "run_id", "pdf_url", "attempts",
        final.alias("final_status"),
        F.coalesce(final == 200, F.lit(False)).alias("succeeded"),
        retryable.alias("retryable"),
        (retryable & (F.col("attempts") >= MAX_ATTEMPTS)).alias("gave_up"),
        F.col("last.requested_at").alias("last_requested_at"),
    )


def file_fingerprints(fetch_attempts: DataFrame) -> DataFrame:
    """Hash, size and PDF signature of every status-200 body."""
    ok = fetch_attempts.filter((F.col("status") == 200) & F.col("body").isNotNull())
    size = F.octet_length("body").cast("long")
    # Hashed first: only the short results are shuffled to drop replayed rows.
    return ok.select(
        "attempt_id", "pdf_url", tx.sha256_hex("body").alias("file_hash"),
        size.alias("size_bytes"), tx.size_kb(size).alias("file_size_kb"),
        (F.substring("body", 1, 5) == F.lit(bytearray(b"%PDF-"))).alias("is_pdf"),
    ).dropDuplicates(["attempt_id"])


def final_responses(fetch_attempts: DataFrame) -> DataFrame:
    """Per URL, the final attempt of its latest run.

    Columns: pdf_url, attempt_id, status, requested_at, file_hash, size_bytes. A
    status-200 response without a body counts as zero bytes. Bodies are hashed
    where they are read, and a maximum is the same with or without replayed
    rows, so the map side sends one short row per URL.
    """
    ok = F.col("status") == 200
    body = F.coalesce("body", F.lit(bytearray(b"")))
    last = fetch_attempts.groupBy("pdf_url").agg(F.max(F.struct(
        "run_id", "attempt", "attempt_id", "status", "requested_at",
        F.when(ok, tx.sha256_hex(body)).alias("file_hash"),
        F.when(ok, F.octet_length(body)).cast("long").alias("size_bytes"))).alias("k"))
    return last.select("pdf_url", "k.attempt_id", "k.status", "k.requested_at", "k.file_hash", "k.size_bytes")


def response_bodies(responses: DataFrame, fetch_attempts: DataFrame) -> DataFrame:
    """``responses`` (with attempt_id) and the bytes of each, a missing body as zero bytes.

    Bodies of other attempts are left out where they are read.
    """
    bodies = (possible_matches(fetch_attempts.filter(F.col("status") == 200), responses, "attempt_id")
              .select("attempt_id", F.coalesce("body", F.lit(bytearray(b""))).alias("content")))
    return responses.join(bodies, "attempt_id").dropDuplicates(["attempt_id"])


def download_documents(links: DataFrame, fetch_attempts: DataFrame, blob_manifest: DataFrame,
                       root: str = tx.DEFAULT_STORAGE_ROOT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Download job: (downloaded rows, rejected links, blobs to store).

    A link whose storage path is already in the file store is a hit: not
    fetched, with NULL hash, size and time. Others take the final response
    of their latest run; status 200 is downloaded, anything else is rejected
    as 'status <n>' or 'no response'. Blobs hold the bytes to write per
    path (the lowest pdf_url wins a shared new path), with their category.
    """
    name = tx.safe_file_name("title")
    l = links.select("pdf_url", "category", tx.storage_path("category", name, root).alias("filepath"))
    stored = blob_manifest.select(F.col("path").alias("filepath")).distinct()
    hits = l.join(stored, "filepath", "left_semi")
    todo = l.join(stored, "filepath", "left_anti")
    resp = final_responses(fetch_attempts)
    fetched = todo.join(resp, "pdf_url", "left")
    ok = fetched.filter(F.col("status") == 200)
    rejected = fetched.filter(~F.coalesce(F.col("status") == 200, F.lit(False))).select(
        "pdf_url", "filepath",
        F.when(F.col("status").isNull(), F.lit("no response"))
        .otherwise(F.concat(F.lit("status "), F.col("status").cast("string"))).alias("reason"))
    downloaded = ok.select("pdf_url", "filepath", "file_hash", tx.size_kb("size_bytes").alias("file_size_kb"),
                           F.col("requested_at").alias("downloaded_at"))
    hit_rows = hits.select("pdf_url", "filepath", F.lit(None).cast("string").alias("file_hash"),
                           F.lit(None).cast("double").alias("file_size_kb"),
                           F.lit(None).cast("timestamp_ntz").alias("downloaded_at"))
    first = (ok.groupBy("filepath").agg(F.min(F.struct("pdf_url", "category", "attempt_id")).alias("b"))
             .select("filepath", "b.category", "b.attempt_id"))
    path = work_dir(links.sparkSession, "responses-to-store")
    first.write.parquet(path)  # chosen once, for the filter and the join
    first = links.sparkSession.read.schema(first.schema).parquet(path)
    blobs = response_bodies(first, fetch_attempts).select("filepath", "category", "content")
    return downloaded.unionByName(hit_rows), rejected, blobs


def changed_documents(catalog: DataFrame, fetch_attempts: DataFrame) -> DataFrame:
    """Catalog rows whose latest successful refetch has bytes other than the stored hash."""
    ok = fetch_attempts.filter((F.col("status") == 200) & F.col("body").isNotNull())
    latest = ok.groupBy("pdf_url").agg(
        F.max(F.struct("requested_at", "attempt_id", tx.sha256_hex("body").alias("fetched_hash"))).alias("r"))
    latest = latest.select("pdf_url", "r.fetched_hash")
    j = catalog.select("id", "pdf_url", F.col("file_hash").alias("stored_hash")).join(latest, "pdf_url")
    return j.select("id", "pdf_url", "stored_hash", "fetched_hash",
                    (F.col("stored_hash") != F.col("fetched_hash")).alias("changed"))


#: Statuses, besides no answer at all, that show a host which cannot serve at present.
NO_SERVICE = (403, 429, 500, 502, 503, 504)


def host_outages(attempts: DataFrame, at_least: int = 3) -> DataFrame:
    """Unbroken runs of failed attempts per host: host, first_attempt_id, started_at, n_failed, ended_at.

    ``attempts`` has attempt_id (each once), host, requested_at and failed. A run belongs to the number of answers
    that the host had given before it. This number adds up over the days, so a host with very many attempts is
    ordered day by day, in many tasks. The answer after a run has the same number and ends the outage.
    """
    attempts = attempts.select("attempt_id", "host", "requested_at", "failed", F.to_date("requested_at").alias("day"))
    answered = (~F.col("failed")).cast("long")
    answers = attempts.groupBy("host", "day").agg(F.sum(answered).alias("n"))
    earlier = Window.partitionBy("host").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    answers = answers.select("host", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("days_before"))
    before = Window.partitionBy("host", "day").orderBy("requested_at", "attempt_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (attempts.withColumn("same_day", F.coalesce(F.sum(answered).over(before), F.lit(0)))
              .join(answers, ["host", "day"]).withColumn("run", F.col("days_before") + F.col("same_day")))
    first = F.min(F.when(F.col("failed"), F.struct("requested_at", "attempt_id")))
    runs = placed.groupBy("host", "run").agg(
        first.alias("first"), F.count_if("failed").alias("n_failed"), F.min(F.when(~F.col("failed"), F.col("requested_at"))).alias("ended_at"))
    return runs.filter(F.col("n_failed") >= at_least).select(
        "host", F.col("first.attempt_id").alias("first_attempt_id"), F.col("first.requested_at").alias("started_at"), "n_failed", "ended_at")


def host_fetch_stats(fetch_attempts: DataFrame) -> DataFrame:
    """Per host: URLs, attempts, fetches, successes, retries, give-ups, timeouts, success rate."""
    a = attempts_once(fetch_attempts).withColumn("host", tx.url_host("pdf_url"))
    per_attempt = a.groupBy("host").agg(
        F.countDistinct("pdf_url").alias("n_urls"),
        F.count(F.lit(1)).alias("n_attempts"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("n_timeouts"),
    )
    o = download_outcomes(fetch_attempts).withColumn("host", tx.url_host("pdf_url"))
    per_fetch = o.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count(F.when(F.col("succeeded"), 1)).alias("n_succeeded"),
        F.count(F.when(F.col("attempts") > 1, 1)).alias("n_retried"),
        F.count(F.when(F.col("gave_up"), 1)).alias("n_gave_up"),
    )
    j = per_attempt.join(per_fetch, "host")
    return j.select("host", "n_urls", "n_attempts", "n_fetches", "n_succeeded", "n_retried",
                    "n_gave_up", "n_timeouts",
                    (F.col("n_succeeded") / F.col("n_fetches")).alias("success_rate"))


def backfill_file_metadata(catalog: DataFrame, blob_manifest: DataFrame) -> DataFrame:
    """Fill hash, size and time of rows whose file was already stored, from the store listing."""
    todo = catalog.filter(F.col("file_hash").isNull()).select("id", "filepath")
    m = blob_manifest.select(F.col("path").alias("filepath"), "sha256", "length", "modified_at",
                             F.lit(True).alias("found"))
    j = todo.join(m, "filepath", "left")
    return j.select("id", "filepath", F.col("sha256").alias("file_hash"),
                    tx.size_kb("length").alias("file_size_kb"),
                    F.col("modified_at").alias("downloaded_at"),
                    F.coalesce("found", F.lit(False)).alias("filled"))


# Reference SQL (DuckDB, tables as views).
DOWNLOAD_OUTCOMES_SQL = r"""
WITH a AS (SELECT DISTINCT * FROM fetch_attempts),
g AS (SELECT run_id, pdf_url, count(DISTINCT attempt)::INTEGER AS attempts,
             arg_max([status], attempt)[1] AS final_status, arg_max(requested_at, attempt) AS last_requested_at
      FROM a GROUP BY run_id, pdf_url)
SELECT run_id, pdf_url, attempts, final_status, coalesce(final_status = 200, false) AS succeeded,
       (final_status IS NULL OR final_status IN (403, 429, 500, 502, 503, 504)) AS retryable,
       (final_status IS NULL OR final_status IN (403, 429, 500, 502, 503, 504)) AND attempts >= 4 AS gave_up,
       last_requested_at
FROM g
"""

FILE_FINGERPRINTS_SQL = r"""
SELECT DISTINCT attempt_id, pdf_url, sha256(body) AS file_hash, octet_length(body)::BIGINT AS size_bytes,
       round_even(octet_length(body) / 1024.0, 2)::DOUBLE AS file_size_kb,
       starts_with(hex(body), hex('%PDF-'::BLOB)) AS is_pdf
FROM fetch_attempts WHERE status = 200 AND body IS NOT NULL
"""

BACKFILL_FILE_METADATA_SQL = r"""
SELECT d.id, d.filepath, m.sha256 AS file_hash, round_even(m.length / 1024.0, 2)::DOUBLE AS file_size_kb,
       m.modified_at AS downloaded_at, m.path IS NOT NULL AS filled
FROM law_documents d LEFT JOIN blob_manifest m ON m.path = d.filepath
WHERE d.file_hash IS NULL
"""

HOST_FETCH_STATS_SQL = r"""
WITH a AS (SELECT DISTINCT * FROM fetch_attempts),
pa AS (SELECT lower(regexp_extract(pdf_url, '//([^/]*)', 1)) AS host, count(DISTINCT pdf_url) AS n_urls,
              count(*) AS n_attempts, count(*) FILTER (WHERE status IS NULL) AS n_timeouts
       FROM a GROUP BY 1),
o AS (""" + DOWNLOAD_OUTCOMES_SQL + r"""),
pf AS (SELECT lower(regexp_extract(pdf_url, '//([^/]*)', 1)) AS host, count(*) AS n_fetches,
              count(*) FILTER (WHERE succeeded) AS n_succeeded, count(*) FILTER (WHERE attempts > 1) AS n_retried,
              count(*) FILTER (WHERE gave_up) AS n_gave_up
       FROM o GROUP BY 1)
SELECT pa.host, n_urls, n_attempts, n_fetches, n_succeeded, n_retried, n_gave_up, n_timeouts,
       n_succeeded / n_fetches AS success_rate
FROM pa JOIN pf ON pa.host = pf.host
"""

CHANGED_DOCUMENTS_SQL = r"""
WITH a AS (SELECT DISTINCT * FROM fetch_attempts WHERE status = 200 AND body IS NOT NULL),
l AS (SELECT pdf_url, sha256(body) AS fetched_hash FROM a
      QUALIFY row_number() OVER (PARTITION BY pdf_url ORDER BY requested_at DESC NULLS LAST,
                                                             attempt_id DESC NULLS LAST) = 1)
SELECT d.id, d.pdf_url, d.file_hash AS stored_hash, l.fetched_hash, d.file_hash <> l.fetched_hash AS changed
FROM law_documents d JOIN l ON l.pdf_url = d.pdf_url
"""
