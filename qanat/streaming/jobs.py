"""Incremental jobs on Structured Streaming.

Every job reads a folder of Parquet drops as a stream with a declared
schema and a checkpoint, and runs with ``trigger(availableNow=True)``:
a scheduled run processes what arrived since the last one and stops, and a
run that dies resumes from the checkpoint. Sinks are idempotent (insert if
absent, keyed merges), so a batch that is replayed after a failure changes
nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from qanat import schemas
from qanat.functions import text as tx
from qanat.operators import chunking, links as lk
from qanat.operators.fetch import NO_SERVICE, outcome_columns
from qanat.sources.stores import ChunkTable, VersionedTable


def read_stream(spark: SparkSession, source: str, table: str, max_files: int | None = None) -> DataFrame:
    """A file stream over Parquet drops of one of the stored tables."""
    r = spark.readStream.schema(schemas.TABLES[table])
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(source)


def _run(writer, checkpoint: str) -> StreamingQuery:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def _merge_by_key(table: VersionedTable, updates: DataFrame, keys: list[str]) -> None:
    """Replace the rows of ``keys`` present in ``updates`` (a keyed upsert)."""
    stored = table.read()
    kept = stored.join(updates.select(*keys), keys, "left_anti")
    table.replace(kept.unionByName(updates.select(*stored.columns)))


# Landing of raw listing pages.

LANDED_PAGES = T.StructType(schemas.LISTING_PAGES.fields + [T.StructField("fetch_date", T.DateType())])


def land_listing_pages(spark: SparkSession, source: str, checkpoint: str, target: str,
                       max_files: int | None = None) -> StreamingQuery:
    """Land listing responses exactly once per page_id, partitioned by fetch date.

    Each batch drops copies inside itself, then every page_id already landed:
    a replay has the same fetched_at, so the anti-join on (fetch_date,
    page_id) reads only the landed partitions of the batch's dates.
    """
    stream = read_stream(spark, source, "listing_pages", max_files)

    def land(batch: DataFrame, batch_id: int) -> None:
        table = VersionedTable(spark, target, LANDED_PAGES, partition_by=["fetch_date"])
        new = batch.dropDuplicates(["page_id"]).withColumn("fetch_date", F.to_date("fetched_at"))
        landed = table.read().select("fetch_date", "page_id")
        table.append(new.join(landed, ["fetch_date", "page_id"], "left_anti"))

    return _run(stream.writeStream.foreachBatch(land), checkpoint)


# Continuous link discovery.

def discover_links(spark: SparkSession, source: str, checkpoint: str, target: str, quarantine: str,
                   category_rules: DataFrame, max_files: int | None = None) -> StreamingQuery:
    """Upsert links by pdf_url as listing pages stream in; invalid items are quarantined.

    A URL keeps its lowest (page_url, link_pos, page_id) occurrence, which
    does not depend on arrival order, batching or replays.
    """
    stream = read_stream(spark, source, "listing_pages", max_files)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table = VersionedTable(spark, target, schemas.LINKS)
        q_table = VersionedTable(spark, quarantine, QUARANTINE)
        found = lk.page_links(batch).persist()
        new_links, rejects = lk.crawl_listing_links(batch, category_rules, links=found)
        q_table.append(rejects.join(q_table.read().select("page_id", "link_pos"),
                                    ["page_id", "link_pos"], "left_anti"))
        merged = lk.first_occurrence(table.read().unionByName(new_links.select(*table.read().columns)),
                                     "pdf_url", ["page_url", "link_pos", "page_id"],
                                     ["title", "category", "language"])
        table.replace(merged.select(*[f.name for f in schemas.LINKS.fields]))
        found.unpersist()

    return _run(stream.writeStream.foreachBatch(upsert), checkpoint)


QUARANTINE = (T.StructType()
              .add("page_id", "long").add("link_pos", "integer").add("pdf_url", "string")
              .add("title", "string").add("category", "string").add("language", "string")
              .add("reason", "string"))


# Stateful aggregates, merged by key into a table after every batch.

OUTCOMES = (T.StructType()
            .add("run_id", "string").add("pdf_url", "string").add("attempts", "integer")
            .add("final_status", "integer").add("succeeded", "boolean").add("retryable", "boolean")
            .add("gave_up", "boolean").add("last_requested_at", "timestamp_ntz"))


def stream_download_outcomes(spark: SparkSession, source: str, checkpoint: str, target: str,
                             max_files: int | None = None) -> StreamingQuery:
    """Per (run_id, pdf_url) outcomes kept in streaming state while attempts arrive.

    The state holds the set of attempt numbers and the highest attempt seen,
    both unchanged by replays and arrival order, so the table after every
    batch equals the batch computation over all rows so far.
    """
    s = read_stream(spark, source, "fetch_attempts", max_files)
    agg = s.groupBy("run_id", "pdf_url").agg(
        F.size(F.collect_set("attempt")).alias("attempts"),
        F.max(F.struct("attempt", "status", "requested_at")).alias("last"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = outcome_columns(batch.withColumn("attempts", F.col("attempts").cast("int")))
        _merge_by_key(VersionedTable(spark, target, OUTCOMES), rows, ["run_id", "pdf_url"])

    return _run(agg.writeStream.outputMode("update").foreachBatch(merge), checkpoint)


WEEKLY = (T.StructType()
          .add("week_start", "timestamp_ntz").add("category", "string").add("n_docs", "long")
          .add("n_ar", "long").add("n_fr", "long"))


def stream_weekly_intake(spark: SparkSession, source: str, checkpoint: str, target: str,
                         max_files: int | None = None) -> StreamingQuery:
    """New catalog documents per Monday-aligned week and category, late rows included.

    Tumbling 7-day windows start on Mondays (the epoch is a Thursday, so the
    windows are offset by 4 days). No watermark: a late row updates its week.
    """
    s = read_stream(spark, source, "law_documents", max_files)
    agg = s.groupBy(F.window("created_at", "7 days", "7 days", "4 days").alias("w"), "category").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count(F.when(F.col("language") == "ar", 1)).alias("n_ar"),
        F.count(F.when(F.col("language").isin("fr", "FR"), 1)).alias("n_fr"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col("w.start").cast("timestamp_ntz").alias("week_start"), "category",
                            "n_docs", "n_ar", "n_fr")
        _merge_by_key(VersionedTable(spark, target, WEEKLY), rows, ["week_start", "category"])

    return _run(agg.writeStream.outputMode("update").foreachBatch(merge), checkpoint)


FAILURE_RATE = (T.StructType()
                .add("host", "string").add("window_start", "timestamp_ntz").add("n_attempts", "long")
                .add("n_failed", "long").add("failure_rate", "double"))


def stream_fetch_failure_rate(spark: SparkSession, source: str, checkpoint: str, target: str,
                              max_files: int | None = None) -> StreamingQuery:
    """Hourly failure rate per host; a replayed attempt_id counts once, late rows count.

    The state per (host, hour) keeps the attempt ids seen and the failed
    ones, so replays are absorbed without a global de-duplication state.
    """
    s = read_stream(spark, source, "fetch_attempts", max_files).withColumn("host", tx.url_host("pdf_url"))
    failed = F.col("status").isNull() | (F.col("status") != 200)
    agg = s.groupBy("host", F.window("requested_at", "1 hour").alias("w")).agg(
        F.collect_set("attempt_id").alias("ids"),
        F.collect_set(F.when(failed, F.col("attempt_id"))).alias("failed_ids"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        n = F.size("ids").cast("long")
        nf = F.size("failed_ids").cast("long")
        rows = batch.select("host", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                            n.alias("n_attempts"), nf.alias("n_failed"), (nf / n).alias("failure_rate"))
        _merge_by_key(VersionedTable(spark, target, FAILURE_RATE), rows, ["host", "window_start"])

    return _run(agg.writeStream.outputMode("update").foreachBatch(merge), checkpoint)


HOST_ATTEMPTS = (T.StructType().add("attempt_id", "long").add("host", "string").add("requested_at", "timestamp_ntz")
                 .add("failed", "boolean").add("day", "date"))


def log_host_attempts(spark: SparkSession, source: str, checkpoint: str, target: str,
                      max_files: int | None = None) -> StreamingQuery:
    """Keep a short log of who answered when, from which ``fetch.host_outages`` finds outages.

    Late attempts can split or join outages, so the log keeps every attempt, in about 30 bytes. A replayed one has the
    same time, so only the days of a batch are read to leave it out, also when a batch is repeated after a stop.
    """
    stream = read_stream(spark, source, "fetch_attempts", max_files)

    def land(batch: DataFrame, batch_id: int) -> None:
        table = VersionedTable(spark, target, HOST_ATTEMPTS, partition_by=["day"])
        status = F.col("status")
        rows = batch.select("attempt_id", tx.url_host("pdf_url").alias("host"), "requested_at",
                            (status.isNull() | status.isin(*NO_SERVICE)).alias("failed"), F.to_date("requested_at").alias("day"))
        table.append(rows.dropDuplicates(["day", "attempt_id"])
                     .join(table.read().select("day", "attempt_id"), ["day", "attempt_id"], "left_anti"))

    return _run(stream.writeStream.foreachBatch(land), checkpoint)


# Weekly incremental chunking.

PROCESSED = T.StructType().add("id", "long")


def ingest_incremental(spark: SparkSession, source: str, checkpoint: str, chunk_table: str,
                       ledger: str, page_texts: DataFrame, size: int = chunking.WINDOW_SIZE,
                       overlap: int = chunking.WINDOW_OVERLAP, max_files: int | None = None) -> StreamingQuery:
    """Chunk catalog rows as they arrive, each document once.

    Per batch: catalog ids not in the processed-document ledger are chunked
    from their page texts and loaded insert-if-absent on chunk_id; only then
    are they recorded in the ledger. A crash between the two steps leaves
    documents unrecorded, and the retry re-adds nothing already stored.
    """
    stream = read_stream(spark, source, "law_documents", max_files)

    def process(batch: DataFrame, batch_id: int) -> None:
        done = VersionedTable(spark, ledger, PROCESSED)
        new_docs = batch.dropDuplicates(["id"]).join(done.read(), "id", "left_anti").persist()
        ids = new_docs.select(F.col("id").alias("doc_id"))
        pages = page_texts.join(ids, "doc_id", "left_semi")
        chunks = chunking.chunk_words(new_docs, pages, size, overlap)
        ChunkTable(spark, chunk_table).append_new(chunks, size, overlap)
        done.append(new_docs.select("id"))
        new_docs.unpersist()

    return _run(stream.writeStream.foreachBatch(process), checkpoint)
