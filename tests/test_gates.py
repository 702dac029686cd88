"""The scheduled run stops at a gate whose table is empty."""

from __future__ import annotations

import datetime as dt

import pytest

from qanat import schemas
from qanat.operators.quality import GateFailed
from qanat.plans.ingest import ingest
from qanat.session import work_dir

NOW = dt.datetime(2026, 1, 5)


def tables(spark, **rows) -> str:
    """A storage root whose tables are empty but for the given rows."""
    root = work_dir(spark, "made-up-tables")
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{root}/{name}.parquet")
    return root


def exists(spark, path: str) -> bool:
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)


def test_an_empty_catalog_stops_the_run_before_any_text_is_read(spark):
    out = work_dir(spark, "gate")
    with pytest.raises(GateFailed, match="law_documents"):
        ingest(spark, tables(spark), out)
    assert exists(spark, f"{out}/links") and not exists(spark, f"{out}/extract_rejects")


def test_a_run_without_chunks_fails_after_storing_its_rejects(spark):
    document = (1, "t", "http://x.org/a.pdf", "c", "fr", "/p/a.pdf", None, None, None, NOW)
    out = work_dir(spark, "gate")
    with pytest.raises(GateFailed, match="chunks"):
        ingest(spark, tables(spark, law_documents=[document]), out)
    assert exists(spark, f"{out}/extract_rejects")
