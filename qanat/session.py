"""Spark session settings and the shared work folder.

``configure`` returns a builder with the settings every job relies on:
adaptive execution (runtime coalescing, broadcast conversion and skew-join
splitting), naive timestamps in UTC and no web UI. ``work_dir`` names a
folder under the shared folder the cluster gives in ``spark.checkpoint.dir``;
jobs write their intermediate tables and stream checkpoints under it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def configure(builder: SparkSession.Builder, **overrides: str) -> SparkSession.Builder:
    """Apply the default settings (and any overrides) to a session builder."""
    for k, v in {**DEFAULT_CONF, **overrides}.items():
        builder = builder.config(k, v)
    return builder


def shared_folder(spark: SparkSession) -> str:
    """The folder every executor and a restarted driver can reach, also used by ``checkpoint()``.

    It is the session's checkpoint folder, or ``spark.checkpoint.dir``. A
    session in local mode without either gets a fresh temporary folder, since
    all its executors run on this one machine; any other session raises,
    because intermediate tables must live on shared storage.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        base = tempfile.mkdtemp(prefix="qanat-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared folder (see ``shared_folder``)."""
    name = "-".join(parts + (uuid.uuid4().hex[:12],))
    return f"{shared_folder(spark).rstrip('/')}/{name}"
