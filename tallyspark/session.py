"""Spark session settings and shared storage for jobs that write tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

#: Settings every session of this library wants: UTC wall clock (ledger dates and
#: load stamps are compared as UTC), adaptive execution for skew and partition
#: coalescing, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tallyspark", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for this library."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def storage_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and tables that jobs write.

    The cluster names it in ``spark.checkpoint.dir``; that setting is read from the
    session. Only when it is unset (a laptop or a test) is a private folder made
    and registered as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root and not spark.sparkContext.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="tallyspark-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared storage root for one run of a job."""
    root = storage_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    if "://" in root:
        # Object stores: a unique prefix, created on first write.
        import uuid
        return f"{root}/{name}/{uuid.uuid4().hex}"
    base = os.path.join(root, name)
    os.makedirs(base, exist_ok=True)
    return tempfile.mkdtemp(prefix="run-", dir=base)
