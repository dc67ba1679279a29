"""Writers with idempotent, restart-safe semantics.

* ``overwrite_periods``: replace only the month partitions being refreshed.
* ``publish_version``: overwrite the current table and keep a frozen copy per tag.
* ``commit_tables``: store several tables as one tagged version, switched at once.
* ``append_snapshot``: append one load-stamped snapshot; re-running a load time
  replaces that snapshot only.
* ``merge_history`` / ``upsert_by_key``: MERGE-style updates of key-bucketed
  tables; only buckets touched by new rows are rewritten.

They rely on Spark's dynamic partition overwrite: a partition is swapped
in when the job commits, so a failed run leaves the previous contents and a
re-run leaves the same rows.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Buckets of key-bucketed tables (history, current-state tables).
KEY_BUCKETS = 64


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def overwrite_periods(df: DataFrame, path: str, periods: Sequence | None = None, col: str = "snapshot_date") -> None:
    """Replace the partitions of ``periods`` (all partitions when None) with ``df``'s rows of them.

    Partitions with rows are swapped in when the write has succeeded, so a failed
    run leaves the old table. Only then are replaced partitions without new rows emptied.
    """
    spark = df.sparkSession
    chosen = df if periods is None else df.where(F.col(col).isin([F.lit(p).cast(df.schema[col].dataType) for p in periods]))
    before = _partition_files(spark, path, col)
    chosen.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(col).parquet(path)
    after = _partition_files(spark, path, col)
    replaced = set(before) if periods is None else {str(p) for p in periods}
    nothing = spark.createDataFrame([], df.drop(col).schema)
    for value, files in before.items():
        if value in replaced and after[value] == files:  # no new rows came in
            nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{col}={value}")


def _partition_files(spark: SparkSession, path: str, col: str) -> dict[str, set[str]]:
    """File names of each partition stored at ``path``, by the text of its value; every write makes new names."""
    if not _exists(spark, path):
        return {}
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [f.getPath() for f in fs.listStatus(jpath) if f.getPath().getName().startswith(f"{col}=")]
    return {p.getName().removeprefix(f"{col}="): {f.getPath().getName() for f in fs.listStatus(p)} for p in folders}


def publish_version(df: DataFrame, current_path: str, versions_path: str, tag: str) -> None:
    """Replace the frozen copy tagged ``tag``, then the current table, which is stored by month."""
    df.withColumn("version", F.lit(tag)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("version").parquet(versions_path)
    overwrite_periods(df, current_path)


def commit_tables(spark: SparkSession, root: str, tag: str,
                  tables: dict[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]]) -> dict[str, DataFrame]:
    """Store ``tables`` under ``root`` as the version ``tag``, all at once; returns them as stored.

    Every run writes to a folder of its own. Only when all tables are complete does a manifest
    name that folder, in one rename. So readers see the old version whole until they see the new one
    whole, also after a run that died. Folders of earlier runs stay until an
    administrator removes them.

    A table that derives from others of the version is given as a function of those before it, as stored.
    """
    folder = f"{root.rstrip('/')}/data/{uuid.uuid4().hex}"
    stored = {}
    for name, table in tables.items():
        df = table(stored) if callable(table) else table
        df.write.parquet(f"{folder}/{name}")
        stored[name] = spark.read.schema(df.schema).parquet(f"{folder}/{name}")
    manifests = f"{root.rstrip('/')}/versions/{tag}"
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path
    fs = path(manifests).getFileSystem(conf)
    number = max(_manifests(spark, root, tag), default=0) + 1
    out = fs.create(path(f"{folder}/manifest"), False)
    out.write("\n".join([folder, *tables]).encode())
    out.close()
    fs.mkdirs(path(manifests))
    if not fs.rename(path(f"{folder}/manifest"), path(f"{manifests}/{number:08d}")):
        raise OSError(f"another run has stored version {tag} at the same time")
    return read_version(spark, root, tag)


def _manifests(spark: SparkSession, root: str, tag: str) -> dict[int, str]:
    """Manifest paths of a version by their number."""
    folder = f"{root.rstrip('/')}/versions/{tag}"
    if not _exists(spark, folder):
        return {}
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(jpath)
    return {int(f.getPath().getName()): f.getPath().toString() for f in files}


def read_version(spark: SparkSession, root: str, tag: str) -> dict[str, DataFrame]:
    """The tables that ``commit_tables`` last stored as version ``tag``."""
    manifests = _manifests(spark, root, tag)
    if not manifests:
        raise FileNotFoundError(f"no version {tag} in {root}")
    folder, *names = spark.read.text(manifests[max(manifests)], wholetext=True).first().value.split("\n")
    return {name: spark.read.parquet(f"{folder}/{name}") for name in names}


def load_stamp(ts: _dt.datetime) -> str:
    return ts.strftime("%Y%m%dT%H%M%S.%f")


def append_snapshot(df: DataFrame, path: str, load_time: _dt.datetime) -> bool:
    """Append ``df`` as the snapshot of ``load_time``; earlier snapshots are never touched.

    Each load lands in its own ``load_id=`` folder, written in one job and then
    marked committed. A re-run of a committed load time appends nothing and
    returns False; a run that died before its marker rewrites only its own folder.
    """
    spark = df.sparkSession
    part = f"{path.rstrip('/')}/load_id={load_stamp(load_time)}"
    marker = f"{part}/_COMMITTED"
    if _exists(spark, marker):
        return False
    out = df.withColumn("snapshot_ts", F.lit(load_time).cast("timestamp"))
    out.write.mode("overwrite").parquet(part)
    _touch(spark, marker)
    return True


def _touch(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(jpath, True).close()


def read_snapshot(spark: SparkSession, path: str, load_time: _dt.datetime | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    if load_time is not None:
        df = df.where(F.col("load_id") == load_stamp(load_time))
    return df.drop("load_id")


def key_bucket(col: str, buckets: int = KEY_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def upsert_by_key(spark: SparkSession, path: str, updates: DataFrame, key: str, choose) -> DataFrame:
    """MERGE ``updates`` into the key-bucketed table at ``path``.

    ``choose(df)`` reduces rows of one key to the row to keep. Only buckets that
    ``updates`` touch are read and rewritten; the merged buckets are first written
    to a staging folder beside the table, so the table is never read and written
    by one plan and a failed run leaves it as it was.
    """
    upd = updates.withColumn("_bucket", key_bucket(key))
    marker = f"{path.rstrip('/')}/_COMMITTED"
    if _exists(spark, marker):
        touched = upd.select("_bucket").distinct()
        old = spark.read.parquet(path).join(F.broadcast(touched), "_bucket", "left_semi")
        merged = choose(old.unionByName(upd, allowMissingColumns=True))
    else:
        merged = choose(upd)
    staging = f"{path.rstrip('/')}_staging/{uuid.uuid4().hex}"
    merged.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_bucket").parquet(path)
    _touch(spark, marker)
    _delete(spark, staging)
    return spark.read.parquet(path).drop("_bucket")


def _delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this module created in the same run."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def merge_history(spark: SparkSession, path: str, versions: DataFrame) -> DataFrame:
    """Merge opportunity versions into a type-2 history table, closing superseded versions."""
    from tallyspark.plans.crm import build_history

    def rebuild(df: DataFrame) -> DataFrame:
        v = df.select("opportunity_id", F.coalesce("valid_from", "updated_at").alias("updated_at"),
                      "stage", "new_recurring", "_bucket") \
            .dropDuplicates(["opportunity_id", "updated_at"])
        return build_history(v).withColumn("_bucket", key_bucket("opportunity_id"))

    upd = versions.withColumn("valid_from", F.lit(None).cast("timestamp"))
    return upsert_by_key(spark, path, upd, "opportunity_id", rebuild)


def write_export(df: DataFrame, root: str, run_id: str) -> str:
    """Write one export file set for a run under ``root/run=<run_id>``."""
    path = os.path.join(root, f"run={run_id}") if "://" not in root else f"{root}/run={run_id}"
    df.write.mode("overwrite").parquet(path)
    return path
