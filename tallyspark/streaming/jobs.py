"""Structured Streaming jobs over tables that arrive as files.

Ledger rows and CRM copies land as Parquet files; these jobs read them with
``readStream`` and keep result tables current with ``foreachBatch`` sinks.
Every micro-batch writes only partitions named by its own batch id or by the
months it touches, through dynamic partition overwrite, and progress lives in
the checkpoint folder. A restart replays the unfinished batch with the same
rows and rewrites the same partitions, so nothing is lost or counted twice.

* ``ledger_totals``: running ARR and distinct customers per month and currency.
  Repeated rows count once: each batch keeps rows whose content hash was not
  seen in an earlier batch of the same month. Late rows update their month; no
  watermark drops them.
* ``opportunity_upsert``: a current-state opportunity table keyed by id, merged
  per batch into key buckets; an older version never replaces a newer one.
* ``late_load_alerts``: per month, rows and ARR loaded after a grace period,
  with the months each batch touched, for re-running their bridges.

State (seen row hashes, per-batch partial aggregates) is stored as Parquet
beside the result, partitioned by batch, not held in executor
memory, so it scales with storage rather than with the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.operators.core import not_overage
from tallyspark.session import job_folder
from tallyspark.sources.sinks import _exists, upsert_by_key
from tallyspark.sources.tables import LEDGER_SCHEMA, table_path

OPPORTUNITY_COLUMNS = ["opportunity_id", "updated_at", "account_id", "stage", "forecast_category", "close_date",
                       "new_recurring"]
#: Days after its month end a ledger row may load before it counts as late.
DEFAULT_GRACE_DAYS = 7
#: Size of the files that one micro-batch takes.
BATCH_BYTES = 64 << 30


def file_stream(spark: SparkSession, folder: str, pattern: str, schema: T.StructType,
                batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Parquet files of ``folder`` (a table's one file, or its folder of part files) matching ``pattern`` as a stream.

    A micro-batch takes the waiting files up to ``batch_bytes``, however many they are, as each batch has a fixed cost.
    """
    return (spark.readStream.schema(schema).option("pathGlobFilter", pattern)
            .option("maxBytesPerTrigger", batch_bytes).parquet(folder))


def _run(stream: DataFrame, handler, checkpoint: str, query_name: str) -> None:
    """Process everything available now, then stop."""
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .queryName(query_name).trigger(availableNow=True).start())
    q.awaitTermination()


def _overwrite_partitions(df: DataFrame, path: str, *cols: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path)


def _months(df: DataFrame) -> list:
    # the months of one micro-batch: at most a few hundred values
    return [r[0] for r in df.select("snapshot_date").distinct().collect()]


# ---------------------------------------------------------------- ledger totals

#: What the totals need of a ledger row, with the hash of all its columns.
SEEN_SCHEMA = "snapshot_date date, currency string, customer_id long, arr_usd double, _h binary, batch_id long"


def row_hash(df: DataFrame) -> F.Column:
    """SHA-256 of every column of the row, nulls included."""
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}), 256))


def ledger_totals_batch(root: str):
    """``foreachBatch`` handler that folds one batch of ledger rows into the totals under ``root``."""
    seen_path, parts_path, totals_path = f"{root}/seen", f"{root}/contributions", f"{root}/totals"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kept = batch.where(not_overage())
        rows = kept.select("snapshot_date", "currency", "customer_id", "arr_usd", row_hash(batch).alias("_h")).distinct()
        seen = spark.read.schema(SEEN_SCHEMA)
        if _exists(spark, seen_path):
            earlier = seen.parquet(seen_path).where(F.col("snapshot_date").isin(_months(kept)) & (F.col("batch_id") < batch_id))
            rows = rows.join(earlier.select("_h"), "_h", "left_anti")
        _overwrite_partitions(rows.withColumn("batch_id", F.lit(batch_id)), seen_path, "batch_id")
        new = seen.parquet(seen_path).where(F.col("batch_id") == batch_id)
        months = _months(new)
        if not months:
            return
        contrib = new.groupBy("snapshot_date", "currency", "customer_id", "batch_id").agg(
            F.sum("arr_usd").alias("arr_usd"))
        _overwrite_partitions(contrib, parts_path, "batch_id")
        all_parts = spark.read.parquet(parts_path).where(F.col("snapshot_date").isin(months)
                                                         & (F.col("batch_id") <= batch_id))
        totals = all_parts.groupBy("snapshot_date", "currency").agg(
            F.sum("arr_usd").alias("arr_usd"), F.count_distinct("customer_id").alias("customers"))
        _overwrite_partitions(totals, totals_path, "snapshot_date")

    return handle


def ledger_totals(spark: SparkSession, folder: str, root: str, pattern: str = "*.parquet") -> DataFrame:
    """Stream the ledger files of ``folder`` into running totals under ``root``; returns the totals."""
    stream = file_stream(spark, folder, pattern, LEDGER_SCHEMA)
    _run(stream, ledger_totals_batch(root), f"{root}/_checkpoint", "ledger_totals")
    if not _exists(spark, f"{root}/totals"):
        return spark.createDataFrame([], "snapshot_date date, currency string, arr_usd double, customers bigint")
    return spark.read.parquet(f"{root}/totals").select(
        "snapshot_date", "currency", F.col("arr_usd").cast("double").alias("arr_usd"),
        F.col("customers").cast("bigint").alias("customers"))


# ---------------------------------------------------------------- opportunity upsert

def latest_version(df: DataFrame) -> DataFrame:
    """One row per opportunity: the version with the greatest ``updated_at``."""
    payload = F.struct(*[F.col(c) for c in df.columns if c != "opportunity_id"])
    out = df.groupBy("opportunity_id").agg(F.max_by(payload, F.col("updated_at")).alias("_v"))
    return out.select("opportunity_id", "_v.*")


def opportunity_upsert_batch(target: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        upd = latest_version(batch.select(*OPPORTUNITY_COLUMNS))
        upsert_by_key(batch.sparkSession, target, upd, "opportunity_id", latest_version)

    return handle


def opportunity_upsert(spark: SparkSession, folder: str, root: str, schema: T.StructType,
                       pattern: str = "*.parquet") -> DataFrame:
    """Stream opportunity copies into the current-state table under ``root``; returns it."""
    stream = file_stream(spark, folder, pattern, schema)
    target = f"{root}/current"
    _run(stream, opportunity_upsert_batch(target), f"{root}/_checkpoint", "opportunity_upsert")
    return spark.read.parquet(target).select(*OPPORTUNITY_COLUMNS)


# ---------------------------------------------------------------- late loads

def late_rows(df: DataFrame, grace_days: int = DEFAULT_GRACE_DAYS) -> DataFrame:
    """Rows loaded after midnight ``grace_days`` days past their snapshot date."""
    deadline = F.date_add("snapshot_date", grace_days).cast("timestamp")
    return df.where(F.col("loaded_at") > deadline)


def late_load_batch(root: str, grace_days: int):
    parts_path, alerts_path, rerun_path = f"{root}/partials", f"{root}/alerts", f"{root}/rerun"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        late = late_rows(batch, grace_days)
        part = late.groupBy("snapshot_date", "customer_id").agg(
            F.count(F.lit(1)).alias("late_rows"), F.sum("arr_usd").alias("late_usd"),
            F.max("loaded_at").alias("last_loaded_at")).withColumn("batch_id", F.lit(batch_id))
        months = _months(part)
        if not months:
            return
        _overwrite_partitions(part, parts_path, "batch_id")
        touched = spark.read.parquet(parts_path).where(F.col("snapshot_date").isin(months)
                                                       & (F.col("batch_id") <= batch_id))
        alerts = touched.groupBy("snapshot_date").agg(
            F.sum("late_rows").alias("late_rows"), F.sum("late_usd").alias("late_usd"),
            F.count_distinct("customer_id").alias("customers"), F.max("last_loaded_at").alias("last_loaded_at"))
        _overwrite_partitions(alerts, alerts_path, "snapshot_date")
        # periods whose bridges must be re-run: each touched month and the period after it
        rerun = spark.createDataFrame([(m,) for m in months], "snapshot_date date").select(
            F.explode(F.array(F.col("snapshot_date"), F.last_day(F.add_months("snapshot_date", 1))))
            .alias("period_date")).distinct().withColumn("batch_id", F.lit(batch_id))
        _overwrite_partitions(rerun, rerun_path, "batch_id")

    return handle


def late_load_alerts(spark: SparkSession, folder: str, root: str, grace_days: int = DEFAULT_GRACE_DAYS,
                     pattern: str = "*.parquet") -> DataFrame:
    """Stream ledger files and keep per-month late-load alerts under ``root``; returns the alerts."""
    stream = file_stream(spark, folder, pattern, LEDGER_SCHEMA)
    _run(stream, late_load_batch(root, grace_days), f"{root}/_checkpoint", "late_load_alerts")
    alerts = f"{root}/alerts"
    if not _exists(spark, alerts):
        return spark.createDataFrame([], "snapshot_date date, late_rows bigint, late_usd double, customers bigint, "
                                         "last_loaded_at timestamp")
    return spark.read.parquet(alerts).select(
        "snapshot_date", F.col("late_rows").cast("bigint").alias("late_rows"),
        F.col("late_usd").cast("double").alias("late_usd"), F.col("customers").cast("bigint").alias("customers"),
        "last_loaded_at")


def rerun_periods(spark: SparkSession, root: str) -> DataFrame:
    """Bridge periods to re-run because late rows arrived, with the batch that found them."""
    return spark.read.parquet(f"{root}/rerun")


# ---------------------------------------------------------------- jobs

def table_files(base: str, name: str) -> str:
    """A table's path as a stream reads it: a pattern, which may match one file as well as a folder of part files."""
    return table_path(base, name)[:-1] + "[t]"


def run_streaming_ledger_totals(spark: SparkSession, base: str) -> DataFrame:
    return ledger_totals(spark, table_files(base, "arr_ledger"), job_folder(spark, "ledger_totals"))


def run_streaming_opportunity_upsert(spark: SparkSession, base: str) -> DataFrame:
    schema = spark.read.parquet(table_path(base, "opportunities")).schema
    return opportunity_upsert(spark, table_files(base, "opportunities"), job_folder(spark, "opportunity_upsert"), schema)


def run_late_load_alerts(spark: SparkSession, base: str) -> DataFrame:
    return late_load_alerts(spark, table_files(base, "arr_ledger"), job_folder(spark, "late_load_alerts"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# What each stream's result table holds once every row has arrived.

STREAMING_LEDGER_TOTALS_SQL = """
SELECT snapshot_date, currency, sum(arr_usd) AS arr_usd, count(DISTINCT customer_id) AS customers
FROM (SELECT DISTINCT * FROM arr_ledger WHERE overage_flag IS DISTINCT FROM 'Y')
GROUP BY 1, 2
"""

STREAMING_OPPORTUNITY_UPSERT_SQL = """
SELECT opportunity_id, updated_at, account_id, stage, forecast_category, close_date, new_recurring
FROM opportunities
QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY updated_at DESC) = 1
"""

LATE_LOAD_ALERTS_SQL = """
SELECT snapshot_date, count(*) AS late_rows, sum(arr_usd) AS late_usd, count(DISTINCT customer_id) AS customers,
       max(loaded_at) AS last_loaded_at
FROM arr_ledger
WHERE loaded_at > CAST(snapshot_date + INTERVAL 7 DAY AS TIMESTAMP)
GROUP BY 1
"""
