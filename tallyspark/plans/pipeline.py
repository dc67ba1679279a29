"""The ledger pipeline end to end: ingest, ARR lines, refresh, publish.

* ``ingest_contract_lines`` reads billing snapshots with the declared schema,
  quarantines invalid and repeated rows with a reason, and stores valid rows by
  snapshot date. Each snapshot's partition is replaced on a re-run, so running
  twice stores the same rows.
* ``build_arr_lines`` turns each month's latest snapshot into recurring ARR
  lines: active at the month end with a covering price interval, priced by the
  revision in effect, annualised, converted at the three rate sets, attached to
  the catalog and cut to recurring products.
* ``refresh_ledger`` builds the month-end ledger from legacy history (before each
  customer's cut-over) and billing lines (from it), resolves customer ids, drops
  rows that another selling entity reports too, applies the manual rules (corrections,
  overrides, spike smoothing, month copies) and the repairs, and replaces the
  refreshed months of the stored ledger.
* ``publish_ledger_version`` replaces the current ledger and keeps a frozen copy
  under a version tag.

Every write replaces whole partitions through Spark's dynamic partition
overwrite, so a job that fails leaves the previous contents and a restart
neither loses nor doubles rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.money import WIDE
from tallyspark.operators.core import broadcast_if_small
from tallyspark.plans import billing, ledger as L
from tallyspark.session import job_folder
from tallyspark.sources.sinks import overwrite_periods, publish_version
from tallyspark.sources.tables import CONTRACT_LINES_SCHEMA, LEDGER_SCHEMA, Tables, table_path

CONTRACT_COLUMNS = [f.name for f in CONTRACT_LINES_SCHEMA.fields]
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]


# ---------------------------------------------------------------- ingest

def validate_contract_lines(raw: DataFrame) -> DataFrame:
    """Input rows with ``reject_reason`` (null for valid rows).

    ``raw`` must carry ``_file`` and ``_pos`` (file path and row position), the
    file order that decides which of several rows with one (snapshot_date,
    line_id) comes first.
    """
    w = Window.partitionBy("snapshot_date", "line_id").orderBy("_file", "_pos")
    key_missing = (F.col("snapshot_date").isNull() | F.col("line_id").isNull()
                   | F.col("customer_id").isNull() | F.col("currency").isNull())
    dates_ok = F.coalesce(F.col("date_start") <= F.col("date_end"), F.lit(False))
    term_ok = F.col("term_months").isNull() | (F.col("term_months") >= 0)
    reason = (F.when(key_missing, F.lit("missing key"))
              .when(~dates_ok, F.lit("start after end"))
              .when(~term_ok, F.lit("negative term"))
              .when(F.row_number().over(w) > 1, F.lit("repeated row")))
    return raw.withColumn("reject_reason", reason)


def read_contract_lines(spark: SparkSession, path: str) -> DataFrame:
    """Contract-line files read with the declared schema, with their file position."""
    df = spark.read.schema(CONTRACT_LINES_SCHEMA).parquet(path)
    return df.select(*CONTRACT_COLUMNS, F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_pos"))


def ingest_contract_lines(spark: SparkSession, source: str, target: str, quarantine: str) -> DataFrame:
    """Store valid rows under ``target`` and rejected ones under ``quarantine``, by snapshot date."""
    checked = validate_contract_lines(read_contract_lines(spark, source))
    folder = f"{target.rstrip('/')}/_staging"
    # one pass over the input: checked rows are written once, then split
    checked.write.mode("overwrite").parquet(folder)
    staged = spark.read.parquet(folder)
    bad = staged.where(F.col("reject_reason").isNotNull()).drop("_pos") \
        .withColumn("quarantined_at", F.current_timestamp())
    snapshots = [r[0] for r in staged.select("snapshot_date").distinct().collect()]
    dated = [d for d in snapshots if d is not None]
    undated = bad.where(F.col("snapshot_date").isNull())
    overwrite_periods(bad, quarantine, dated)
    if None in snapshots:
        undated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("snapshot_date").parquet(quarantine)
    good = staged.where(F.col("reject_reason").isNull()).select(*CONTRACT_COLUMNS)
    overwrite_periods(good, f"{target.rstrip('/')}/lines", dated)
    return spark.read.schema(CONTRACT_LINES_SCHEMA).parquet(f"{target.rstrip('/')}/lines") \
        .select(*CONTRACT_COLUMNS)


# ---------------------------------------------------------------- ARR lines

def build_arr_lines(lines: DataFrame, intervals: DataFrame, revisions: DataFrame, catalog: DataFrame,
                    rates: DataFrame) -> DataFrame:
    """Recurring ARR lines per month end from the month's latest billing snapshot.

    A line counts when it is active at the month end with an active price
    interval covering it. An approved Termination revision in effect removes
    it; an approved Pricing revision with a recurring amount sets its ARR to
    twelve times that amount. Lines whose latest termination memo flags an
    error are dropped.
    """
    active = billing._annualized(billing._active_full(lines, intervals))
    rev = billing.latest_revision(revisions, lines).select(
        "line_id", "month_end", F.col("action").alias("_action"), F.col("recurring_amount").alias("_amount"),
        F.col("cpi").alias("price_change"))
    df = active.join(rev, ["line_id", "month_end"], "left")
    df = df.where(F.col("_action").isNull() | (F.col("_action") != "Termination"))
    revised = (F.col("_action") == "Pricing") & F.col("_amount").isNotNull()
    df = df.withColumn("arr_local", F.when(revised, F.col("_amount") * 12).otherwise(F.col("arr_local"))) \
        .withColumn("mrr_local", F.col("arr_local") / 12).withColumn("revised", F.coalesce(revised, F.lit(False))) \
        .withColumn("price_change", F.coalesce("price_change", F.lit(False)))
    bad_memo = billing.termination_memo_filter(revisions).select("line_id")
    df = df.join(bad_memo, "line_id", "left_anti")
    df = billing.with_rates(df.withColumn("fx_month", F.col("month_end")), rates)
    df = df.withColumn("arr_usd_cc", F.col("arr_local") * F.col("rate_cc")) \
        .withColumn("arr_usd_me", F.col("arr_local") * F.col("rate_me")) \
        .withColumn("arr_usd_actual", F.col("arr_local") * F.col("rate_actual"))
    df = billing.recurring_only(df, catalog)
    df = billing.attach_product(df, catalog)
    return df.select(
        F.col("month_end").alias("snapshot_date"), "line_id", "subscription_id", "customer_id", "end_customer_id",
        "sku", F.col("cat_family").alias("product_family"), "product_group", "product_solution", "line_type",
        "currency", "entity", "mrr_local", "arr_local", "arr_usd_cc", "arr_usd_me", "arr_usd_actual", "revised",
        "price_change")


# ---------------------------------------------------------------- refresh

def billing_ledger_rows(lines: DataFrame, catalog: DataFrame, accounts: DataFrame) -> DataFrame:
    """Billing rows at ledger grain from each month's latest snapshot, ids resolved."""
    me = billing.month_end_snapshots(lines)
    m = F.col("month_end")
    active = me.where(~F.col("is_deleted") & (F.col("status") == "Active")
                      & (F.col("date_start") <= m) & (m <= F.col("date_end"))
                      & (F.col("date_termination").isNull() | (F.col("date_termination") > m)))
    rec = billing.attach_product(billing.recurring_only(active, catalog), catalog)
    rec = billing.resolve_customer_ids(rec, accounts)
    keys = ["snapshot_date", "customer_id", "sku", "product_family", "product_group", "product_solution",
            "currency", "overage_flag", "entity"]
    rows = rec.select(
        m.alias("snapshot_date"), F.col("customer_key").alias("customer_id"), "sku",
        F.coalesce("cat_family", "product_family").alias("product_family"), "product_group", "product_solution",
        "currency", F.when(F.col("line_type") == "Recurring Overage", F.lit("Y")).otherwise(F.lit("N"))
        .alias("overage_flag"), "entity", "arr_usd_cc", "arr_local", "loaded_at")
    return rows.groupBy(*keys).agg(F.sum(F.col("arr_usd_cc").cast(WIDE)).cast("double").alias("arr_usd"),
                                   F.sum(F.col("arr_local").cast(WIDE)).cast("double").alias("arr_local"),
                                   F.max("loaded_at").alias("loaded_at")) \
        .withColumn("record_source", F.lit("billing"))


def legacy_ledger_rows(legacy: DataFrame, catalog: DataFrame, accounts: DataFrame) -> DataFrame:
    """Legacy history at ledger grain, with hierarchy from the catalog and the account's entity.

    Rows of a merged account go to the account it was merged into, as billing rows do.
    """
    rows = L.load_legacy(legacy)
    cat = broadcast_if_small(catalog.select(F.col("sku").alias("_sku"), "product_group", "product_solution"))
    acc = L.choose_account_version(accounts).select(F.col("account_id").alias("customer_id"), "merged_into_id",
                                                    F.col("selling_entity").alias("entity"))
    rows = rows.join(cat, F.col("sku") == F.col("_sku"), "left").drop("_sku")
    loaded = legacy.groupBy("customer_id").agg(F.max("uploaded_at").alias("loaded_at"))
    rows = rows.join(acc, "customer_id", "left").join(loaded, "customer_id", "left")
    return rows.withColumn("customer_id", F.coalesce("merged_into_id", "customer_id")).drop("merged_into_id") \
        .withColumn("record_source", F.lit("legacy"))


def stitch(legacy_rows: DataFrame, billing_rows: DataFrame, accounts: DataFrame,
           default_cutover: _dt.date) -> DataFrame:
    """Legacy rows before each customer's cut-over, billing rows from it."""
    cut = L.choose_account_version(accounts).select(F.col("account_id").alias("customer_id"), "cutover_date")
    k = F.coalesce(F.col("cutover_date"), F.lit(default_cutover).cast("date"))
    cols = ["snapshot_date", "customer_id", "sku", "product_family", "product_group", "product_solution",
            "currency", "overage_flag", "entity", "arr_usd", "arr_local", "loaded_at", "record_source"]
    leg = legacy_rows.join(cut, "customer_id", "left").where(F.col("snapshot_date") < k).select(*cols)
    bil = billing_rows.join(cut, "customer_id", "left").where(F.col("snapshot_date") >= k).select(*cols)
    return leg.unionByName(bil)


def refreshed_ledger(lines: DataFrame, legacy: DataFrame, accounts: DataFrame, rules: DataFrame,
                     rates: DataFrame, catalog: DataFrame, default_cutover: _dt.date = L.DEFAULT_CUTOVER) -> DataFrame:
    """The month-end ledger rebuilt from its sources, in ledger columns."""
    rows = stitch(legacy_ledger_rows(legacy, catalog, accounts), billing_ledger_rows(lines, catalog, accounts),
                  accounts, default_cutover)
    rows = L.drop_shadowed(rows, L.DEFAULT_SECONDARY_ENTITY)
    carried = ["product_group", "product_solution", "overage_flag", "arr_local", "loaded_at"]
    # inserted rows are stamped with their rule's creation time, so a re-run stores the same rows
    rows = L.apply_corrections(rows, rules, keep=carried, insert_values={"loaded_at": F.col("created_at")})
    rows = L.apply_overrides(rows, rules, keep=["entity", "record_source", *carried]).drop("audit_note").checkpoint()
    rows, _ = L.smooth_spikes(rows, rules)
    rows, _ = L.copy_snapshots(rows, rules)
    rows = rows.withColumn("arr_local", F.coalesce("arr_local", "arr_usd")) \
        .withColumn("overage_flag", F.coalesce("overage_flag", F.lit("N"))) \
        .withColumn("fx_rate", F.when(F.col("arr_local") != 0, F.col("arr_usd") / F.col("arr_local")))
    rows = L.fill_currency(rows).withColumn("currency", F.col("currency_filled")).drop("currency_filled")
    rows = L.repair_local_amounts(rows, rates, keep=["product_family", "product_group", "product_solution",
                                                     "overage_flag", "entity", "record_source", "loaded_at"])
    rows = L.materiality_floor(rows).withColumn("arr_usd", F.col("arr_usd_floored")) \
        .withColumn("arr_local", F.col("arr_local_floored")).drop("arr_usd_floored", "arr_local_floored")
    dim = L.customer_dimension(accounts).select(F.col("account_id").alias("customer_id"), "enterprise",
                                                F.col("region_derived").alias("region"))
    rows = rows.join(dim, "customer_id", "left").withColumn(
        "segment", F.when(F.col("enterprise"), F.lit("Enterprise")).otherwise(F.lit("SMB")))
    rows = L.assign_region_segment(rows, L.DEFAULT_ENTITY_REGIONS, L.DEFAULT_SEGMENT_SINCE)
    rows = rows.withColumn("region", F.coalesce("region_filled", F.lit(""))) \
        .withColumn("segment", F.col("segment_new"))
    return rows.select(*LEDGER_COLUMNS)


def refresh_ledger(t: Tables, target: str, months: Sequence[_dt.date] | None = None) -> DataFrame:
    """Rebuild the ledger and replace ``months`` (all months when None) of the table at ``target``."""
    df = refreshed_ledger(t.contract_lines, t.legacy_arr, t.accounts, t.ledger_rules, t.fx_rates, t.sku_catalog)
    overwrite_periods(df, target, months)
    return t.spark.read.parquet(target).select(*LEDGER_COLUMNS)


# ---------------------------------------------------------------- publish and period overwrite

def publish_ledger_version(ledger: DataFrame, current: str, versions: str, tag: str) -> DataFrame:
    """Replace the current ledger and the frozen copy tagged ``tag``; returns that copy."""
    publish_version(ledger, current, versions, tag)
    spark = ledger.sparkSession
    return spark.read.parquet(versions).where(F.col("version") == tag).select("version", *ledger.columns)


def overwrite_ledger_periods(ledger: DataFrame, target: str, periods: Sequence[_dt.date] | None = None) -> DataFrame:
    """Replace ``periods`` of the stored ledger at ``target`` with ``ledger``'s rows; returns the table."""
    overwrite_periods(ledger, target, periods)
    return ledger.sparkSession.read.parquet(target)


# ---------------------------------------------------------------- jobs

def run_ingest_contract_lines(spark: SparkSession, base: str) -> DataFrame:
    root = job_folder(spark, "ingest")
    return ingest_contract_lines(spark, table_path(base, "contract_lines"), f"{root}/valid", f"{root}/quarantine")


def run_build_arr_lines(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return build_arr_lines(t.contract_lines, t.price_intervals, t.line_revisions, t.sku_catalog, t.fx_rates)


def run_refresh_ledger(spark: SparkSession, base: str) -> DataFrame:
    return refresh_ledger(Tables(spark, base), f"{job_folder(spark, 'ledger')}/arr_ledger")


#: Tag of the version written by the registered publish job.
DEFAULT_VERSION = "published"


def run_publish_ledger_version(spark: SparkSession, base: str) -> DataFrame:
    root = job_folder(spark, "ledger_versions")
    led = Tables(spark, base).arr_ledger
    return publish_ledger_version(led, f"{root}/current", f"{root}/versions", DEFAULT_VERSION)


def run_overwrite_ledger_periods(spark: SparkSession, base: str) -> DataFrame:
    led = Tables(spark, base).arr_ledger.select(
        "snapshot_date", "customer_id", "sku", "currency", "arr_usd", "arr_local", "overage_flag")
    out = overwrite_ledger_periods(led, f"{job_folder(spark, 'ledger_periods')}/arr_ledger")
    return out.select("snapshot_date", "customer_id", "sku", "currency", "arr_usd", "arr_local", "overage_flag")
