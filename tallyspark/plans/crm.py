"""Sales-pipeline analytics over CRM opportunity copies.

Opportunities arrive as repeated copies (one per load and version); the current
state of an opportunity is its version with the greatest ``updated_at``. All
reductions to one version are aggregates by opportunity id.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators.core import pick_by
from tallyspark.sources.tables import Tables

#: Reporting category of each lead source (compared trimmed, without case).
#: The five categories are AE, CSM, Marketing, Partner and SDR; anything else is Unknown.
DEFAULT_SOURCE_CATEGORIES = {
    "paid search": "Marketing",
    "web": "Marketing",
    "webinar": "Marketing",
    "event": "Marketing",
    "trade show": "Marketing",
    "inbound call": "Marketing",
    "partner referral": "Partner",
    "customer referral": "Partner",
    "outbound": "SDR",
    "account executive": "AE",
    "customer success": "CSM",
}

OPEN_EXCLUDED_STAGES = ("Closed Won", "Closed Lost")


def current_opportunities(opps: DataFrame) -> DataFrame:
    """Latest version of every opportunity."""
    return pick_by(opps, ["opportunity_id"], [F.col("updated_at"), F.col("loaded_at")])


def source_category(opps: DataFrame, categories: Mapping[str, str] = DEFAULT_SOURCE_CATEGORIES) -> DataFrame:
    spark = opps.sparkSession
    cmap = spark.createDataFrame([(k.strip().lower(), v) for k, v in categories.items()], "_src string, category string")
    cur = current_opportunities(opps)
    out = cur.join(F.broadcast(cmap), F.lower(F.trim("lead_source")) == F.col("_src"), "left")
    return out.select("opportunity_id", "lead_source", F.coalesce("category", F.lit("Unknown")).alias("category"))


def close_year_rates(rates: DataFrame) -> DataFrame:
    """'actual' rate per currency at each December month end, and the latest one per currency."""
    act = rates.where(F.col("fx_type") == "actual").groupBy("currency", "fx_date").agg(F.max("fx_rate").alias("r"))
    latest = pick_by(act, ["currency"], [F.col("fx_date")], ["r"]).withColumnRenamed("r", "latest_rate")
    dec = act.where(F.month("fx_date") == 12).select("currency", F.year("fx_date").alias("year"),
                                                     F.col("r").alias("dec_rate"))
    return latest, dec


def opportunity_analytics(opps: DataFrame, rates: DataFrame, as_of: _dt.date) -> DataFrame:
    cur = current_opportunities(opps)
    q0 = F.trunc(F.lit(as_of).cast("date"), "quarter")
    cq = F.trunc("close_date", "quarter")
    flag = (F.when(cq == F.add_months(q0, -3), F.lit("previous")).when(cq == q0, F.lit("current"))
            .when(cq == F.add_months(q0, 3), F.lit("next")).otherwise(F.lit("other")))
    change = F.col("new_recurring") - F.coalesce("historical_recurring", "current_recurring", F.lit(0.0))
    latest, dec = close_year_rates(rates)
    df = cur.withColumn("quarter_flag", flag).withColumn("change_local", change).withColumn("year", F.year("close_date"))
    df = df.join(F.broadcast(dec), ["currency", "year"], "left").join(F.broadcast(latest), "currency", "left")
    rate = F.when(F.col("currency") == "USD", F.lit(1.0)).otherwise(F.coalesce("dec_rate", "latest_rate"))
    df = df.withColumn("change_usd", F.round(F.col("change_local") * rate, 0))
    won = F.when((F.col("stage") == "Closed Won") & (F.col("change_usd") > 0), F.col("change_usd")).otherwise(F.lit(0.0))
    open_ = F.when(~F.col("stage").isin(*OPEN_EXCLUDED_STAGES) & (F.col("change_usd") > 0), F.col("change_usd")) \
        .otherwise(F.lit(0.0))
    return df.select("opportunity_id", "account_id", "quarter_flag", "change_local", "change_usd",
                     won.alias("won"), open_.alias("open_pipeline"))


def unique_lines(lines: DataFrame) -> DataFrame:
    """Quoted lines not deleted, one per line item id."""
    return lines.where(~F.col("is_deleted")).dropDuplicates(["line_item_id"])


def line_item_analytics(lines: DataFrame, opps: DataFrame) -> DataFrame:
    cur = current_opportunities(opps).where(~F.col("is_renewal")).select("opportunity_id")
    df = unique_lines(lines).join(cur, "opportunity_id")
    annual = (F.when(F.col("exclude_first_year"), F.lit(0.0))
              .when(F.col("term_months") >= 12, F.col("total_price") / F.col("term_months") * 12)
              .otherwise(F.col("total_price")))
    df = df.withColumn("annual_price", annual) \
        .withColumn("change", F.col("annual_price") - F.coalesce("historical_amount", F.lit(0.0)))
    return df.where(F.col("change") > 0).select("line_item_id", "opportunity_id", "product_code", "annual_price", "change")


def family_summary(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    cat = catalog.select(F.col("sku").alias("product_code"), "product_family")
    df = unique_lines(lines).join(F.broadcast(cat), "product_code")
    fam = df.groupBy("opportunity_id", "product_family").agg(F.sum("total_price").alias("amount")) \
        .where(F.col("amount") > 0)
    entry = F.concat(F.col("product_family"), F.lit(" $"), F.round("amount", 0).cast("bigint").cast("string"))
    return fam.groupBy("opportunity_id").agg(
        F.array_join(F.sort_array(F.collect_list(entry)), ", ").alias("summary"))


def latest_line_items(lines: DataFrame) -> DataFrame:
    df = lines.where(~F.col("is_deleted")).dropDuplicates()
    w = Window.partitionBy("opportunity_id", "product_code").orderBy(F.col("created_at").desc(),
                                                                     F.col("line_item_id").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(
        "opportunity_id", "product_code", "line_item_id", "created_at", "total_price")


def owner_snapshot(opps: DataFrame) -> DataFrame:
    cur = current_opportunities(opps)
    q = F.concat(F.year("close_date").cast("string"), F.lit("-Q"), F.quarter("close_date").cast("string"))
    return cur.select("opportunity_id", "owner_id", "manager_id", "stage", q.alias("close_quarter"))


def state_at(opps: DataFrame, load_time: _dt.datetime) -> DataFrame:
    """Each opportunity's version with the greatest ``updated_at`` not after ``load_time``."""
    t = F.lit(load_time).cast("timestamp")
    return current_opportunities(opps.where(F.col("updated_at") <= t))


def opportunity_versions(opps: DataFrame) -> DataFrame:
    """One row per opportunity version."""
    return pick_by(opps, ["opportunity_id", "updated_at"], [F.col("loaded_at")], ["stage", "new_recurring"])


def build_history(versions: DataFrame) -> DataFrame:
    """Type-2 history: each version valid until the next greater ``updated_at``."""
    w = Window.partitionBy("opportunity_id").orderBy("updated_at")
    return versions.select(
        "opportunity_id", F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"), "stage", "new_recurring") \
        .withColumn("is_current", F.col("valid_to").isNull()) \
        .select("opportunity_id", "valid_from", "valid_to", "is_current", "stage", "new_recurring")


def stitch_history(old: DataFrame, new: DataFrame, renames: dict | None = None,
                   key: str = "opportunity_id") -> DataFrame:
    """Two type-2 history tables joined end to end.

    ``old`` columns are first renamed by ``renames`` (old name -> new name).
    Per key, the new table takes over from its first ``valid_from``: old
    versions from then on are dropped, and the last old version kept is closed
    at that moment if it was still open. Keys only in one table keep their
    rows. Columns missing from either side are null-filled, and ``is_current``
    is recomputed.
    """
    o = old
    for a, b in (renames or {}).items():
        o = o.withColumnRenamed(a, b)
    starts = new.groupBy(key).agg(F.min("valid_from").alias("_takeover"))
    o = o.join(starts, key, "left").where(F.col("_takeover").isNull() | (F.col("valid_from") < F.col("_takeover")))
    w = Window.partitionBy(key).orderBy(F.col("valid_from").desc())
    last_old = F.row_number().over(w) == 1
    o = o.withColumn("valid_to", F.when(last_old & F.col("valid_to").isNull(), F.col("_takeover"))
                     .otherwise(F.col("valid_to"))).drop("_takeover")
    out = o.unionByName(new, allowMissingColumns=True)
    return out.withColumn("is_current", F.col("valid_to").isNull())


# ---------------------------------------------------------------- jobs

#: Default parameters of the registered pipeline jobs.
DEFAULT_AS_OF = _dt.date(2025, 6, 30)
DEFAULT_LOAD_TIME = _dt.datetime(2025, 6, 30, 0, 0, 0)


def run_source_category(spark: SparkSession, base: str) -> DataFrame:
    return source_category(Tables(spark, base).opportunities)


def run_opportunity_analytics(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return opportunity_analytics(t.opportunities, t.fx_rates, DEFAULT_AS_OF)


def run_line_item_analytics(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return line_item_analytics(t.opportunity_lines, t.opportunities)


def run_family_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return family_summary(t.opportunity_lines, t.sku_catalog)


def run_latest_line_items(spark: SparkSession, base: str) -> DataFrame:
    return latest_line_items(Tables(spark, base).opportunity_lines)


def run_owner_snapshot(spark: SparkSession, base: str) -> DataFrame:
    from tallyspark.session import job_folder
    from tallyspark.sources.sinks import append_snapshot
    snap = owner_snapshot(Tables(spark, base).opportunities)
    table = job_folder(spark, "owner_snapshots")
    append_snapshot(snap, table, DEFAULT_LOAD_TIME)
    return snap


def run_crm_snapshot_append(spark: SparkSession, base: str) -> DataFrame:
    from tallyspark.session import job_folder
    from tallyspark.sources.sinks import append_snapshot, read_snapshot
    table = job_folder(spark, "opportunity_snapshots")
    snap = state_at(Tables(spark, base).opportunities, DEFAULT_LOAD_TIME).select(
        "opportunity_id", "account_id", "owner_id", "stage", "forecast_category", "close_date", "new_recurring",
        "updated_at")
    append_snapshot(snap, table, DEFAULT_LOAD_TIME)
    append_snapshot(snap, table, DEFAULT_LOAD_TIME)  # a re-run of the same load time changes nothing
    return read_snapshot(spark, table, DEFAULT_LOAD_TIME).select(
        "snapshot_ts", "opportunity_id", "account_id", "owner_id", "stage", "forecast_category", "close_date",
        "new_recurring", "updated_at")


def run_stitch_history(spark: SparkSession, base: str) -> DataFrame:
    """History of versions loaded up to a cut-off, continued by the history of later loads."""
    opps = Tables(spark, base).opportunities
    cut = F.lit(DEFAULT_LOAD_TIME).cast("timestamp")
    old = build_history(opportunity_versions(opps.where(F.col("loaded_at") <= cut)))
    new = build_history(opportunity_versions(opps.where(F.col("loaded_at") > cut)))
    return stitch_history(old, new)


def run_opportunity_history(spark: SparkSession, base: str) -> DataFrame:
    """History built by merging two loads: versions loaded up to a cut-off, then the rest."""
    from tallyspark.session import job_folder
    from tallyspark.sources.sinks import merge_history
    opps = Tables(spark, base).opportunities
    table = job_folder(spark, "opportunity_history")
    cut = F.lit(DEFAULT_LOAD_TIME).cast("timestamp")
    merge_history(spark, table, opportunity_versions(opps.where(F.col("loaded_at") <= cut)))
    return merge_history(spark, table, opportunity_versions(opps.where(F.col("loaded_at") > cut)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CURRENT_OPPS_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY opportunity_id ORDER BY updated_at DESC, loaded_at DESC) AS rn
               FROM opportunities) WHERE rn = 1
"""

SOURCE_CATEGORY_SQL = f"""
WITH m(src, category) AS (VALUES ('paid search', 'Marketing'), ('web', 'Marketing'), ('webinar', 'Marketing'),
  ('event', 'Marketing'), ('trade show', 'Marketing'), ('inbound call', 'Marketing'), ('partner referral', 'Partner'),
  ('customer referral', 'Partner'), ('outbound', 'SDR'), ('account executive', 'AE'), ('customer success', 'CSM'))
SELECT o.opportunity_id, o.lead_source, coalesce(m.category, 'Unknown') AS category
FROM ({_CURRENT_OPPS_SQL}) o LEFT JOIN m ON m.src = lower(trim(o.lead_source))
"""

OPPORTUNITY_ANALYTICS_SQL = f"""
WITH o AS ({_CURRENT_OPPS_SQL}),
a AS (SELECT currency, fx_date, max(fx_rate) AS r FROM fx_rates WHERE fx_type = 'actual' GROUP BY 1, 2),
l AS (SELECT currency, arg_max(r, fx_date) AS latest_rate FROM a GROUP BY 1),
d AS (SELECT currency, year(fx_date) AS y, r AS dec_rate FROM a WHERE month(fx_date) = 12),
c AS (SELECT o.*, o.new_recurring - coalesce(o.historical_recurring, o.current_recurring, 0) AS change_local,
        CASE WHEN o.currency = 'USD' THEN 1 ELSE coalesce(d.dec_rate, l.latest_rate) END AS rate,
        date_trunc('quarter', o.close_date) AS cq, date_trunc('quarter', DATE '2025-06-30') AS q0
      FROM o LEFT JOIN d ON d.currency = o.currency AND d.y = year(o.close_date) LEFT JOIN l ON l.currency = o.currency),
u AS (SELECT *, round(change_local * rate, 0) AS change_usd FROM c)
SELECT opportunity_id, account_id,
  CASE WHEN cq = q0 - INTERVAL 3 MONTH THEN 'previous' WHEN cq = q0 THEN 'current'
       WHEN cq = q0 + INTERVAL 3 MONTH THEN 'next' ELSE 'other' END AS quarter_flag,
  change_local, change_usd,
  CASE WHEN stage = 'Closed Won' AND change_usd > 0 THEN change_usd ELSE 0 END AS won,
  CASE WHEN stage NOT IN ('Closed Won', 'Closed Lost') AND change_usd > 0 THEN change_usd ELSE 0 END AS open_pipeline
FROM u
"""

LINE_ITEM_ANALYTICS_SQL = f"""
WITH li AS (SELECT DISTINCT ON (line_item_id) * FROM opportunity_lines WHERE NOT is_deleted),
o AS ({_CURRENT_OPPS_SQL}),
j AS (SELECT li.*, CASE WHEN exclude_first_year THEN 0 WHEN term_months >= 12 THEN total_price / term_months * 12
                     ELSE total_price END AS annual_price
      FROM li JOIN o ON o.opportunity_id = li.opportunity_id AND NOT o.is_renewal)
SELECT line_item_id, opportunity_id, product_code, annual_price, annual_price - coalesce(historical_amount, 0) AS change
FROM j WHERE annual_price - coalesce(historical_amount, 0) > 0
"""

FAMILY_SUMMARY_SQL = """
WITH li AS (SELECT DISTINCT ON (line_item_id) * FROM opportunity_lines WHERE NOT is_deleted),
f AS (SELECT li.opportunity_id, s.product_family, sum(li.total_price) AS amount
      FROM li JOIN sku_catalog s ON s.sku = li.product_code GROUP BY 1, 2 HAVING sum(li.total_price) > 0)
SELECT opportunity_id,
  array_to_string(list_sort(list(product_family || ' $' || CAST(CAST(round(amount, 0) AS BIGINT) AS VARCHAR))), ', ') AS summary
FROM f GROUP BY 1
"""

LATEST_LINE_ITEMS_SQL = """
SELECT opportunity_id, product_code, line_item_id, created_at, total_price FROM (
  SELECT *, row_number() OVER (PARTITION BY opportunity_id, product_code ORDER BY created_at DESC, line_item_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM opportunity_lines WHERE NOT is_deleted)) WHERE rn = 1
"""

OWNER_SNAPSHOT_SQL = f"""
SELECT opportunity_id, owner_id, manager_id, stage,
  CAST(year(close_date) AS VARCHAR) || '-Q' || CAST(quarter(close_date) AS VARCHAR) AS close_quarter
FROM ({_CURRENT_OPPS_SQL})
"""

CRM_SNAPSHOT_APPEND_SQL = """
SELECT TIMESTAMP '2025-06-30 00:00:00' AS snapshot_ts, opportunity_id, account_id, owner_id, stage, forecast_category,
  close_date, new_recurring, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY opportunity_id ORDER BY updated_at DESC, loaded_at DESC) AS rn
      FROM opportunities WHERE updated_at <= TIMESTAMP '2025-06-30 00:00:00') WHERE rn = 1
"""

OPPORTUNITY_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT ON (opportunity_id, updated_at) opportunity_id, updated_at, stage, new_recurring
           FROM opportunities ORDER BY opportunity_id, updated_at, loaded_at DESC)
SELECT opportunity_id, updated_at AS valid_from,
  lead(updated_at) OVER (PARTITION BY opportunity_id ORDER BY updated_at) AS valid_to,
  lead(updated_at) OVER (PARTITION BY opportunity_id ORDER BY updated_at) IS NULL AS is_current,
  stage, new_recurring
FROM v
"""
