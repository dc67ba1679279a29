"""Planning exports: ending ARR and movements in the shapes the planning tool loads.

Ending ARR is aggregated per month, customer, currency and product group, with
the customer's dominant selling entity and a multi-currency flag; movements from
the three bridges go out as one long table. Per-customer attributes are
aggregates joined back on (customer, month), so a customer with many rows is
reduced map-side before any shuffle.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.money import MONEY2, WIDE
from tallyspark.operators.core import null_safe_join, pick_by
from tallyspark.session import job_folder
from tallyspark.sources.tables import Tables

OVERAGE_GROUP = "Overage"
UNASSIGNED_GROUP = "Unassigned"


def dominant_entity_by_month(rows: DataFrame) -> DataFrame:
    """Entity with the largest summed ARR per customer and month (alphabetically first on ties)."""
    e = rows.groupBy("customer_id", "snapshot_date", "entity").agg(F.sum(F.col("arr_usd").cast(WIDE)).alias("_s"))
    return e.groupBy("customer_id", "snapshot_date").agg(
        F.min_by("entity", F.struct(-F.col("_s"), F.col("entity"))).alias("entity"))


def planning_export(ledger: DataFrame, start: _dt.date | None = None, end: _dt.date | None = None) -> DataFrame:
    """Positive ending ARR per month, customer, currency and product group."""
    rows = ledger.where(F.col("arr_usd") > 0)
    if start is not None:
        rows = rows.where(F.col("snapshot_date") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("snapshot_date") <= F.lit(end))
    group = F.when(F.col("overage_flag") == "Y", F.lit(OVERAGE_GROUP)) \
        .otherwise(F.coalesce(F.col("product_group"), F.lit(UNASSIGNED_GROUP)))
    g = rows.withColumn("product_group", group).groupBy("snapshot_date", "customer_id", "currency", "product_group") \
        .agg(F.sum("arr_usd").alias("arr_usd"), F.sum("arr_local").alias("arr_local"))
    cust = rows.groupBy("customer_id", "snapshot_date").agg(
        (F.count_distinct("currency") > 1).alias("multi_currency"))
    cust = cust.join(dominant_entity_by_month(rows), ["customer_id", "snapshot_date"])
    return g.join(cust, ["customer_id", "snapshot_date"]).select(
        "snapshot_date", "customer_id", "currency", "product_group", "arr_usd", "arr_local", "entity",
        "multi_currency")


#: Value given to customer attributes that no source provides.
UNASSIGNED = "Unassigned"


def customer_metadata(export: DataFrame, ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per exported customer: latest known entity, segment and region, and account attributes.

    Entity, segment and region are the values of the customer's latest ledger
    month that has one (blank regions skipped; several values in that month
    resolve to the alphabetically greatest); the account supplies its name,
    territory code and the region derived from the territory. Missing values
    become ``Unassigned``.
    """
    from tallyspark.plans.ledger import customer_dimension
    custs = export.select("customer_id").distinct()
    rows = ledger.join(custs, "customer_id", "left_semi")
    region = F.when(F.trim(F.col("region")) != "", F.col("region"))
    def latest_value(c):
        # latest month with a value; several values in that month resolve to the greatest
        return F.max_by(c, F.when(c.isNotNull(), F.struct(F.col("snapshot_date"), c)))

    latest = rows.groupBy("customer_id").agg(
        latest_value(F.col("entity")).alias("entity"), latest_value(F.col("segment")).alias("segment"),
        latest_value(region).alias("region"))
    acc = customer_dimension(accounts).select(F.col("account_id").alias("customer_id"), "account_name",
                                              "region_derived")
    terr = accounts.select(F.col("account_id").alias("customer_id"), "territory", "updated_at")
    terr = pick_by(terr.where(F.col("territory").isNotNull()), ["customer_id"], [F.col("updated_at")], ["territory"])
    out = custs.join(latest, "customer_id", "left").join(acc, "customer_id", "left").join(terr, "customer_id", "left")
    u = F.lit(UNASSIGNED)
    return out.select("customer_id", F.coalesce("account_name", u).alias("account_name"),
                      F.coalesce("entity", u).alias("entity"), F.coalesce("segment", u).alias("segment"),
                      F.coalesce("territory", u).alias("territory"),
                      F.coalesce("region", "region_derived", u).alias("region"))


def flag_lapsed(export: DataFrame, lapsed_rows: DataFrame) -> DataFrame:
    """Export rows marked when the customer had a Lapsed Renewal that month (any currency)."""
    hits = lapsed_rows.where(F.col("label") == "Lapsed Renewal") \
        .select("customer_id", F.col("period_date").alias("snapshot_date")).distinct() \
        .withColumn("lapsed", F.lit(True))
    return export.join(hits, ["customer_id", "snapshot_date"], "left") \
        .withColumn("lapsed", F.coalesce("lapsed", F.lit(False)))


def dominant_product(customer: DataFrame, groups: DataFrame) -> DataFrame:
    """Customer movements tagged with the product group of largest absolute change that period."""
    keys = ["period_date", "customer_id", "currency"]
    g = groups.groupBy(*keys, "product_group").agg(F.sum("change_usd").alias("_c"))
    top = pick_by(g, keys, [F.abs("_c"), F.coalesce(F.col("product_group"), F.lit(""))], ["product_group"]) \
        .withColumnRenamed("product_group", "dominant_product")
    return null_safe_join(customer, top, keys, "left")


def movement_export(bridges: dict) -> DataFrame:
    """Non-zero movements of the customer, group and solution bridges in one long table."""
    cust = dominant_product(bridges["customer"], bridges["group"]).select(
        "period_date", "customer_id", "currency", F.lit(None).cast("string").alias("product"), "label",
        "change_usd", "change_local", "dominant_product", F.lit("customer").alias("bridge_type"))
    parts = [cust]
    for name, col in (("group", "product_group"), ("solution", "product_solution")):
        b = bridges[name].select(
            "period_date", "customer_id", "currency", F.col(col).alias("product"),
            F.when(F.col("label") == "N/A", F.lit("Flat")).otherwise(F.col("label")).alias("label"),
            "change_usd", "change_local", F.lit(None).cast("string").alias("dominant_product"),
            F.lit(name).alias("bridge_type"))
        parts.append(b)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("change_usd") != 0).withColumn("change_usd", F.col("change_usd").cast(MONEY2))


def write_export(df: DataFrame, root: str) -> str:
    """Write one export as its own file set under ``root``; returns its folder."""
    path = f"{root.rstrip('/')}/run={uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(path)
    return path


# ---------------------------------------------------------------- jobs

def run_planning_export(spark: SparkSession, base: str) -> DataFrame:
    export = planning_export(Tables(spark, base).arr_ledger)
    return spark.read.parquet(write_export(export, job_folder(spark, "planning_export")))


def run_customer_metadata(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return customer_metadata(planning_export(t.arr_ledger), t.arr_ledger, t.accounts)


def run_flag_lapsed(spark: SparkSession, base: str) -> DataFrame:
    from tallyspark.plans.bridge import lapsed_renewals, winbacks, customer_movements
    t = Tables(spark, base)
    lapsed = lapsed_renewals(winbacks(customer_movements(t.arr_ledger), t.arr_ledger), t.contract_lines)
    return flag_lapsed(planning_export(t.arr_ledger), lapsed).select(
        "snapshot_date", "customer_id", "currency", "product_group", "arr_usd", "lapsed")


def run_movement_export(spark: SparkSession, base: str) -> DataFrame:
    from tallyspark.plans.bridges import full_bridges
    return movement_export(full_bridges(Tables(spark, base)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

PLANNING_EXPORT_SQL = """
WITH r AS (SELECT *, CASE WHEN overage_flag = 'Y' THEN 'Overage' ELSE coalesce(product_group, 'Unassigned') END AS pg
           FROM arr_ledger WHERE arr_usd > 0),
g AS (SELECT snapshot_date, customer_id, currency, pg AS product_group, sum(arr_usd) AS arr_usd, sum(arr_local) AS arr_local
      FROM r GROUP BY 1, 2, 3, 4),
e AS (SELECT customer_id, snapshot_date, entity, sum(CAST(arr_usd AS DECIMAL(28,6))) AS s FROM r GROUP BY 1, 2, 3),
d AS (SELECT customer_id, snapshot_date, entity FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id, snapshot_date ORDER BY s DESC, entity) AS rn FROM e)
      WHERE rn = 1),
m AS (SELECT customer_id, snapshot_date, count(DISTINCT currency) > 1 AS multi_currency FROM r GROUP BY 1, 2)
SELECT g.snapshot_date, g.customer_id, g.currency, g.product_group, g.arr_usd, g.arr_local, d.entity, m.multi_currency
FROM g JOIN d ON d.customer_id = g.customer_id AND d.snapshot_date = g.snapshot_date
JOIN m ON m.customer_id = g.customer_id AND m.snapshot_date = g.snapshot_date
"""
