"""How far customers have moved from legacy products to their successors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.money import MONEY2, WIDE
from tallyspark.operators.core import broadcast_if_small, not_overage
from tallyspark.plans.migration import _norm
from tallyspark.sources.tables import Tables


def product_roles(catalog: DataFrame, pathways: DataFrame) -> DataFrame:
    """For each SKU key, the legacy products that it belongs to (``legacy``) or succeeds (``successor``); it can do both."""
    moves = pathways.select(_norm("source").alias("legacy_product"), _norm("target").alias("target"))
    sku = _norm("sku").alias("sku_key")
    old = catalog.select(sku, _norm("migration_from").alias("legacy_product")).join(moves.select("legacy_product"), "legacy_product", "left_semi")
    new = catalog.select(sku, _norm("migration_to").alias("target")).join(moves, "target").select("sku_key", "legacy_product")
    both = old.withColumn("legacy", F.lit(True)).unionByName(new.withColumn("legacy", F.lit(False)))
    return both.groupBy("sku_key", "legacy_product").agg(
        F.bool_or("legacy").alias("legacy"), F.bool_or(~F.col("legacy")).alias("successor"))


def migration_progress(ledger: DataFrame, catalog: DataFrame, pathways: DataFrame) -> DataFrame:
    """Per month end and legacy product, how many of its customers so far remain, moved to a successor, or are lost.

    A customer joins the base in its first month with ARR in the product and stays
    in it. The lost are what the base holds beyond those with ARR, so no row is made for months without any.
    """
    roles = broadcast_if_small(product_roles(catalog, pathways))
    part = lambda role: F.round(F.sum(F.when(F.col(role), F.col("arr_usd").cast(WIDE))), 2).cast(MONEY2).alias(role)
    amounts = ledger.where(not_overage()).withColumn("sku_key", _norm("sku")).join(roles, "sku_key") \
        .groupBy("legacy_product", "customer_id", "snapshot_date").agg(part("legacy"), part("successor"))
    joined = F.min(F.when(F.col("legacy") > 0, F.col("snapshot_date"))).over(Window.partitionBy("legacy_product", "customer_id"))
    based = amounts.withColumn("joined", joined).where("snapshot_date >= joined")
    remains, moved = F.coalesce(F.col("legacy") > 0, F.lit(False)), F.col("successor") > 0
    counts = based.groupBy("legacy_product", "snapshot_date").agg(
        F.count_if(F.col("snapshot_date") == F.col("joined")).alias("new"), F.count_if(remains).alias("remaining_customers"),
        F.count_if(~remains & moved).alias("moved_customers"), F.sum(F.when(remains, F.col("legacy"))).alias("remaining_usd"),
        F.sum(F.when(~remains & moved, F.col("successor"))).alias("moved_usd")).checkpoint()
    months = ledger.select("snapshot_date").distinct()  # with the products, one row per month and product of the calendar
    grid = counts.groupBy("legacy_product").agg(F.min("snapshot_date").alias("first")).join(
        F.broadcast(months), F.col("snapshot_date") >= F.col("first")).drop("first")
    whole = grid.join(counts, ["legacy_product", "snapshot_date"], "left").fillna(0)
    base = F.sum("new").over(Window.partitionBy("legacy_product").orderBy("snapshot_date"))
    return whole.withColumn("base_customers", base).select(
        "snapshot_date", "legacy_product", "base_customers", "remaining_customers", "moved_customers",
        (F.col("base_customers") - F.col("remaining_customers") - F.col("moved_customers")).alias("lost_customers"),
        *[F.col(c).cast(MONEY2).alias(c) for c in ("remaining_usd", "moved_usd")])


def run_migration_progress(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return migration_progress(t.arr_ledger, t.sku_catalog, t.pathways)


# ---------------------------------------------------------------- reference SQL (DuckDB)

MIGRATION_PROGRESS_SQL = """
WITH w AS (SELECT DISTINCT lower(trim(source)) AS product, lower(trim(target)) AS target FROM pathways),
l AS (SELECT customer_id, snapshot_date, lower(trim(sku)) AS k, CAST(arr_usd AS DECIMAL(28,6)) AS usd
      FROM arr_ledger WHERE overage_flag IS DISTINCT FROM 'Y'),
o AS (SELECT p.product, l.customer_id, l.snapshot_date, round(sum(l.usd), 2) AS usd
      FROM (SELECT DISTINCT product FROM w) p JOIN l ON EXISTS (
        SELECT 1 FROM sku_catalog c WHERE lower(trim(c.sku)) = l.k AND lower(trim(c.migration_from)) = p.product) GROUP BY ALL),
n AS (SELECT p.product, l.customer_id, l.snapshot_date, round(sum(l.usd), 2) AS usd
      FROM (SELECT DISTINCT product FROM w) p JOIN l ON EXISTS (
        SELECT 1 FROM sku_catalog c JOIN w ON w.target = lower(trim(c.migration_to))
        WHERE lower(trim(c.sku)) = l.k AND w.product = p.product) GROUP BY ALL),
b AS (SELECT product, customer_id, min(snapshot_date) AS since FROM o WHERE usd > 0 GROUP BY ALL),
s AS (SELECT d.snapshot_date, b.product, coalesce(o.usd, 0) AS old, coalesce(n.usd, 0) AS new
      FROM b JOIN (SELECT DISTINCT snapshot_date FROM arr_ledger) d ON d.snapshot_date >= b.since
      LEFT JOIN o ON o.product = b.product AND o.customer_id = b.customer_id AND o.snapshot_date = d.snapshot_date
      LEFT JOIN n ON n.product = b.product AND n.customer_id = b.customer_id AND n.snapshot_date = d.snapshot_date)
SELECT snapshot_date, product AS legacy_product, count(*) AS base_customers, count(*) FILTER (old > 0) AS remaining_customers,
  count(*) FILTER (old <= 0 AND new > 0) AS moved_customers, count(*) FILTER (old <= 0 AND new <= 0) AS lost_customers,
  coalesce(sum(old) FILTER (old > 0), 0) AS remaining_usd, coalesce(sum(new) FILTER (old <= 0 AND new > 0), 0) AS moved_usd
FROM s GROUP BY ALL
"""
