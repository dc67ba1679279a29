"""Retention: how much of a year-old customer base is left, and what became of churned customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.money import MONEY2, WIDE
from tallyspark.operators.core import not_overage, null_safe_join
from tallyspark.plans import bridge as B
from tallyspark.sources.tables import Tables

#: Days away up to which a return counts as short term, and below which it counts at all.
SHORT_TERM_DAYS, LONG_TERM_DAYS = 90, 186


def customer_months(ledger: DataFrame) -> DataFrame:
    """Non-overage ARR of each customer and month end over all currencies, and the segment that holds most of it."""
    by_segment = ledger.where(not_overage()).groupBy("customer_id", "snapshot_date", "segment").agg(
        F.sum(F.col("arr_usd").cast(WIDE)).alias("usd"))
    total = F.greatest(F.round(F.sum("usd"), 2), F.lit(0)).cast(MONEY2)
    return by_segment.groupBy("customer_id", "snapshot_date").agg(
        total.alias("usd"), F.min(F.struct(-F.col("usd"), "segment"))["segment"].alias("segment"))


def revenue_retention(ledger: DataFrame, months: int = 12) -> DataFrame:
    """Per month end and segment: what the customers of ``months`` earlier paid then and pay now.

    Only customers with ARR at the earlier month end count, under their segment
    of that time. Net retention compares their totals; gross retention counts no
    customer above its earlier total. Month ends without an earlier counterpart
    in the ledger have no row.
    """
    totals = customer_months(ledger).where("usd > 0")
    now = totals.select("customer_id", "snapshot_date", F.col("usd").alias("now_usd"))
    base = totals.select("customer_id", F.last_day(F.add_months("snapshot_date", months)).alias("snapshot_date"), "segment", "usd")
    known = F.broadcast(ledger.select("snapshot_date").distinct())  # one row per month of history
    both = base.join(known, "snapshot_date", "left_semi").join(now, ["customer_id", "snapshot_date"], "left").fillna(0, ["now_usd"])
    sums = both.groupBy("snapshot_date", "segment").agg(
        F.count("*").alias("base_customers"), F.count_if(F.col("now_usd") > 0).alias("kept_customers"),
        F.sum("usd").cast("double").alias("base_usd"), F.sum("now_usd").cast("double").alias("current_usd"),
        F.sum(F.least("usd", "now_usd")).cast("double").alias("_kept_usd"))
    return sums.withColumn("net_retention", F.col("current_usd") / F.col("base_usd")).withColumn(
        "gross_retention", F.col("_kept_usd") / F.col("base_usd")).drop("_kept_usd")


def churn_outcomes(ledger: DataFrame) -> DataFrame:
    """Each churned customer and currency with its return, if any, and the ARR that came back.

    The return is the first later month end with ARR. It counts as short- or
    long-term win-back by the days since one month after the last month with
    ARR; later returns leave the customer lost.
    """
    key = list(B.CUSTOMER_KEY)
    churned = B.customer_movements(ledger).where("label = 'Churn'")
    in_order = Window.partitionBy(*key).orderBy("snapshot_date")
    paying = B.monthly_totals(ledger).where("total_usd > 0").select(  # the next month with ARR of each month with ARR
        *key, F.col("snapshot_date").alias("prior_date"), F.lead("snapshot_date").over(in_order).alias("return_date"),
        F.lead("total_usd").over(in_order).alias("_back"))
    out = null_safe_join(churned, paying, [*key, "prior_date"], "left")
    days = F.datediff("return_date", F.add_months("prior_date", 1))
    outcome = (F.when(days <= SHORT_TERM_DAYS, "Winback ST").when(days < LONG_TERM_DAYS, "Winback LT").otherwise("Lost"))
    back = F.when(days < LONG_TERM_DAYS, F.least("prior_usd", "_back")).otherwise(F.lit(0))
    return out.select(F.col("period_date").alias("churn_date"), *key, F.col("prior_usd").alias("lost_usd"), "return_date",
                      days.alias("days_away"), outcome.alias("outcome"), back.cast(MONEY2).alias("recovered_usd"))


def run_revenue_retention(spark: SparkSession, base: str) -> DataFrame:
    return revenue_retention(Tables(spark, base).arr_ledger)


def run_churn_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return churn_outcomes(Tables(spark, base).arr_ledger)


# ---------------------------------------------------------------- reference SQL (DuckDB)

REVENUE_RETENTION_SQL = """
WITH s AS (SELECT customer_id, snapshot_date, segment, sum(CAST(arr_usd AS DECIMAL(28,6))) AS usd
           FROM arr_ledger WHERE overage_flag IS DISTINCT FROM 'Y' GROUP BY ALL),
t AS (SELECT customer_id, snapshot_date, greatest(round(sum(usd), 2), 0) AS usd FROM s GROUP BY ALL),
g AS (SELECT DISTINCT ON (customer_id, snapshot_date) * FROM s ORDER BY customer_id, snapshot_date, usd DESC, segment),
d AS (SELECT DISTINCT snapshot_date AS d, last_day(snapshot_date - INTERVAL 12 MONTH) AS b FROM arr_ledger),
j AS (SELECT d.d, g.segment, t.usd AS old,
        coalesce((SELECT n.usd FROM t n WHERE n.customer_id = t.customer_id AND n.snapshot_date = d.d), 0) AS new
      FROM d JOIN t ON t.snapshot_date = d.b AND t.usd > 0
      JOIN g ON g.customer_id = t.customer_id AND g.snapshot_date = t.snapshot_date)
SELECT d AS snapshot_date, segment, count(*) AS base_customers, count(*) FILTER (new > 0) AS kept_customers,
  CAST(sum(old) AS DOUBLE) AS base_usd, CAST(sum(new) AS DOUBLE) AS current_usd,
  CAST(sum(new) AS DOUBLE) / CAST(sum(old) AS DOUBLE) AS net_retention,
  CAST(sum(least(old, new)) AS DOUBLE) / CAST(sum(old) AS DOUBLE) AS gross_retention
FROM j GROUP BY ALL
"""

CHURN_OUTCOMES_SQL = f"""
WITH c AS (SELECT *, last_day(period_date - INTERVAL 1 MONTH) AS prior_date FROM ({B.CLASSIFY_MOVEMENTS_SQL}) WHERE label = 'Churn'),
t AS (SELECT customer_id, currency, snapshot_date, round(sum(CAST(arr_usd AS DECIMAL(28,6))), 2) AS usd
      FROM arr_ledger WHERE overage_flag IS DISTINCT FROM 'Y' GROUP BY ALL HAVING round(sum(CAST(arr_usd AS DECIMAL(28,6))), 2) > 0),
r AS (SELECT c.period_date, c.customer_id, c.currency, c.prior_usd, c.prior_date,
        min(t.snapshot_date) AS back, arg_min(t.usd, t.snapshot_date) AS usd
      FROM c LEFT JOIN t ON t.customer_id = c.customer_id AND t.currency IS NOT DISTINCT FROM c.currency
        AND t.snapshot_date > c.period_date GROUP BY ALL),
d AS (SELECT *, date_diff('day', CAST(prior_date + INTERVAL 1 MONTH AS DATE), back) AS days FROM r)
SELECT period_date AS churn_date, customer_id, currency, prior_usd AS lost_usd, back AS return_date, days AS days_away,
  CASE WHEN days <= 90 THEN 'Winback ST' WHEN days < 186 THEN 'Winback LT' ELSE 'Lost' END AS outcome,
  CASE WHEN days < 186 THEN least(prior_usd, usd) ELSE 0 END AS recovered_usd
FROM d
"""
