"""Reconciliation: what changed between two versions of the ledger or a bridge.

The "before" version is the ledger as known at a load cut-off (rows with
``loaded_at`` not after it); the "after" version is the ledger now. Both are
computed in one plan from the same scan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.money import MONEY2
from tallyspark.operators.core import null_safe_join
from tallyspark.plans.bridge import customer_movements
from tallyspark.sources.tables import Tables

#: Default load cut-off of the registered reconciliation jobs.
DEFAULT_CUTOFF = _dt.datetime(2025, 6, 30, 0, 0, 0)


def as_known_at(ledger: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    return ledger.where(F.col("loaded_at") <= F.lit(cutoff).cast("timestamp"))


def reconcile(old: DataFrame, new: DataFrame, keys: Sequence[str], measure: str, tol: float = 1.0,
              old_name: str = "old_total", new_name: str = "new_total") -> DataFrame:
    """Keys whose totals differ beyond ``tol`` (a missing side is 0), with ``diff = new - old``."""
    keys = list(keys)
    o = old.groupBy(*keys).agg(F.sum(measure).alias(old_name))
    n = new.groupBy(*keys).agg(F.sum(measure).alias(new_name))
    j = null_safe_join(o, n, keys, "full").fillna(0, [old_name, new_name])
    j = j.withColumn("diff", F.col(new_name) - F.col(old_name))
    return j.where(F.abs("diff") > tol)


def label_variance(before: DataFrame, after: DataFrame) -> DataFrame:
    """Total change per label in two bridge versions."""
    b = before.groupBy("label").agg(F.sum("change_usd").alias("before_usd"))
    a = after.groupBy("label").agg(F.sum("change_usd").alias("after_usd"))
    z = F.lit(0).cast(MONEY2)
    j = b.join(a, "label", "full").select(
        "label", F.coalesce("before_usd", z).cast(MONEY2).alias("before_usd"),
        F.coalesce("after_usd", z).cast(MONEY2).alias("after_usd"))
    return j.withColumn("diff", (F.col("after_usd") - F.col("before_usd")).cast(MONEY2))


def movement_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Differences per customer, period and label between two bridge versions, typed by sign."""
    keys = ["period_date", "customer_id", "currency", "label"]
    b = before.groupBy(*keys).agg(F.sum("change_usd").alias("before_usd"))
    a = after.groupBy(*keys).agg(F.sum("change_usd").alias("after_usd"))
    z = F.lit(0).cast(MONEY2)
    j = null_safe_join(b, a, keys, "full").select(
        *keys, F.coalesce("before_usd", z).cast(MONEY2).alias("before_usd"),
        F.coalesce("after_usd", z).cast(MONEY2).alias("after_usd"))
    j = j.withColumn("diff", (F.col("after_usd") - F.col("before_usd")).cast(MONEY2))
    return j.where(F.col("diff") != 0).withColumn(
        "kind", F.when(F.col("diff") > 0, F.lit("positive")).otherwise(F.lit("negative")))


def run_label_variance(spark: SparkSession, base: str) -> DataFrame:
    ledger = Tables(spark, base).arr_ledger
    return label_variance(customer_movements(as_known_at(ledger, DEFAULT_CUTOFF)), customer_movements(ledger))


def run_movement_diff(spark: SparkSession, base: str) -> DataFrame:
    ledger = Tables(spark, base).arr_ledger
    return movement_diff(customer_movements(as_known_at(ledger, DEFAULT_CUTOFF)), customer_movements(ledger))


def run_reconcile_late_loads(spark: SparkSession, base: str) -> DataFrame:
    ledger = Tables(spark, base).arr_ledger
    out = reconcile(as_known_at(ledger, DEFAULT_CUTOFF), ledger, ["customer_id", "snapshot_date"], "arr_usd")
    return out.select("customer_id", "snapshot_date", "old_total", "new_total", "diff")


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _before_after_sql(classify_sql: str) -> tuple[str, str]:
    before = classify_sql.replace(
        "arr_ledger", "(SELECT * FROM arr_ledger WHERE loaded_at <= TIMESTAMPTZ '2025-06-30 00:00:00+00')")
    return before, classify_sql


def _label_variance_sql() -> str:
    from tallyspark.plans.bridge import CLASSIFY_MOVEMENTS_SQL
    before, after = _before_after_sql(CLASSIFY_MOVEMENTS_SQL)
    return f"""
WITH b AS (SELECT label, sum(change_usd) AS s FROM ({before}) GROUP BY 1),
a AS (SELECT label, sum(change_usd) AS s FROM ({after}) GROUP BY 1)
SELECT coalesce(b.label, a.label) AS label, CAST(coalesce(b.s, 0) AS DECIMAL(18,2)) AS before_usd,
  CAST(coalesce(a.s, 0) AS DECIMAL(18,2)) AS after_usd, CAST(coalesce(a.s, 0) - coalesce(b.s, 0) AS DECIMAL(18,2)) AS diff
FROM b FULL JOIN a ON a.label = b.label
"""


def _movement_diff_sql() -> str:
    from tallyspark.plans.bridge import CLASSIFY_MOVEMENTS_SQL
    before, after = _before_after_sql(CLASSIFY_MOVEMENTS_SQL)
    return f"""
WITH b AS (SELECT period_date, customer_id, currency, label, sum(change_usd) AS s FROM ({before}) GROUP BY ALL),
a AS (SELECT period_date, customer_id, currency, label, sum(change_usd) AS s FROM ({after}) GROUP BY ALL),
j AS (SELECT coalesce(b.period_date, a.period_date) AS period_date, coalesce(b.customer_id, a.customer_id) AS customer_id,
        coalesce(b.currency, a.currency) AS currency, coalesce(b.label, a.label) AS label,
        CAST(coalesce(b.s, 0) AS DECIMAL(18,2)) AS before_usd, CAST(coalesce(a.s, 0) AS DECIMAL(18,2)) AS after_usd
      FROM b FULL JOIN a ON a.period_date = b.period_date AND a.customer_id = b.customer_id
        AND a.currency IS NOT DISTINCT FROM b.currency AND a.label = b.label)
SELECT *, CAST(after_usd - before_usd AS DECIMAL(18,2)) AS diff,
  CASE WHEN after_usd - before_usd > 0 THEN 'positive' ELSE 'negative' END AS kind
FROM j WHERE after_usd <> before_usd
"""


LABEL_VARIANCE_SQL = _label_variance_sql()
MOVEMENT_DIFF_SQL = _movement_diff_sql()

RECONCILE_LATE_LOADS_SQL = """
WITH o AS (SELECT customer_id, snapshot_date, sum(arr_usd) AS s FROM arr_ledger
           WHERE loaded_at <= TIMESTAMPTZ '2025-06-30 00:00:00+00' GROUP BY 1, 2),
n AS (SELECT customer_id, snapshot_date, sum(arr_usd) AS s FROM arr_ledger GROUP BY 1, 2),
j AS (SELECT coalesce(o.customer_id, n.customer_id) AS customer_id, coalesce(o.snapshot_date, n.snapshot_date) AS snapshot_date,
        coalesce(o.s, 0) AS old_total, coalesce(n.s, 0) AS new_total
      FROM o FULL JOIN n ON o.customer_id = n.customer_id AND o.snapshot_date = n.snapshot_date)
SELECT *, new_total - old_total AS diff FROM j WHERE abs(new_total - old_total) > 1
"""
