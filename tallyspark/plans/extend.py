"""Stored bridges brought up to date after a load.

Every stage of a bridge stays within one customer. So only customers with new rows in months that are
already covered are built anew. For all others, new months are added at the end: that takes the ledger rows
of those months and the one before, and the stored movements that the new ones may answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.money import MONEY2
from tallyspark.operators.core import not_overage, null_safe_join
from tallyspark.plans import bridge as B
from tallyspark.plans.bridges import CUSTOMER_SCOPE, _checkpoint, full_bridges
from tallyspark.session import job_folder
from tallyspark.sources.sinks import commit_tables, read_version
from tallyspark.sources.tables import Tables

#: Days of stored movements that new ones look back on: 186 for answers, and two months more for the balances before a win-back.
LOOK_BACK = 250
VERSION = "current"


def extended(t: Tables, stored: dict[str, DataFrame], cutoff) -> dict[str, DataFrame]:
    """The ``stored`` bridges, built from ledger rows with ``loaded_at`` before ``cutoff``, for all of the ledger's rows.

    The result equals a full rebuild. If the load brings a month that lies before or between stored ones,
    every customer's periods change, and it is one.
    """
    ledger = t.arr_ledger
    calendar = _checkpoint(B.month_calendar(ledger))
    known = stored["customer"].select("period_date").distinct()
    last = known.agg(F.max("period_date")).first()[0]
    if last is None or not calendar.where(F.col("period_date") <= last).join(known, "period_date", "left_anti").isEmpty():
        return full_bridges(t)
    late = _checkpoint(ledger.where((F.col("loaded_at") >= cutoff) & (F.col("snapshot_date") <= last)).select("customer_id").distinct())
    kept = {grain: rows.join(late, "customer_id", "left_anti") for grain, rows in stored.items()}
    parts = [kept, full_bridges(t, ledger.join(late, "customer_id", "left_semi"), calendar)]
    months = calendar.where(F.col("period_date") > last)
    if not months.isEmpty():
        recent = {grain: _checkpoint(rows.where(F.datediff(F.lit(last), "period_date") < LOOK_BACK)) for grain, rows in kept.items()}
        rows = ledger.where(F.col("snapshot_date") >= last).join(late, "customer_id", "left_anti")
        parts.append(full_bridges(t, rows, months, recent))
    out = parts[0]
    for part in parts[1:]:
        out = {grain: rows.unionByName(part[grain]) for grain, rows in out.items()}
    return out


def changed_periods(ledger: DataFrame, cutoff) -> DataFrame:
    """Customer periods with rows loaded from ``cutoff`` on, with their change as it was stored and as it is now."""
    calendar = B.month_calendar(ledger)
    ends = F.explode(F.array("snapshot_date", F.last_day(F.add_months("snapshot_date", 1)))).alias("period_date")
    touched = ledger.where(not_overage() & (F.col("loaded_at") >= cutoff)).select(ends, "customer_id", "currency").distinct()
    now = null_safe_join(B.period_delta(ledger, (), calendar), touched, CUSTOMER_SCOPE, "left_semi")
    old = B.period_delta(ledger.where(F.col("loaded_at") < cutoff), (), calendar).select(
        *CUSTOMER_SCOPE, F.col("change_usd").alias("stored_change_usd"))
    return null_safe_join(now, old, CUSTOMER_SCOPE, "left").select(
        *CUSTOMER_SCOPE, F.coalesce("stored_change_usd", F.lit(0)).cast(MONEY2).alias("stored_change_usd"), "change_usd")


def run_extend_bridges(spark: SparkSession, base: str) -> DataFrame:
    """Store the bridges as known when the latest month ended, extend them by what was loaded since, and return what changed."""
    t, root = Tables(spark, base), job_folder(spark, "extended_bridges")
    cutoff = F.lit(t.arr_ledger.agg(F.max("snapshot_date")).first()[0]).cast("timestamp")
    commit_tables(spark, root, VERSION, full_bridges(t, t.arr_ledger.where(F.col("loaded_at") < cutoff)))
    commit_tables(spark, root, VERSION, extended(t, read_version(spark, root, VERSION), cutoff))
    return changed_periods(t.arr_ledger, cutoff)


CHANGED_PERIODS_SQL = f"""
WITH c AS (SELECT CAST(max(snapshot_date) AS TIMESTAMP) AS cutoff FROM arr_ledger),
cal AS ({B._CALENDAR_SQL}),
l AS (SELECT period_date, customer_id, currency, loaded_at >= cutoff AS late,
        CAST(arr_usd AS DECIMAL(28,6)) AS usd, snapshot_date = period_date AS cur
      FROM arr_ledger JOIN cal ON snapshot_date IN (period_date, prior_date), c WHERE overage_flag IS DISTINCT FROM 'Y')
SELECT period_date, customer_id, currency,
  round(coalesce(sum(CASE WHEN NOT late AND cur THEN usd END), 0), 2) - round(coalesce(sum(CASE WHEN NOT late AND NOT cur THEN usd END), 0), 2) AS stored_change_usd,
  round(coalesce(sum(CASE WHEN cur THEN usd END), 0), 2) - round(coalesce(sum(CASE WHEN NOT cur THEN usd END), 0), 2) AS change_usd
FROM l GROUP BY ALL HAVING bool_or(late)
"""
