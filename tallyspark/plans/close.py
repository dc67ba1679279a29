"""The month close: bridges, exports and a frozen version of all of them in one run.

Every table is built and stored once; exports and tie-outs read the bridges from there. All tables become visible
together, see ``sources.sinks.commit_tables``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.money import WIDE
from tallyspark.operators.core import not_overage
from tallyspark.plans import bridge as B
from tallyspark.plans.bridges import full_bridges
from tallyspark.plans.exports import customer_metadata, movement_export, planning_export
from tallyspark.session import job_folder
from tallyspark.sources.sinks import commit_tables
from tallyspark.sources.tables import Tables

#: Largest difference in dollars between the ledger's change and a bridge's.
TIE_TOLERANCE = 1
GRAINS = ("customer", "group", "solution")
DEFAULT_TAG = "month_close"


def close_month(t: Tables, root: str, tag: str) -> dict[str, DataFrame]:
    """Store the ledger, its bridges and the planning exports under ``root`` as version ``tag``, and return them."""
    bridges = full_bridges(t)
    return commit_tables(t.spark, root, tag, {
        "arr_ledger": t.arr_ledger, **{f"{grain}_bridge": bridges[grain] for grain in GRAINS},
        "ending_arr": planning_export(t.arr_ledger),
        "customer_metadata": lambda stored: customer_metadata(stored["ending_arr"], t.arr_ledger, t.accounts),
        "movements": lambda stored: movement_export({grain: stored[f"{grain}_bridge"] for grain in GRAINS})})


def close_report(version: dict[str, DataFrame]) -> DataFrame:
    """Per period, the change in the ledger and in each bridge, whether they tie, and the exported ARR at its end.

    Overage rows count only in the export. Each table is summed by date first, so only a row per month is joined.
    """
    ledger = version["arr_ledger"]
    usd = F.sum(F.col("arr_usd").cast(WIDE))
    months = ledger.where(not_overage()).groupBy("snapshot_date").agg(usd.alias("usd"))
    out = B.month_calendar(ledger).select("prior_date", "period_date")
    for date, name in (("period_date", "now"), ("prior_date", "before")):
        out = out.join(months.select(F.col("snapshot_date").alias(date), F.col("usd").alias(name)), date, "left")
    for grain in GRAINS:
        out = out.join(version[f"{grain}_bridge"].groupBy("period_date").agg(F.sum("change_usd").alias(grain)), "period_date", "left")
    exported = version["ending_arr"].groupBy(F.col("snapshot_date").alias("period_date")).agg(usd.alias("exported"))
    out = out.join(exported, "period_date", "left").fillna(0)
    change = F.col("now") - F.col("before")
    tied = [F.abs(F.col(grain) - change) <= TIE_TOLERANCE for grain in GRAINS]
    return out.select("period_date", change.cast("double").alias("ledger_change"),
                      *[F.col(grain).cast("double").alias(f"{grain}_change") for grain in GRAINS],
                      (tied[0] & tied[1] & tied[2]).alias("tied"), F.col("exported").cast("double").alias("export_usd"))


def run_monthly_close(spark: SparkSession, base: str) -> DataFrame:
    return close_report(close_month(Tables(spark, base), job_folder(spark, "closes"), DEFAULT_TAG))
