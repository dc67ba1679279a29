"""Reviews of the sales pipeline: its movement from month to month, and renewals against expiring contracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.money import WIDE
from tallyspark.operators.core import pick_by
from tallyspark.plans.billing import RECURRING_LINE_TYPES
from tallyspark.plans.crm import OPEN_EXCLUDED_STAGES, current_opportunities
from tallyspark.sources.tables import Tables


def with_value(opps: DataFrame, rates: DataFrame) -> DataFrame:
    """``opps`` with ``value``: new recurring revenue in USD at the newest constant rate; 0 without a rate."""
    newest = pick_by(rates.where("fx_type = 'cc'"), ["currency"], [F.col("fx_date")], ["fx_rate"])
    rate = F.when(F.col("currency") == "USD", 1.0).otherwise(F.coalesce("fx_rate", F.lit(0.0)))
    return opps.join(F.broadcast(newest), "currency", "left").withColumn(  # one row per currency
        "value", (F.col("new_recurring") * rate).cast(WIDE)).drop("fx_rate")


def utc_month_end(moment: str) -> Column:
    """The last day of the month of a timestamp in UTC, whatever the session's time zone."""
    return F.last_day(F.to_utc_timestamp(moment, F.current_timezone()))


def opportunity_waterfall(opps: DataFrame, rates: DataFrame) -> DataFrame:
    """Value of the open pipeline at each month end, and what was added, won, lost and re-valued since the one before.

    A month changes only opportunities with a new version in it. So each
    opportunity's last version of a month is compared with its last one before,
    and running sums of the changes give the opening and closing values. No
    opportunity is repeated for months in which nothing happened to it.
    """
    last = pick_by(opps.withColumn("month_end", utc_month_end("updated_at")), ["opportunity_id", "month_end"],
                   [F.col("updated_at"), F.col("loaded_at")], ["stage", "currency", "new_recurring"])
    states = with_value(last, rates).withColumn("open", ~F.col("stage").isin(*OPEN_EXCLUDED_STAGES))
    w = Window.partitionBy("opportunity_id").orderBy("month_end")
    moved = states.withColumn("was_open", F.lag("open", 1, False).over(w)).withColumn("old", F.lag("value").over(w))
    total = lambda when, value: F.sum(F.when(when, value).otherwise(F.lit(0).cast(WIDE)))
    months = moved.groupBy("month_end").agg(
        total(F.expr("open AND NOT was_open"), F.col("value")).alias("added"),
        total(F.expr("was_open AND stage = 'Closed Won'"), -F.col("old")).alias("won"),
        total(F.expr("was_open AND stage = 'Closed Lost'"), -F.col("old")).alias("lost"),
        total(F.expr("open AND was_open"), F.col("value") - F.col("old")).alias("changed"))
    span = opps.agg(F.min("updated_at").alias("first"), F.max("updated_at").alias("last")).where("first IS NOT NULL")
    every = F.sequence(F.trunc(utc_month_end("first"), "month"), utc_month_end("last"), F.expr("INTERVAL 1 MONTH"))
    flows = ["added", "won", "lost", "changed"]
    months = span.select(F.explode(F.transform(every, F.last_day)).alias("month_end")).join(months, "month_end", "left").fillna(0, flows)
    so_far = F.sum(sum(map(F.col, flows[1:]), F.col(flows[0]))).over(Window.orderBy("month_end"))  # one row per month of history
    months = months.withColumn("closing", so_far)
    opening = F.col("closing") - sum(map(F.col, flows[1:]), F.col(flows[0]))
    return months.select("month_end", opening.cast("double").alias("opening"),
                         *[F.col(c).cast("double").alias(c) for c in [*flows, "closing"]])


def renewal_coverage(lines: DataFrame, opps: DataFrame, rates: DataFrame) -> DataFrame:
    """ARR of contracts that end in a quarter, per customer, against the customer's renewals that close in it.

    Lines count as of their latest snapshot, unless deleted or terminated.
    ``uncovered_usd`` is what renewals won or still open don't make up for.
    """
    latest = pick_by(lines, ["line_id"], [F.col("snapshot_date"), F.col("loaded_at")],
                     ["is_deleted", "date_termination", "line_type", "end_customer_id", "customer_id", "date_end", "arr_usd_cc"])
    alive = latest.where(~F.col("is_deleted") & F.col("date_termination").isNull() & F.col("line_type").isin(*RECURRING_LINE_TYPES))
    quarter = lambda day: F.trunc(day, "quarter").alias("quarter")
    expiring = alive.groupBy(quarter("date_end"), F.coalesce("end_customer_id", "customer_id").alias("customer_id")).agg(
        F.sum(F.col("arr_usd_cc").cast(WIDE)).alias("expiring_usd")).where("expiring_usd > 0")
    renewals = with_value(current_opportunities(opps).where("is_renewal"), rates)
    found = renewals.groupBy(quarter("close_date"), F.col("account_id").alias("customer_id")).agg(
        F.sum(F.when(F.col("stage") == "Closed Won", F.col("value"))).alias("won_usd"),
        F.sum(F.when(~F.col("stage").isin(*OPEN_EXCLUDED_STAGES), F.col("value"))).alias("open_usd"))
    both = expiring.join(found, ["quarter", "customer_id"], "left").fillna(0, ["won_usd", "open_usd"])
    left = F.greatest(F.col("expiring_usd") - F.col("won_usd") - F.col("open_usd"), F.lit(0))
    return both.withColumn("uncovered_usd", left).select(
        "quarter", "customer_id", *[F.col(c).cast("double").alias(c) for c in ("expiring_usd", "won_usd", "open_usd", "uncovered_usd")])


def run_opportunity_waterfall(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return opportunity_waterfall(t.opportunities, t.fx_rates)


def run_renewal_coverage(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return renewal_coverage(t.contract_lines, t.opportunities, t.fx_rates)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_VALUED_SQL = """
SELECT o.*, o.new_recurring * CASE WHEN o.currency = 'USD' THEN 1 ELSE coalesce(r.rate, 0) END AS value,
  o.stage NOT IN ('Closed Won', 'Closed Lost') AS is_open
FROM opportunities o LEFT JOIN (SELECT currency, arg_max(fx_rate, fx_date) AS rate FROM fx_rates WHERE fx_type = 'cc' GROUP BY 1) r
  ON r.currency = o.currency
"""

OPPORTUNITY_WATERFALL_SQL = f"""
WITH v AS ({_VALUED_SQL}),
m AS (SELECT last_day(CAST(x AS DATE)) AS d, CAST(x AS DATE) + INTERVAL 1 MONTH AS until
      FROM (SELECT unnest(generate_series(date_trunc('month', min(updated_at) AT TIME ZONE 'UTC'),
              date_trunc('month', max(updated_at) AT TIME ZONE 'UTC'), INTERVAL 1 MONTH)) AS x FROM opportunities)),
s AS (SELECT m.d, v.opportunity_id, arg_max(v.value, v.updated_at) AS value, arg_max(v.stage, v.updated_at) AS stage,
        arg_max(v.is_open, v.updated_at) AS is_open
      FROM m JOIN v ON v.updated_at AT TIME ZONE 'UTC' < m.until GROUP BY ALL),
p AS (SELECT s.*, coalesce(b.is_open, false) AS was_open, coalesce(b.value, 0) AS old
      FROM s LEFT JOIN s b ON b.opportunity_id = s.opportunity_id AND b.d = last_day(s.d - INTERVAL 1 MONTH))
SELECT d AS month_end, coalesce(sum(old) FILTER (was_open), 0) AS opening,
  coalesce(sum(value) FILTER (is_open AND NOT was_open), 0) AS added,
  coalesce(sum(-old) FILTER (was_open AND stage = 'Closed Won'), 0) AS won,
  coalesce(sum(-old) FILTER (was_open AND stage = 'Closed Lost'), 0) AS lost,
  coalesce(sum(value - old) FILTER (is_open AND was_open), 0) AS changed,
  coalesce(sum(value) FILTER (is_open), 0) AS closing
FROM p GROUP BY d
"""

RENEWAL_COVERAGE_SQL = f"""
WITH l AS (SELECT DISTINCT ON (line_id) * FROM contract_lines ORDER BY line_id, snapshot_date DESC, loaded_at DESC),
e AS (SELECT CAST(date_trunc('quarter', date_end) AS DATE) AS quarter, coalesce(end_customer_id, customer_id) AS customer_id,
        sum(CAST(arr_usd_cc AS DECIMAL(28,6))) AS usd
      FROM l WHERE NOT is_deleted AND date_termination IS NULL
        AND line_type IN ('Recurring', 'Recurring Overage', 'Recurring Support', 'Recurring Hosting')
      GROUP BY ALL HAVING sum(CAST(arr_usd_cc AS DECIMAL(28,6))) > 0),
o AS (SELECT DISTINCT ON (opportunity_id) * FROM ({_VALUED_SQL}) ORDER BY opportunity_id, updated_at DESC, loaded_at DESC),
r AS (SELECT CAST(date_trunc('quarter', close_date) AS DATE) AS quarter, account_id,
        coalesce(sum(value) FILTER (stage = 'Closed Won'), 0) AS won, coalesce(sum(value) FILTER (is_open), 0) AS still_open
      FROM o WHERE is_renewal GROUP BY ALL)
SELECT e.quarter, e.customer_id, CAST(e.usd AS DOUBLE) AS expiring_usd, coalesce(r.won, 0) AS won_usd,
  coalesce(r.still_open, 0) AS open_usd,
  greatest(CAST(e.usd AS DOUBLE) - coalesce(r.won, 0) - coalesce(r.still_open, 0), 0) AS uncovered_usd
FROM e LEFT JOIN r ON r.quarter = e.quarter AND r.account_id = e.customer_id
"""
