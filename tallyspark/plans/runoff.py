"""How signed revenue runs off when nothing is renewed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.money import WIDE
from tallyspark.operators.core import pick_by
from tallyspark.plans.billing import RECURRING_LINE_TYPES, _active_full, line_months
from tallyspark.sources.tables import Tables


def interval_values(intervals: DataFrame, months: DataFrame) -> DataFrame:
    """Annual local value of each line at each of ``months`` (one column, ``month_end``) that a price interval covers.

    Of several intervals, the one that starts last counts. Intervals of no length have the value 0.
    """
    span = F.datediff("date_end", "date_start")
    valid = intervals.where((F.col("status") == "Active") & ~F.col("deleted")).withColumn(
        "annual", F.when(span == 0, 0.0).otherwise(F.col("interval_value") / span * 365))
    covered = valid.join(F.broadcast(months), F.col("month_end").between(F.col("date_start"), F.col("date_end")))  # months of the calendar
    return pick_by(covered, ["line_id", "month_end"], [F.col("date_start"), F.col("interval_value"), F.col("date_end")], ["annual"])


def contracted_arr(lines: DataFrame, intervals: DataFrame, rates: DataFrame, ahead: int = 12) -> DataFrame:
    """For every month end, ARR in USD that its active recurring lines still hold then and in the next ``ahead`` months.

    A line holds until its end or termination, as known at the month end, and
    while a price interval covers it. Amounts are at the newest constant rate; currencies without one count 0.
    """
    months_on = lambda first: F.transform(F.sequence(F.lit(0), F.lit(ahead)), lambda i: F.last_day(F.add_months(first, i)))
    active = _active_full(lines, intervals).where(F.col("line_type").isin(*RECURRING_LINE_TYPES))
    held = active.select(F.col("month_end").alias("as_of"), "line_id", "currency", "date_end", "date_termination",
                         F.explode(months_on("month_end")).alias("month_end")) \
        .where("date_end >= month_end AND (date_termination IS NULL OR date_termination > month_end)")
    calendar = line_months(lines).select(F.explode(months_on("month_end")).alias("month_end")).distinct()
    newest = pick_by(rates.where("fx_type = 'cc'"), ["currency"], [F.col("fx_date")], ["fx_rate"])
    rate = F.when(F.col("currency") == "USD", 1.0).otherwise(F.coalesce("fx_rate", F.lit(0.0)))
    valued = held.join(interval_values(intervals, calendar), ["line_id", "month_end"]).join(F.broadcast(newest), "currency", "left")
    sums = valued.groupBy("as_of", "month_end").agg(F.count("*").alias("lines"), F.sum((F.col("annual") * rate).cast(WIDE)).alias("usd"))
    # every active line counts at its own month end, so each as_of has at least one sum
    known = sums.groupBy("as_of").agg(F.map_from_entries(F.collect_list(F.struct("month_end", F.struct("lines", "usd")))).alias("sums"))
    return known.select("as_of", "sums", F.explode(months_on("as_of")).alias("month_end")).select(
        "as_of", "month_end", F.coalesce(F.col("sums")[F.col("month_end")]["lines"], F.lit(0)).alias("lines"),
        F.coalesce(F.col("sums")[F.col("month_end")]["usd"].cast("double"), F.lit(0.0)).alias("contracted_usd"))


def run_contracted_arr(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return contracted_arr(t.contract_lines, t.price_intervals, t.fx_rates)


# ---------------------------------------------------------------- reference SQL (DuckDB)

CONTRACTED_ARR_SQL = """
WITH s AS (SELECT last_day(snapshot_date) AS as_of, max(snapshot_date) AS snapshot_date FROM contract_lines GROUP BY 1),
a AS (SELECT DISTINCT ON (s.as_of, c.line_id) s.as_of, c.*
      FROM contract_lines c JOIN s USING (snapshot_date) JOIN price_intervals p ON p.line_id = c.line_id AND p.status = 'Active'
        AND NOT p.deleted AND s.as_of BETWEEN p.date_start AND p.date_end
      WHERE NOT c.is_deleted AND c.status = 'Active' AND s.as_of BETWEEN c.date_start AND c.date_end
        AND (c.date_termination IS NULL OR c.date_termination > s.as_of)
      ORDER BY s.as_of, c.line_id, p.date_start DESC, p.interval_value DESC, c.customer_id DESC),
m AS (SELECT a.as_of, last_day(CAST(a.as_of + to_months(CAST(i AS INTEGER)) AS DATE)) AS month_end, a.line_id, a.currency, a.date_end, a.date_termination
      FROM a, range(13) r(i) WHERE line_type IN ('Recurring', 'Recurring Overage', 'Recurring Support', 'Recurring Hosting')),
v AS (SELECT DISTINCT ON (m.as_of, m.month_end, m.line_id) m.as_of, m.month_end, m.currency,
        CASE WHEN p.date_end = p.date_start THEN 0 ELSE p.interval_value / (p.date_end - p.date_start) * 365 END AS annual
      FROM m JOIN price_intervals p ON p.line_id = m.line_id AND p.status = 'Active' AND NOT p.deleted
        AND m.month_end BETWEEN p.date_start AND p.date_end
      WHERE m.date_end >= m.month_end AND (m.date_termination IS NULL OR m.date_termination > m.month_end)
      ORDER BY m.as_of, m.month_end, m.line_id, p.date_start DESC, p.interval_value DESC, p.date_end DESC),
r AS (SELECT currency, arg_max(fx_rate, fx_date) AS rate FROM fx_rates WHERE fx_type = 'cc' GROUP BY 1),
t AS (SELECT v.as_of, v.month_end, count(*) AS lines, sum(v.annual * CASE WHEN v.currency = 'USD' THEN 1 ELSE coalesce(r.rate, 0) END) AS usd
      FROM v LEFT JOIN r ON r.currency = v.currency GROUP BY ALL)
SELECT g.as_of, g.month_end, coalesce(t.lines, 0) AS lines, coalesce(t.usd, 0) AS contracted_usd
FROM (SELECT DISTINCT as_of, month_end FROM m) g LEFT JOIN t USING (as_of, month_end)
"""
