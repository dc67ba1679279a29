"""Customer months in which revenue jumps or drops and soon returns, and the rules that smooth them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.money import MONEY2, WIDE
from tallyspark.operators.core import not_overage
from tallyspark.session import job_folder
from tallyspark.sources.tables import Tables


def numbered_months(ledger: DataFrame) -> DataFrame:
    """The ledger's month ends with their place in order, ``month``."""
    return ledger.select("snapshot_date").distinct().withColumn(
        "month", F.row_number().over(Window.orderBy("snapshot_date")))  # one row per month of history


def spike_months(ledger: DataFrame, tolerance_pct: int = 5, jump_pct: int = 50, length: int = 3) -> DataFrame:
    """Months whose total is off by over ``jump_pct`` between two months at most ``length`` apart that agree.

    The later of the two may differ by ``tolerance_pct`` from the earlier one, whose
    total is returned as ``level_usd``. Months without rows count as 0.
    """
    months = F.broadcast(numbered_months(ledger))
    totals = ledger.where(not_overage()).groupBy("customer_id", "snapshot_date").agg(
        F.round(F.sum(F.col("arr_usd").cast(WIDE)), 2).cast(MONEY2).alias("usd")).join(months, "snapshot_date")
    history = Window.partitionBy("customer_id").orderBy("month")  # at most one row per month
    until = F.coalesce(F.lead("month").over(history) - 1, F.col("month"))
    every = totals.withColumn("until", until).select("customer_id", "usd", "month", F.explode(F.sequence("month", "until")).alias("at"))
    every = every.select("customer_id", F.col("at").alias("month"),
                         F.when(F.col("at") == F.col("month"), F.col("usd")).otherwise(F.lit(0).cast(MONEY2)).alias("usd"))
    near = {i: F.lag("usd", -i).over(history) for i in range(-length, length + 1)}
    every = every.select("*", *[usd.alias(f"at_{i}") for i, usd in near.items()])

    def off(i: int, start: int, pct: int):
        return F.abs(F.col(f"at_{i}") - F.col(f"at_{start}")) * 100 > F.col(f"at_{start}") * pct

    def fits(start: int, end: int):
        between = [off(i, start, jump_pct) for i in range(start + 1, end)]
        return F.forall(F.array(F.col(f"at_{start}") > 0, ~off(end, start, tolerance_pct), *between), lambda ok: F.coalesce(ok, F.lit(False)))

    levels = [F.when(fits(start, end), F.col(f"at_{start}")) for start in range(-1, -length - 1, -1) for end in range(1, start + length + 2)]
    found = every.withColumn("level_usd", F.coalesce(*levels)).where("level_usd IS NOT NULL").join(months, "month")
    return found.select("customer_id", "snapshot_date", F.col("usd").alias("total_usd"), "level_usd",
                        F.when(F.col("usd") > F.col("level_usd"), "up").otherwise("down").alias("direction"))


def smoothing_rules(spikes: DataFrame, ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """One rule ``smooth`` in the form of ``rules`` for each run of consecutive spikes of a customer.

    ``rule_id`` is a hash of customer and first month, so a later search gives the same run the same id.
    """
    placed = spikes.join(F.broadcast(numbered_months(ledger)), "snapshot_date")
    run = F.col("month") - F.row_number().over(Window.partitionBy("customer_id").orderBy("month"))
    runs = placed.withColumn("run", run).groupBy("customer_id", "run").agg(
        F.min("snapshot_date").alias("date_from"), F.max("snapshot_date").alias("date_to"))
    values = {"rule_id": F.xxhash64("customer_id", "date_from").bitwiseAND(F.lit(2**63 - 1)), "action": F.lit("smooth"),
              "customer_id": F.col("customer_id"), "date_from": F.col("date_from"), "date_to": F.col("date_to"),
              "note": F.lit("spike found in the ledger"), "created_at": F.current_timestamp()}
    return runs.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in rules.schema])


def run_spike_months(spark: SparkSession, base: str) -> DataFrame:
    """Spikes of the ledger, stored together with the rules that smooth them."""
    t, folder = Tables(spark, base), job_folder(spark, "spike_months")
    spike_months(t.arr_ledger).write.parquet(f"{folder}/spikes")
    spikes = spark.read.parquet(f"{folder}/spikes")
    smoothing_rules(spikes, t.arr_ledger, t.ledger_rules).write.parquet(f"{folder}/rules")
    return spikes


# ---------------------------------------------------------------- reference SQL (DuckDB)

SPIKE_MONTHS_SQL = """
WITH d AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS i FROM (SELECT DISTINCT snapshot_date FROM arr_ledger)),
s AS (SELECT customer_id, snapshot_date, round(sum(CAST(arr_usd AS DECIMAL(28,6))), 2) AS usd
      FROM arr_ledger WHERE overage_flag IS DISTINCT FROM 'Y' GROUP BY ALL),
t AS (SELECT c.customer_id, d.i, d.snapshot_date, coalesce(s.usd, 0) AS usd
      FROM (SELECT DISTINCT customer_id FROM s) c CROSS JOIN d LEFT JOIN s ON s.customer_id = c.customer_id AND s.snapshot_date = d.snapshot_date),
p AS (SELECT a.customer_id, a.i AS first, b.i AS last, a.usd AS level
      FROM t a JOIN t b ON b.customer_id = a.customer_id AND b.i BETWEEN a.i + 2 AND a.i + 4
      WHERE a.usd > 0 AND abs(b.usd - a.usd) <= a.usd * 0.05 AND NOT EXISTS (
        SELECT 1 FROM t m WHERE m.customer_id = a.customer_id AND m.i > a.i AND m.i < b.i AND abs(m.usd - a.usd) <= a.usd * 0.5))
SELECT t.customer_id, t.snapshot_date, t.usd AS total_usd, arg_max(p.level, p.first) AS level_usd,
  CASE WHEN t.usd > arg_max(p.level, p.first) THEN 'up' ELSE 'down' END AS direction
FROM t JOIN p ON p.customer_id = t.customer_id AND t.i > p.first AND t.i < p.last GROUP BY t.customer_id, t.snapshot_date, t.usd
"""
