"""Ending-ARR restatement: history rewritten so answered movements vanish.

When a loss is later won back (or a gain later reversed) within about six months,
the bridge shows churn followed by regrowth. Restatement pairs each answering
movement with its origin (a *marker*: customer, currency, interval, delta), adds
the delta to the ledger inside the interval, spread over the month's rows by
their share, and fills empty months between a churn and its win-back with the
last rows before the churn. Rebuilding the bridges on the restated ledger then
shows neither the loss nor the regrowth.

Intervals are at most six months long, so exploding them into months is bounded
per marker; every join is on customer and month after aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.money import WIDE
from tallyspark.operators.core import not_overage, null_safe_join
from tallyspark.plans.reversals import MATCH_DAYS
from tallyspark.sources.tables import Tables

#: Answering label -> the label of the movement it answers.
MARKER_ORIGINS = {
    "Winback": "Churn",
    "Win back Downgrade": "Downgrade",
    "Win back Downsell": "Downsell",
    "Price Uplift Reversal": "Price Uplift",
    "Up Sell Reversal": "Up Sell",
    "Cross-sell Reversal": "Cross-sell",
}
#: Markers that change the ledger's totals. A Winback follows months without any rows; ``fill_winback_gaps`` fills those.
LEDGER_MARKERS = "marker_label <> 'Winback'"
#: At product grain a product's loss is a Downsell when the customer keeps other
#: products, so a win-back answers either.
PRODUCT_MARKER_ORIGINS = {
    "Winback": ("Churn", "Downsell"),
    "Win back Downgrade": ("Downgrade",),
    "Win back Downsell": ("Downsell",),
    "Price Uplift Reversal": ("Price Uplift",),
    "Up Sell Reversal": ("Up Sell",),
    "Cross-sell Reversal": ("Cross-sell",),
}


def month_sequence(start, end) -> F.Column:
    """Month ends from the month of ``start`` to the month of ``end``."""
    return F.transform(F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("interval 1 month")),
                       lambda d: F.last_day(d))


# ---------------------------------------------------------------- R1: markers

def reversal_markers(bridge: DataFrame, keys=("customer_id", "currency"), days: int = MATCH_DAYS) -> DataFrame:
    """Each answering movement paired with the key's nearest earlier origin less than ``days`` before."""
    keys = list(keys)
    b = bridge.where(F.col("change_usd") != 0)
    w = Window.partitionBy(*keys).orderBy(F.unix_date("period_date")).rangeBetween(1 - days, -1)
    cols = []
    for answer, origin in MARKER_ORIGINS.items():
        found = F.last(F.when(F.col("label") == origin, F.col("period_date")), ignorenulls=True).over(w)
        cols.append(F.when(F.col("label") == answer, found))
    b = b.withColumn("origin_date", F.coalesce(*cols))
    m = b.where(F.col("origin_date").isNotNull() & (F.col("period_date") > F.col("origin_date"))
                & (F.datediff("period_date", "origin_date") < days))
    origin_label = F.create_map(*[F.lit(x) for kv in MARKER_ORIGINS.items() for x in kv])[F.col("label")]
    m = m.select(*keys, F.col("label").alias("marker_label"), origin_label.alias("origin_label"), "origin_date",
                 F.col("period_date").alias("reversal_date"), F.col("change_usd").alias("delta_usd"),
                 F.col("change_local").alias("delta_local"))
    first = Window.partitionBy(*keys, "origin_label", "origin_date").orderBy("reversal_date", "marker_label")
    m = m.withColumn("_rn", F.row_number().over(first)).where("_rn = 1").drop("_rn")
    return m.withColumn("interval_start", F.col("origin_date")) \
        .withColumn("interval_end", F.last_day(F.add_months("reversal_date", -1)))


# ---------------------------------------------------------------- R3: restate

def restate(ledger: DataFrame, markers: DataFrame, keys: Sequence[str] = ("customer_id", "currency")) -> DataFrame:
    """Ledger rows with marker deltas added to their month's total, spread by row share.

    Returns every ledger row with ``arr_usd_new`` and ``arr_local_new`` (3 places) and an
    ``audit_note``, which is null where no marker covers the month or its total is 0; overlapping markers add up.
    ``keys`` are the markers' keys; adding a product column confines each delta to that product.
    """
    keys = list(keys)
    months = markers.select(*keys,
                            F.explode(month_sequence("interval_start", "interval_end")).alias("snapshot_date"),
                            "delta_usd", "delta_local", "marker_label", "origin_date")
    deltas = months.groupBy(*keys, "snapshot_date").agg(
        F.sum("delta_usd").alias("_delta_usd"), F.sum("delta_local").alias("_delta_local"),
        F.concat_ws("; ", F.sort_array(F.collect_set(
            F.concat(F.col("marker_label"), F.lit(" from "), F.col("origin_date").cast("string"))))).alias("_why"))
    # only covered months are summed, and a row per month is joined back
    covered = null_safe_join(ledger.select(*keys, "snapshot_date", "arr_usd", "arr_local"), deltas.select(*keys, "snapshot_date"),
                             [*keys, "snapshot_date"], "left_semi")
    totals = covered.groupBy(*keys, "snapshot_date").agg(*[F.sum(F.col(f"arr_{c}").cast(WIDE)).alias(f"_total_{c}") for c in ("usd", "local")])
    changes = null_safe_join(deltas, totals.where("_total_usd <> 0"), [*keys, "snapshot_date"])
    rows = null_safe_join(ledger, changes, [*keys, "snapshot_date"], "left")

    def moved(c: str) -> F.Column:
        own, total = F.col(f"arr_{c}").cast("double"), F.col(f"_total_{c}").cast("double")
        new = F.round(own / total * (total + F.col(f"_delta_{c}").cast("double")), 3)
        return F.when(F.coalesce(F.col(f"_total_{c}") != 0, F.lit(False)), new).otherwise(F.col(f"arr_{c}")).alias(f"arr_{c}_new")

    return rows.select(*ledger.columns, moved("usd"), moved("local"), F.concat(F.lit("restated: "), F.col("_why")).alias("audit_note"))


# ---------------------------------------------------------------- R2 / R5: per product

def product_markers(bridge: DataFrame, grain: str = "product_group", days: int = MATCH_DAYS) -> DataFrame:
    """Markers of a product bridge, found by date.

    For each answering movement of a customer, currency and product, the origin
    is the latest earlier period of the same key with the answered label, less
    than ``days`` back; only the first answer per origin is kept.
    """
    keys = ["customer_id", "currency", grain]
    b = bridge.where(F.col("change_usd") != 0) \
        .withColumn("_month", F.year("period_date") * 12 + F.month("period_date"))
    # strictly earlier periods only: a range frame over the month index, whatever the row order in a period
    w = Window.partitionBy(*keys).orderBy("_month").rangeBetween(Window.unboundedPreceding, -1)
    origin = F.struct(F.col("period_date").alias("d"), F.col("label").alias("l"))
    found = [F.when(F.col("label") == answer, F.last(F.when(F.col("label").isin(*origins), origin),
                                                     ignorenulls=True).over(w))
             for answer, origins in PRODUCT_MARKER_ORIGINS.items()]
    b = b.withColumn("_origin", F.coalesce(*found)).withColumn("origin_date", F.col("_origin.d")).drop("_month")
    m = b.where(F.col("origin_date").isNotNull() & (F.col("period_date") > F.col("origin_date"))
                & (F.datediff("period_date", "origin_date") < days))
    m = m.select(*keys, F.col("label").alias("marker_label"), F.col("_origin.l").alias("origin_label"), "origin_date",
                 F.col("period_date").alias("reversal_date"), F.col("change_usd").alias("delta_usd"),
                 F.col("change_local").alias("delta_local"))
    first = Window.partitionBy(*keys, "origin_label", "origin_date").orderBy("reversal_date", "marker_label")
    m = m.withColumn("_rn", F.row_number().over(first)).where("_rn = 1").drop("_rn")
    return m.withColumn("interval_start", F.col("origin_date")) \
        .withColumn("interval_end", F.last_day(F.add_months("reversal_date", -1)))


def restate_by_product(ledger: DataFrame, markers: DataFrame, grain: str = "product_group") -> DataFrame:
    """Restatement confined to each marker's product group (or solution)."""
    return restate(ledger, markers, ("customer_id", "currency", grain))


# ---------------------------------------------------------------- R4: win-back gaps

def fill_winback_gaps(ledger: DataFrame, days: int = MATCH_DAYS) -> DataFrame:
    """Copies of the last pre-churn rows for every empty month before a win-back within ``days``."""
    keys = ["customer_id", "currency"]
    base = ledger.where(not_overage())
    totals = base.groupBy(*keys, "snapshot_date").agg(F.sum(F.col("arr_usd").cast(WIDE)).alias("total"))
    moving = totals.where(F.col("total") != 0)
    w = Window.partitionBy(*keys).orderBy("snapshot_date")
    moving = moving.withColumn("_next", F.lead("snapshot_date").over(w)) \
        .withColumn("_next_total", F.lead("total").over(w))
    first_gap = F.last_day(F.add_months("snapshot_date", 1))
    gaps = moving.where((F.col("total") > 0) & (F.col("_next_total") > 0)
                        & (F.col("_next") > first_gap)
                        & (F.datediff("_next", F.add_months("snapshot_date", 1)) < days))
    gap_months = gaps.select(*keys, F.col("snapshot_date").alias("filled_from"),
                             F.explode(month_sequence(first_gap, F.add_months("_next", -1))).alias("gap_month"))
    src = base.withColumnRenamed("snapshot_date", "filled_from")
    return null_safe_join(gap_months, src, [*keys, "filled_from"], "inner").withColumnRenamed("gap_month", "snapshot_date")


# ---------------------------------------------------------------- pipeline

def restated_ledger(ledger: DataFrame, customer_bridge: DataFrame) -> DataFrame:
    """The ledger after restatement and gap filling, in ledger columns, for rebuilding bridges."""
    from tallyspark.plans.bridges import _checkpoint
    r = restate(ledger, _checkpoint(reversal_markers(customer_bridge).where(LEDGER_MARKERS)))  # read more than once
    new = {"arr_usd": F.col("arr_usd_new"), "arr_local": F.col("arr_local_new")}
    gaps = fill_winback_gaps(ledger).withColumn("record_source", F.lit("restated"))
    return r.withColumns(new).select(*ledger.columns).unionByName(gaps.select(*ledger.columns))


# ---------------------------------------------------------------- jobs

def _customer_bridge(spark: SparkSession, base: str) -> DataFrame:
    from tallyspark.plans.bridges import monthly_customer_bridge
    return monthly_customer_bridge(Tables(spark, base))


def run_reversal_markers(spark: SparkSession, base: str) -> DataFrame:
    return reversal_markers(_customer_bridge(spark, base))


def run_restate_ledger(spark: SparkSession, base: str) -> DataFrame:
    from tallyspark.plans.bridges import _checkpoint
    markers = _checkpoint(reversal_markers(_customer_bridge(spark, base)).where(LEDGER_MARKERS))
    return restate(Tables(spark, base).arr_ledger, markers).select(
        "snapshot_date", "customer_id", "sku", "currency", "arr_usd", "arr_usd_new", "arr_local_new", "audit_note")


def run_product_markers(spark: SparkSession, base: str) -> DataFrame:
    from tallyspark.plans.bridges import group_bridge
    return product_markers(group_bridge(Tables(spark, base).arr_ledger))


def run_restate_by_product(spark: SparkSession, base: str) -> DataFrame:
    from tallyspark.plans.bridges import _checkpoint, group_bridge
    ledger = Tables(spark, base).arr_ledger
    markers = _checkpoint(product_markers(group_bridge(ledger)))
    return restate_by_product(ledger, markers).select(
        "snapshot_date", "customer_id", "currency", "product_group", "sku", "arr_usd", "arr_usd_new", "audit_note")


def run_fill_winback_gaps(spark: SparkSession, base: str) -> DataFrame:
    return fill_winback_gaps(Tables(spark, base).arr_ledger).select(
        "snapshot_date", "customer_id", "currency", "sku", "arr_usd", "filled_from")


def run_ending_arr_restatement(spark: SparkSession, base: str) -> DataFrame:
    """Customer bridge rebuilt on the restated ledger."""
    from tallyspark.plans.bridges import _checkpoint, customer_bridge, group_bridge
    t = Tables(spark, base)
    restated = _checkpoint(restated_ledger(t.arr_ledger, _customer_bridge(spark, base)))
    return customer_bridge(restated, group_bridge(restated), t.contract_lines, t.accounts)


# ---------------------------------------------------------------- reference SQL (DuckDB)

FILL_WINBACK_GAPS_SQL = """
WITH l AS (SELECT * FROM arr_ledger WHERE overage_flag IS DISTINCT FROM 'Y'),
t AS (SELECT customer_id, currency, snapshot_date, sum(CAST(arr_usd AS DECIMAL(28,6))) AS total FROM l GROUP BY 1, 2, 3),
nz AS (SELECT *, lead(snapshot_date) OVER w AS nxt, lead(total) OVER w AS nxt_total FROM t WHERE total <> 0
       WINDOW w AS (PARTITION BY customer_id, currency ORDER BY snapshot_date)),
g AS (SELECT customer_id, currency, snapshot_date AS a, nxt AS b FROM nz
      WHERE total > 0 AND nxt_total > 0 AND nxt > last_day(snapshot_date + INTERVAL 1 MONTH)
        AND date_diff('day', CAST(snapshot_date + INTERVAL 1 MONTH AS DATE), nxt) < 186),
m AS (SELECT g.*, CAST(last_day(gs) AS DATE) AS gap_month
      FROM g, generate_series(CAST(date_trunc('month', a) + INTERVAL 1 MONTH AS DATE),
                              CAST(date_trunc('month', b) - INTERVAL 1 MONTH AS DATE), INTERVAL 1 MONTH) AS r(gs))
SELECT m.gap_month AS snapshot_date, m.customer_id, m.currency, l.sku, l.arr_usd, m.a AS filled_from
FROM m JOIN l ON l.customer_id = m.customer_id AND l.currency IS NOT DISTINCT FROM m.currency AND l.snapshot_date = m.a
"""
