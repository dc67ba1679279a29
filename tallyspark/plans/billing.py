"""Billing contract lines to recurring ARR lines.

Each month keeps its latest billing snapshot; a line counts when it and one of
its price intervals are active at the month end. Its value is annualised,
converted at three FX bases, catalogued, and filtered to recurring products.
Scale notes: the month list and the reference tables (catalog, FX rates) have a
size bounded by the calendar or fixed by the business, so they are broadcast;
everything keyed by line or customer is joined or aggregated by hash shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.money import WIDE
from tallyspark.operators.core import broadcast_if_small, join_group_totals, null_safe_join, pick_by
from tallyspark.sources.tables import Tables

#: Line types that carry recurring revenue.
RECURRING_LINE_TYPES = ("Recurring", "Recurring Overage", "Recurring Support", "Recurring Hosting")


def line_months(lines: DataFrame) -> DataFrame:
    """Month ends of the snapshots present, with the latest snapshot date of each month."""
    return (lines.select("snapshot_date").distinct()
            .groupBy(F.last_day("snapshot_date").alias("month_end"))
            .agg(F.max("snapshot_date").alias("snapshot_date")))


def month_end_snapshots(lines: DataFrame) -> DataFrame:
    """Rows of each month's latest snapshot, with ``month_end`` added."""
    months = line_months(lines)
    return lines.join(F.broadcast(months), "snapshot_date")


def _active_full(lines: DataFrame, intervals: DataFrame) -> DataFrame:
    me = month_end_snapshots(lines)
    m = F.col("month_end")
    active = me.where(
        ~F.col("is_deleted") & (F.col("date_start") <= m) & (m <= F.col("date_end"))
        & (F.col("date_termination").isNull() | (F.col("date_termination") > m))
        & (F.col("status") == "Active"))
    iv = (intervals.where((F.col("status") == "Active") & ~F.col("deleted"))
          .select("line_id", F.col("date_start").alias("iv_start"), F.col("date_end").alias("iv_end"),
                  "interval_value"))
    joined = active.join(iv, (active.line_id == iv.line_id) & (iv.iv_start <= m) & (m <= iv.iv_end)) \
        .drop(iv.line_id)
    keep = ["customer_id", "end_customer_id", "subscription_id", "sku", "line_type", "currency",
            "term_months", "date_start", "date_end", "date_termination", "snapshot_date", "interval_value", "iv_start", "entity"]
    return pick_by(joined, ["month_end", "line_id"],
                   [F.col("iv_start"), F.col("interval_value"), F.col("customer_id"),
                    F.col("subscription_id"), F.coalesce(F.col("sku"), F.lit(""))], keep)


def active_lines(lines: DataFrame, intervals: DataFrame) -> DataFrame:
    """Lines active at each month end with the value of their covering price interval."""
    return _active_full(lines, intervals).select(
        "month_end", "line_id", "customer_id", "sku", "interval_value")


def _annualized(active: DataFrame) -> DataFrame:
    term = F.when(F.col("term_months") > 0, F.col("term_months")).otherwise(F.lit(1))
    span = F.datediff("date_end", "date_start")
    daily = ((F.dayofmonth("date_start") != F.dayofmonth("date_end"))
             & ~F.col("line_type").eqNullSafe(F.lit("One-Time")) & (span != 0))
    arr = F.when(daily, F.col("interval_value") / span * 365).otherwise(F.col("interval_value") / term * 12)
    return active.withColumn("arr_local", arr).withColumn("mrr_local", F.col("arr_local") / 12)


def annualize_lines(lines: DataFrame, intervals: DataFrame) -> DataFrame:
    """MRR and ARR in local currency of each active line and month end."""
    return _annualized(_active_full(lines, intervals)).select("month_end", "line_id", "mrr_local", "arr_local")


def latest_revision(revisions: DataFrame, lines: DataFrame) -> DataFrame:
    """Winning approved, non-void pricing or termination revision per line and month end."""
    months = lines.select(F.last_day("snapshot_date").alias("month_end")).distinct()
    cand = revisions.where((F.col("approval_status") == "Approved") & (F.col("status") != "Void")
                           & F.col("action").isin("Pricing", "Termination"))
    # months are bounded by the calendar, so this band join broadcasts a small side
    joined = cand.join(F.broadcast(months), F.col("effective_date") <= F.col("month_end"))
    win = pick_by(joined, ["line_id", "month_end"], [F.col("revision")],
                  ["revision", "action", "recurring_amount", "requester"])
    return win.select("line_id", "month_end", "revision", "action", "recurring_amount",
                      ((F.col("action") == "Pricing") & (F.col("requester") == "system")).alias("cpi"))


def termination_memo_filter(revisions: DataFrame) -> DataFrame:
    """Lines whose latest approved termination memo contains ``ERROR``."""
    term = revisions.where((F.col("action") == "Termination") & (F.col("approval_status") == "Approved"))
    win = pick_by(term, ["line_id"], [F.col("revision")], ["revision", "memo"])
    clean = F.regexp_replace("memo", "[\\x00-\\x1F\\x7F]", " ")
    return (win.where(F.col("memo").isNotNull()).select("line_id", "revision", clean.alias("memo_clean"))
            .where(F.col("memo_clean").contains("ERROR")))


def fx_pivot(rates: DataFrame) -> DataFrame:
    """One row per currency and month end with the cc, me and actual rates."""
    return rates.groupBy("currency", "fx_date").agg(
        F.max(F.when(F.col("fx_type") == "cc", F.col("fx_rate"))).alias("rate_cc"),
        F.max(F.when(F.col("fx_type") == "me", F.col("fx_rate"))).alias("rate_me"),
        F.max(F.when(F.col("fx_type") == "actual", F.col("fx_rate"))).alias("rate_actual"))


def with_rates(df: DataFrame, rates: DataFrame, currency: str = "currency", date_col: str = "fx_month") -> DataFrame:
    """Attach the three rates of the row's currency at ``date_col``; USD is always 1."""
    piv = fx_pivot(rates).withColumnRenamed("currency", "_fx_cur")
    out = df.join(F.broadcast(piv), (F.col(currency) == F.col("_fx_cur")) & (F.col(date_col) == F.col("fx_date")), "left")
    usd = F.col(currency) == "USD"
    for c in ("rate_cc", "rate_me", "rate_actual"):
        out = out.withColumn(c, F.when(usd, F.lit(1.0)).otherwise(F.col(c)))
    return out.drop("_fx_cur", "fx_date")


def convert_fx(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Local ARR at the constant, prior-quarter-end and prior-month-end rates."""
    df = lines.withColumn("fx_month", F.last_day("snapshot_date"))
    out = with_rates(df, rates)
    return out.select("snapshot_date", "line_id", "currency", "arr_local",
                      (F.col("arr_local") * F.col("rate_cc")).alias("arr_cc"),
                      (F.col("arr_local") * F.col("rate_me")).alias("arr_me"),
                      (F.col("arr_local") * F.col("rate_actual")).alias("arr_actual"))


def attach_product(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog hierarchy on each line by exact SKU; unknown SKUs keep null hierarchy."""
    cat = catalog.select(F.col("sku").alias("_sku"), F.col("product_family").alias("cat_family"),
                         "product_group", "product_solution", "category")
    out = lines.join(F.broadcast(cat), F.col("sku") == F.col("_sku"), "left")
    return out.drop("_sku")


def recurring_only(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Recurring line types whose SKU is not excluded from ARR by the catalog."""
    cat = catalog.select(F.col("sku").alias("_sku"), "included_in_arr")
    out = lines.where(F.col("line_type").isin(*RECURRING_LINE_TYPES)) \
        .join(F.broadcast(cat), F.col("sku") == F.col("_sku"), "left")
    return out.where(F.coalesce(F.col("included_in_arr"), F.lit(True))).drop("_sku", "included_in_arr")


def unbundle(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Re-spread bundled subscriptions' ARR by list-price share within each customer snapshot."""
    sub = lines.groupBy("snapshot_date", "subscription_id").agg(
        F.sum("arr_usd_cc").alias("_sub_total"),
        F.count_distinct("product_family").alias("_fams"),
        F.count_distinct(F.when(F.col("arr_usd_cc") > 0, F.col("product_family"))).alias("_pos_fams"))
    sub = sub.select("snapshot_date", "subscription_id",
                     ((F.col("_sub_total") > 0) & (F.col("_fams") > F.col("_pos_fams"))).alias("is_bundle"))
    cat = catalog.select(F.col("sku").alias("_sku"), F.col("list_price").alias("_lp"))
    df = (lines.join(sub, ["snapshot_date", "subscription_id"], "left")
          .join(F.broadcast(cat), F.col("sku") == F.col("_sku"), "left")
          .withColumn("_lp", F.coalesce("_lp", F.lit(0.0)))
          .withColumn("is_bundle", F.coalesce("is_bundle", F.lit(False))))
    b = F.col("is_bundle")
    df = join_group_totals(df, ["customer_id", "snapshot_date"], [
        F.sum(F.when(b, F.col("arr_usd_cc"))).alias("_pool"),
        F.sum(F.when(b, F.col("_lp"))).alias("_lp_sum")])
    share = F.when(F.col("_lp_sum") == 0, F.lit(0.0)).otherwise(F.col("_pool") * F.col("_lp") / F.col("_lp_sum"))
    return df.withColumn("arr_usd_unbundled", F.when(b, share).otherwise(F.col("arr_usd_cc"))) \
        .drop("_sku", "_lp", "_pool", "_lp_sum")


def carry_exclusions(lines: DataFrame, window: int = 3) -> DataFrame:
    """Recurring lines surviving exclusion of pairs billed as non-recurring in the prior ``window`` months."""
    month = F.trunc("snapshot_date", "month")
    bad = (lines.where(~F.col("line_type").isin(*RECURRING_LINE_TYPES) & F.col("sku").isNotNull())
           .select("customer_id", "sku", month.alias("_m")).distinct()
           .select("customer_id", "sku",
                   F.explode(F.sequence(F.add_months("_m", 1), F.add_months("_m", window),
                                        F.expr("interval 1 month"))).alias("_m"))
           .distinct())
    rec = lines.where(F.col("line_type").isin(*RECURRING_LINE_TYPES)).withColumn("_m", month)
    return rec.join(bad, ["customer_id", "sku", "_m"], "left_anti").drop("_m")


def ramp_steps(lines: DataFrame, intervals: DataFrame) -> DataFrame:
    """Positive ARR steps between consecutive month ends per subscription and SKU, with their customer and currency."""
    act = _annualized(_active_full(lines, intervals))
    n_iv = intervals.groupBy("line_id").agg(F.count(F.lit(1)).alias("_n_iv"))
    act = act.join(n_iv, "line_id").where((F.col("_n_iv") >= 2) & ~F.col("line_type").eqNullSafe(F.lit("Recurring Overage")))
    grp = act.groupBy("subscription_id", "sku", "month_end").agg(
        F.sum("arr_local").alias("arr"),
        F.max("iv_start").alias("cov_start"),
        F.max((F.add_months("date_start", 23) <= F.col("date_end")).cast("int")).alias("long_term"),
        F.min(F.coalesce("end_customer_id", "customer_id")).alias("customer_id"), F.min("currency").alias("currency"))
    from pyspark.sql import Window
    w = Window.partitionBy("subscription_id", "sku").orderBy("month_end")
    grp = grp.withColumn("prev_arr", F.lag("arr").over(w)).withColumn("prev_start", F.lag("cov_start").over(w))
    ramp = F.col("arr") - F.col("prev_arr")
    return grp.where((ramp > 0) & (F.col("cov_start") > F.col("prev_start")) & (F.col("long_term") == 1)) \
        .select("subscription_id", "sku", "month_end", "customer_id", "currency", ramp.alias("ramp_local"))


def price_ramps(lines: DataFrame, intervals: DataFrame) -> DataFrame:
    """Positive ARR steps between consecutive month ends per subscription and SKU."""
    return ramp_steps(lines, intervals).select("subscription_id", "sku", "month_end", "ramp_local")


def future_ramps(intervals: DataFrame) -> DataFrame:
    """Positive annualised steps between consecutive price intervals of each line."""
    from pyspark.sql import Window
    iv = intervals.where(~F.col("deleted"))
    span = F.datediff("date_end", "date_start")
    iv = iv.withColumn("annual", F.when(span == 0, F.lit(None)).otherwise(F.col("interval_value") / span * 365))
    w = Window.partitionBy("line_id").orderBy("date_start", "date_end", "interval_value")
    iv = iv.withColumn("step", F.col("annual") - F.lag("annual").over(w))
    return iv.where(F.col("step") > 0).select("line_id", "date_start", "annual", "step")


def renewal_baseline(lines: DataFrame) -> DataFrame:
    """Term in months and annual local value of each line at its latest snapshot."""
    latest = pick_by(lines, ["line_id"], [F.col("snapshot_date"), F.col("loaded_at")],
                     ["snapshot_date", "term_months", "date_start", "date_end", "mrr_local"])
    s, e = F.col("date_start"), F.col("date_end")
    months = (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
    frac = (F.dayofmonth(e) - F.dayofmonth(s) + 1) / F.dayofmonth(F.last_day(e))
    computed = F.round((months + frac).cast("decimal(20,10)"), 0).cast("int")
    term = (F.when(F.col("term_months") > 0, F.col("term_months"))
            .when(s.isNull() | e.isNull(), F.lit(12)).otherwise(computed))
    return latest.select("line_id", "snapshot_date", term.cast("int").alias("term"),
                         (F.col("mrr_local") * 12).alias("annual_local"))


def resolve_customer_ids(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customer key per line: one-hop merged id of the base account, else the base id."""
    from tallyspark.plans.ledger import choose_account_version
    acc = choose_account_version(accounts).select(F.col("account_id").alias("_aid"), "merged_into_id")
    base = F.coalesce("end_customer_id", "customer_id")
    out = lines.withColumn("base_id", base).join(acc, F.col("base_id") == F.col("_aid"), "left")
    return out.withColumn("customer_key", F.coalesce("merged_into_id", "base_id")).drop("_aid", "merged_into_id")


def unmapped_skus(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Recurring SKUs missing from the catalog with line and customer counts."""
    rec = lines.where(F.col("line_type").isin(*RECURRING_LINE_TYPES))
    miss = rec.join(F.broadcast(catalog.select("sku")), "sku", "left_anti")
    return miss.groupBy("sku").agg(F.count(F.lit(1)).alias("lines"),
                                   F.count_distinct("customer_id").alias("customers"))


def stage_tie_out(lines: DataFrame, ledger: DataFrame, tol: float = 1.0) -> DataFrame:
    """Customer-months where billing recurring ARR and the ledger's billing ARR differ beyond ``tol``."""
    from tallyspark.operators.core import not_overage
    s1 = (month_end_snapshots(lines).where(F.col("line_type").isin(*RECURRING_LINE_TYPES) & ~F.col("is_deleted"))
          .groupBy(F.coalesce("end_customer_id", "customer_id").alias("customer_id"), "month_end")
          .agg(F.sum("arr_usd_cc").alias("stage1_usd")))
    s2 = (ledger.where((F.col("record_source") == "billing") & not_overage())
          .groupBy("customer_id", F.col("snapshot_date").alias("month_end"))
          .agg(F.sum("arr_usd").alias("stage2_usd")))
    out = s1.join(s2, ["customer_id", "month_end"], "full") \
        .fillna(0.0, ["stage1_usd", "stage2_usd"])
    out = out.withColumn("diff", F.col("stage2_usd") - F.col("stage1_usd"))
    return out.where(F.abs("diff") > tol).select("customer_id", "month_end", "stage1_usd", "stage2_usd", "diff")


def allocation_attributes(lines: DataFrame) -> DataFrame:
    """Contract attributes of each allocated row (month end, customer, currency and family).

    Earliest start, latest end, the largest of term, status and entity, the
    billing frequency of the line with the largest local ARR, and USD at the
    constant rate for every rate basis, since an allocated amount has no single
    line's month-end or actual rate.
    """
    rec = month_end_snapshots(lines).where(F.col("line_type").isin(*RECURRING_LINE_TYPES) & ~F.col("is_deleted"))
    key = ["month_end", "customer_id", "currency", "product_family"]
    out = rec.groupBy(*key).agg(
        F.min("date_start").alias("date_start"), F.max("date_end").alias("date_end"),
        F.max("term_months").alias("term_months"), F.max("status").alias("status"), F.max("entity").alias("entity"),
        F.max_by("bill_freq", F.struct(F.col("arr_local"), F.col("line_id"))).alias("bill_freq"),
        F.count(F.lit(1)).alias("lines"), F.sum("arr_local").alias("arr_local"),
        F.sum("arr_usd_cc").alias("arr_usd_cc"))
    return out.withColumn("arr_usd_me", F.col("arr_usd_cc")).withColumn("arr_usd_actual", F.col("arr_usd_cc"))


#: Families that share the platform's ARR by default, with their weights.
PLATFORM_WEIGHTS = {"Atlas": 0.7, "Beacon": 0.3}


def allocate_categories(lines: DataFrame, catalog: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Allocate shared-category ARR onto the product families it serves.

    Lines of a direct category stay whole on their family. ``weights`` lists
    (category, target_family, weight) for shared categories split by fixed weights,
    in proportion to them. Other shared categories follow each family's share of the
    customer's base in the snapshot, its direct ARR without support. Without a base they stay
    whole, as ``Unallocated``. Only positive allocations are emitted; the total of each
    customer snapshot is conserved for positive inputs.
    """
    cat = catalog.select(F.col("sku").alias("_sku"), "category")
    df = lines.join(broadcast_if_small(cat), F.col("sku") == F.col("_sku"), "left").drop("_sku")
    df = df.withColumn("category", F.coalesce("category", F.lit("subscription")))
    key = ["snapshot_date", "customer_id", "currency"]
    amount = F.sum(F.col("arr_usd_cc").cast(WIDE))
    sums = df.groupBy(*key, "category", "product_family").agg(amount.cast("double").alias("arr_usd"))
    shared = F.col("category").isin("addon", "platform")
    direct = sums.where(~shared)
    pool = sums.where(shared).groupBy(*key, "category").agg(F.sum("arr_usd").alias("_pool"))
    base = direct.where("category <> 'support'").select(*key, "product_family", "arr_usd")
    by_share, parts = pool, []
    if weights is not None:
        total = weights.groupBy("category").agg(F.sum("weight").alias("_all"))
        split = weights.join(total, "category").withColumn("weight", F.col("weight") / F.col("_all"))
        weighted = pool.join(broadcast_if_small(split), "category").select(
            *key, F.col("target_family").alias("product_family"), (F.col("_pool") * F.col("weight")).alias("arr_usd"))
        parts.append(weighted.withColumn("allocation", F.lit("weighted")))
        by_share = pool.join(weights.select("category"), "category", "left_anti")
    base = base.groupBy(*key, "product_family").agg(F.sum("arr_usd").alias("_base")).where("_base > 0")
    shares = base.groupBy(*key).agg(F.sum("_base").alias("_total"), F.collect_list(F.struct("product_family", "_base")).alias("_families"))
    nobody = F.array(F.struct(F.lit("Unallocated").alias("product_family"), F.lit(1.0).alias("_base")))
    spread = null_safe_join(by_share, shares, key, "left").select(
        *key, "_pool", F.coalesce("_total", F.lit(1.0)).alias("_total"), F.explode(F.coalesce("_families", nobody)).alias("_to"))
    parts.append(spread.select(*key, F.col("_to.product_family").alias("product_family"), F.lit("allocated").alias("allocation"),
                               (F.col("_pool") * F.col("_to._base") / F.col("_total")).alias("arr_usd")))
    out = direct.groupBy(*key, "product_family").agg(F.sum("arr_usd").alias("arr_usd")).withColumn("allocation", F.lit("direct"))
    for part in parts:
        out = out.unionByName(part)
    return out.where(F.col("arr_usd") > 0)


# ---------------------------------------------------------------- jobs

def run_month_end_snapshots(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return month_end_snapshots(t.contract_lines).select("month_end", "snapshot_date", "line_id", "arr_usd_cc")


def run_active_lines(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return active_lines(t.contract_lines, t.price_intervals)


def run_annualize_lines(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return annualize_lines(t.contract_lines, t.price_intervals)


def run_latest_revision(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return latest_revision(t.line_revisions, t.contract_lines)


def run_termination_memo_filter(spark: SparkSession, base: str) -> DataFrame:
    return termination_memo_filter(Tables(spark, base).line_revisions)


def run_convert_fx(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return convert_fx(t.contract_lines, t.fx_rates)


def run_attach_product(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return attach_product(t.contract_lines, t.sku_catalog).select(
        "snapshot_date", "line_id", "sku", F.col("cat_family").alias("product_family"),
        "product_group", "product_solution", "category")


def run_recurring_only(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return recurring_only(t.contract_lines, t.sku_catalog).select(
        "snapshot_date", "line_id", "line_type", "sku", "arr_usd_cc")


def run_unbundle_bundles(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return unbundle(t.contract_lines, t.sku_catalog).select(
        "snapshot_date", "line_id", "is_bundle", "arr_usd_cc", "arr_usd_unbundled")


def run_carry_exclusions(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return carry_exclusions(t.contract_lines).select("snapshot_date", "line_id", "customer_id", "sku")


def run_price_ramps(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return price_ramps(t.contract_lines, t.price_intervals)


def run_future_ramps(spark: SparkSession, base: str) -> DataFrame:
    return future_ramps(Tables(spark, base).price_intervals)


def run_renewal_baseline(spark: SparkSession, base: str) -> DataFrame:
    return renewal_baseline(Tables(spark, base).contract_lines)


def run_resolve_customer_ids(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return resolve_customer_ids(t.contract_lines, t.accounts).select("snapshot_date", "line_id", "base_id", "customer_key")


def run_unmapped_skus(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return unmapped_skus(t.contract_lines, t.sku_catalog)


def run_stage_tie_out(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return stage_tie_out(t.contract_lines, t.arr_ledger)


def run_allocation_attributes(spark: SparkSession, base: str) -> DataFrame:
    return allocation_attributes(Tables(spark, base).contract_lines)


def run_allocate_categories(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    lines = recurring_only(month_end_snapshots(t.contract_lines).where(~F.col("is_deleted")), t.sku_catalog)
    weights = spark.createDataFrame([("platform", *w) for w in PLATFORM_WEIGHTS.items()], "category string, target_family string, weight double")
    return allocate_categories(lines, t.sku_catalog, weights)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what several jobs above return, over views named
# like the tables; tests compare the Spark jobs with them.

_MONTH_END_ROWS = """
WITH months AS (SELECT last_day(snapshot_date) AS month_end, max(snapshot_date) AS snapshot_date
                FROM (SELECT DISTINCT snapshot_date FROM contract_lines) GROUP BY 1)
SELECT m.month_end, c.* FROM contract_lines c JOIN months m USING (snapshot_date)
"""

MONTH_END_SNAPSHOTS_SQL = f"""
WITH me AS ({_MONTH_END_ROWS})
SELECT month_end, snapshot_date, line_id, arr_usd_cc FROM me
"""

_ACTIVE_SQL = f"""
WITH me AS ({_MONTH_END_ROWS}),
act AS (
  SELECT me.*, iv.date_start AS iv_start, iv.interval_value
  FROM me JOIN price_intervals iv
    ON iv.line_id = me.line_id AND iv.status = 'Active' AND NOT iv.deleted
   AND iv.date_start <= me.month_end AND me.month_end <= iv.date_end
  WHERE NOT me.is_deleted AND me.date_start <= me.month_end AND me.month_end <= me.date_end
    AND (me.date_termination IS NULL OR me.date_termination > me.month_end) AND me.status = 'Active'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month_end, line_id
       ORDER BY iv_start DESC, interval_value DESC, customer_id DESC) AS rn FROM act)
SELECT * FROM ranked WHERE rn = 1
"""

ACTIVE_LINES_SQL = f"""
WITH a AS ({_ACTIVE_SQL})
SELECT month_end, line_id, customer_id, sku, interval_value FROM a
"""

ANNUALIZE_LINES_SQL = f"""
WITH a AS ({_ACTIVE_SQL}),
b AS (
  SELECT month_end, line_id,
    CASE WHEN day(date_start) <> day(date_end) AND line_type IS DISTINCT FROM 'One-Time'
              AND (date_end - date_start) <> 0
         THEN interval_value / (date_end - date_start) * 365
         ELSE interval_value / (CASE WHEN term_months > 0 THEN term_months ELSE 1 END) * 12 END AS arr_local
  FROM a)
SELECT month_end, line_id, arr_local / 12 AS mrr_local, arr_local FROM b
"""

LATEST_REVISION_SQL = """
WITH months AS (SELECT DISTINCT last_day(snapshot_date) AS month_end FROM contract_lines),
c AS (SELECT r.*, m.month_end FROM line_revisions r JOIN months m ON r.effective_date <= m.month_end
      WHERE r.approval_status = 'Approved' AND r.status <> 'Void' AND r.action IN ('Pricing', 'Termination')),
w AS (SELECT *, row_number() OVER (PARTITION BY line_id, month_end ORDER BY revision DESC) AS rn FROM c)
SELECT line_id, month_end, revision, action, recurring_amount,
       (action = 'Pricing' AND requester = 'system') AS cpi
FROM w WHERE rn = 1
"""

TERMINATION_MEMO_FILTER_SQL = """
WITH t AS (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY revision DESC) AS rn
           FROM line_revisions WHERE action = 'Termination' AND approval_status = 'Approved'),
c AS (SELECT line_id, revision, regexp_replace(memo, '[\\x00-\\x1F\\x7F]', ' ', 'g') AS memo_clean
      FROM t WHERE rn = 1 AND memo IS NOT NULL)
SELECT * FROM c WHERE strpos(memo_clean, 'ERROR') > 0
"""

CONVERT_FX_SQL = """
WITH r AS (SELECT currency, fx_date,
             max(CASE WHEN fx_type = 'cc' THEN fx_rate END) AS cc,
             max(CASE WHEN fx_type = 'me' THEN fx_rate END) AS me,
             max(CASE WHEN fx_type = 'actual' THEN fx_rate END) AS act
           FROM fx_rates GROUP BY 1, 2)
SELECT c.snapshot_date, c.line_id, c.currency, c.arr_local,
  c.arr_local * CASE WHEN c.currency = 'USD' THEN 1 ELSE r.cc END AS arr_cc,
  c.arr_local * CASE WHEN c.currency = 'USD' THEN 1 ELSE r.me END AS arr_me,
  c.arr_local * CASE WHEN c.currency = 'USD' THEN 1 ELSE r.act END AS arr_actual
FROM contract_lines c LEFT JOIN r ON r.currency = c.currency AND r.fx_date = last_day(c.snapshot_date)
"""

ATTACH_PRODUCT_SQL = """
SELECT c.snapshot_date, c.line_id, c.sku, s.product_family, s.product_group, s.product_solution, s.category
FROM contract_lines c LEFT JOIN sku_catalog s ON s.sku = c.sku
"""

RECURRING_ONLY_SQL = """
SELECT c.snapshot_date, c.line_id, c.line_type, c.sku, c.arr_usd_cc
FROM contract_lines c LEFT JOIN sku_catalog s ON s.sku = c.sku
WHERE c.line_type IN ('Recurring', 'Recurring Overage', 'Recurring Support', 'Recurring Hosting')
  AND coalesce(s.included_in_arr, true)
"""

UNBUNDLE_BUNDLES_SQL = """
WITH sub AS (
  SELECT snapshot_date, subscription_id,
    sum(arr_usd_cc) > 0 AND count(DISTINCT product_family)
        > count(DISTINCT CASE WHEN arr_usd_cc > 0 THEN product_family END) AS is_bundle
  FROM contract_lines GROUP BY 1, 2),
l AS (
  SELECT c.*, coalesce(s.list_price, 0) AS lp, sub.is_bundle
  FROM contract_lines c JOIN sub USING (snapshot_date, subscription_id)
  LEFT JOIN sku_catalog s ON s.sku = c.sku),
g AS (SELECT customer_id, snapshot_date,
        sum(CASE WHEN is_bundle THEN arr_usd_cc END) AS pool,
        sum(CASE WHEN is_bundle THEN lp END) AS lps
      FROM l GROUP BY 1, 2)
SELECT l.snapshot_date, l.line_id, l.is_bundle, l.arr_usd_cc,
  CASE WHEN l.is_bundle THEN (CASE WHEN g.lps = 0 THEN 0 ELSE g.pool * l.lp / g.lps END)
       ELSE l.arr_usd_cc END AS arr_usd_unbundled
FROM l JOIN g USING (customer_id, snapshot_date)
"""

CARRY_EXCLUSIONS_SQL = """
WITH bad AS (
  SELECT DISTINCT customer_id, sku, date_trunc('month', snapshot_date) AS m FROM contract_lines
  WHERE line_type NOT IN ('Recurring', 'Recurring Overage', 'Recurring Support', 'Recurring Hosting')
    AND sku IS NOT NULL)
SELECT c.snapshot_date, c.line_id, c.customer_id, c.sku FROM contract_lines c
WHERE c.line_type IN ('Recurring', 'Recurring Overage', 'Recurring Support', 'Recurring Hosting')
  AND NOT EXISTS (SELECT 1 FROM bad b WHERE b.customer_id = c.customer_id AND b.sku = c.sku
     AND date_trunc('month', c.snapshot_date) > b.m
     AND date_trunc('month', c.snapshot_date) <= b.m + INTERVAL 3 MONTH)
"""

FUTURE_RAMPS_SQL = """
WITH iv AS (
  SELECT line_id, date_start, date_end, interval_value,
    CASE WHEN date_end - date_start = 0 THEN NULL
         ELSE interval_value / (date_end - date_start) * 365 END AS annual
  FROM price_intervals WHERE NOT deleted),
s AS (SELECT *, annual - lag(annual) OVER (PARTITION BY line_id ORDER BY date_start, date_end, interval_value) AS step
      FROM iv)
SELECT line_id, date_start, annual, step FROM s WHERE step > 0
"""

RENEWAL_BASELINE_SQL = """
WITH l AS (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY snapshot_date DESC, loaded_at DESC) AS rn
           FROM contract_lines)
SELECT line_id, snapshot_date,
  CAST(CASE WHEN term_months > 0 THEN term_months
       WHEN date_start IS NULL OR date_end IS NULL THEN 12
       ELSE round(CAST((year(date_end) - year(date_start)) * 12 + (month(date_end) - month(date_start))
              + (day(date_end) - day(date_start) + 1) / day(last_day(date_end)) AS DECIMAL(20, 10)), 0) END AS INTEGER) AS term,
  mrr_local * 12 AS annual_local
FROM l WHERE rn = 1
"""

UNMAPPED_SKUS_SQL = """
SELECT c.sku, count(*) AS lines, count(DISTINCT c.customer_id) AS customers
FROM contract_lines c
WHERE c.line_type IN ('Recurring', 'Recurring Overage', 'Recurring Support', 'Recurring Hosting')
  AND NOT EXISTS (SELECT 1 FROM sku_catalog s WHERE s.sku = c.sku)
GROUP BY c.sku
"""

STAGE_TIE_OUT_SQL = f"""
WITH me AS ({_MONTH_END_ROWS}),
s1 AS (SELECT coalesce(end_customer_id, customer_id) AS customer_id, month_end, sum(arr_usd_cc) AS stage1_usd
       FROM me WHERE line_type IN ('Recurring', 'Recurring Overage', 'Recurring Support', 'Recurring Hosting')
         AND NOT is_deleted GROUP BY 1, 2),
s2 AS (SELECT customer_id, snapshot_date AS month_end, sum(arr_usd) AS stage2_usd FROM arr_ledger
       WHERE record_source = 'billing' AND overage_flag IS DISTINCT FROM 'Y' GROUP BY 1, 2),
j AS (SELECT coalesce(s1.customer_id, s2.customer_id) AS customer_id, coalesce(s1.month_end, s2.month_end) AS month_end,
        coalesce(stage1_usd, 0) AS stage1_usd, coalesce(stage2_usd, 0) AS stage2_usd
      FROM s1 FULL JOIN s2 ON s1.customer_id = s2.customer_id AND s1.month_end = s2.month_end)
SELECT *, stage2_usd - stage1_usd AS diff FROM j WHERE abs(stage2_usd - stage1_usd) > 1
"""

RESOLVE_CUSTOMER_IDS_SQL = """
WITH a AS (SELECT *, row_number() OVER (PARTITION BY account_id
             ORDER BY is_primary DESC, is_deleted ASC, updated_at DESC) AS rn FROM accounts)
SELECT c.snapshot_date, c.line_id, coalesce(c.end_customer_id, c.customer_id) AS base_id,
       coalesce(a.merged_into_id, coalesce(c.end_customer_id, c.customer_id)) AS customer_key
FROM contract_lines c LEFT JOIN a ON a.account_id = coalesce(c.end_customer_id, c.customer_id) AND a.rn = 1
"""

PRICE_RAMPS_SQL = f"""
WITH a AS ({_ACTIVE_SQL}),
b AS (
  SELECT a.*,
    CASE WHEN day(date_start) <> day(date_end) AND line_type IS DISTINCT FROM 'One-Time'
              AND (date_end - date_start) <> 0
         THEN interval_value / (date_end - date_start) * 365
         ELSE interval_value / (CASE WHEN term_months > 0 THEN term_months ELSE 1 END) * 12 END AS arr_calc
  FROM a
  WHERE line_type IS DISTINCT FROM 'Recurring Overage'
    AND (SELECT count(*) FROM price_intervals p WHERE p.line_id = a.line_id) >= 2),
g AS (SELECT subscription_id, sku, month_end, sum(arr_calc) AS arr, max(iv_start) AS cov_start,
        max(CASE WHEN date_start + INTERVAL 23 MONTH <= date_end THEN 1 ELSE 0 END) AS long_term
      FROM b GROUP BY 1, 2, 3),
l AS (SELECT *, lag(arr) OVER w AS prev_arr, lag(cov_start) OVER w AS prev_start FROM g
      WINDOW w AS (PARTITION BY subscription_id, sku ORDER BY month_end))
SELECT subscription_id, sku, month_end, arr - prev_arr AS ramp_local FROM l
WHERE arr - prev_arr > 0 AND cov_start > prev_start AND long_term = 1
"""

ALLOCATION_ATTRIBUTES_SQL = f"""
WITH me AS ({_MONTH_END_ROWS}),
r AS (SELECT * FROM me WHERE line_type IN ('Recurring', 'Recurring Overage', 'Recurring Support', 'Recurring Hosting')
      AND NOT is_deleted),
f AS (SELECT month_end, customer_id, currency, product_family, bill_freq,
             row_number() OVER (PARTITION BY month_end, customer_id, currency, product_family
                                ORDER BY arr_local DESC, line_id DESC) AS rn FROM r),
g AS (SELECT month_end, customer_id, currency, product_family, min(date_start) AS date_start, max(date_end) AS date_end,
             max(term_months) AS term_months, max(status) AS status, max(entity) AS entity, count(*) AS lines,
             sum(arr_local) AS arr_local, sum(arr_usd_cc) AS arr_usd_cc
      FROM r GROUP BY 1, 2, 3, 4)
SELECT g.month_end, g.customer_id, g.currency, g.product_family, g.date_start, g.date_end, g.term_months, g.status,
       g.entity, f.bill_freq, g.lines, g.arr_local, g.arr_usd_cc, g.arr_usd_cc AS arr_usd_me, g.arr_usd_cc AS arr_usd_actual
FROM g JOIN f ON f.month_end = g.month_end AND f.customer_id = g.customer_id
  AND f.currency IS NOT DISTINCT FROM g.currency AND f.product_family IS NOT DISTINCT FROM g.product_family AND f.rn = 1
"""
