"""ARR bridges: every month's change explained as labelled movements.

A bridge compares each key's ARR at two month ends (a *period*) and labels the
change. Keys are (customer, currency) at customer grain, plus the product group
or solution at product grain. The whole history is one plan: every ledger row is
emitted once as the *current* side of its own month and once as the *prior* side
of the next period, and a single aggregation (combined map-side, so a customer
holding a large share of the rows costs one partial aggregate per task) yields
both balances of every period.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.money import MONEY2, WIDE
from tallyspark.operators.core import broadcast_if_small, carve, not_overage, null_safe_join
from tallyspark.sources.tables import Tables

CUSTOMER_KEY = ("customer_id", "currency")
#: Labels of the first classification pass.
BASE_LABELS = ("New", "Flat", "Rounding", "Up Sell", "Downgrade", "Churn", "N/A")


# ---------------------------------------------------------------- calendar

def month_calendar(ledger: DataFrame, months_per_period: int = 1) -> DataFrame:
    """Periods of consecutive month ends (or quarter ends) present in the ledger.

    Each month end D except the earliest is a period, compared with the month end
    ``months_per_period`` months before. With 3, only quarter-end months count.
    The result has one row per month of history, so it is broadcast.
    """
    months = ledger.select("snapshot_date").distinct()
    if months_per_period == 3:
        months = months.where(F.month("snapshot_date") % 3 == 0)
    first = months.agg(F.min("snapshot_date").alias("_first"))
    cal = months.join(F.broadcast(first), F.col("snapshot_date") > F.col("_first")).select(
        F.col("snapshot_date").alias("period_date"))
    return cal.select(*_period_columns(months_per_period), "period_date")


def _period_columns(months_per_period: int) -> list[Column]:
    """Name and prior date of the period that ends at ``period_date``."""
    fmt = "yyyy'M'MM"
    label = F.date_format("period_date", fmt) if months_per_period == 1 else F.concat(
        F.year("period_date").cast("string"), F.lit("Q"), F.quarter("period_date").cast("string"))
    return [label.alias("period"), F.last_day(F.add_months("period_date", -months_per_period)).alias("prior_date")]


# ---------------------------------------------------------------- B1: deltas

def period_delta(ledger: DataFrame, grain: Sequence[str] = (), calendar: DataFrame | None = None,
                 months_per_period: int = 1) -> DataFrame:
    """Prior and current non-overage ARR per period, customer, currency and ``grain``.

    Missing sides are 0; balances are exact decimal sums rounded half up to cents.
    """
    keys = ["period", "period_date", "prior_date", *CUSTOMER_KEY, *grain]
    return _with_changes(period_sums(ledger, grain, calendar, months_per_period).select("*", *_period_columns(months_per_period)), keys)


def period_sums(ledger: DataFrame, grain: Sequence[str] = (), calendar: DataFrame | None = None,
                months_per_period: int = 1) -> DataFrame:
    """The exact sums behind ``period_delta``: p_usd, c_usd, p_loc and c_loc, null where a side has no rows.

    ``period_date`` alone stands for the period, as its name and prior date would widen every row on the way.
    """
    grain = list(grain)
    cal = calendar if calendar is not None else month_calendar(ledger, months_per_period)
    rows = ledger.where(not_overage()).select(
        "snapshot_date", *CUSTOMER_KEY, *grain,
        F.col("arr_usd").cast(WIDE).alias("_usd"), F.col("arr_local").cast(WIDE).alias("_loc"))
    roles = F.array(
        F.struct(F.lit(True).alias("cur"), F.col("snapshot_date").alias("pd")),
        F.struct(F.lit(False).alias("cur"),
                 F.last_day(F.add_months("snapshot_date", months_per_period)).alias("pd")))
    rows = rows.withColumn("_r", F.explode(roles))
    j = rows.join(F.broadcast(cal), F.col("_r.pd") == F.col("period_date"))
    j = j.where(F.col("_r.cur") | (F.col("snapshot_date") == F.col("prior_date")))
    cur = F.col("_r.cur")
    return j.groupBy("period_date", *CUSTOMER_KEY, *grain).agg(
        F.sum(F.when(~cur, F.col("_usd"))).alias("p_usd"), F.sum(F.when(cur, F.col("_usd"))).alias("c_usd"),
        F.sum(F.when(~cur, F.col("_loc"))).alias("p_loc"), F.sum(F.when(cur, F.col("_loc"))).alias("c_loc"))


def _with_changes(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sums rounded to cents, and their changes."""
    def r2(c):
        return F.round(F.coalesce(F.col(c), F.lit(0).cast(WIDE)), 2).cast(MONEY2)

    out = sums.select(*keys,
                      r2("p_usd").alias("prior_usd"), r2("c_usd").alias("current_usd"),
                      r2("p_loc").alias("prior_local"), r2("c_loc").alias("current_local"))
    return out.withColumn("change_usd", (F.col("current_usd") - F.col("prior_usd")).cast(MONEY2)) \
        .withColumn("change_local", (F.col("current_local") - F.col("prior_local")).cast(MONEY2))


#: Columns that a level groups by besides the period.
LEVELS = {
    "customer": CUSTOMER_KEY, "customer_solution": (*CUSTOMER_KEY, "product_solution"), "customer_group": (*CUSTOMER_KEY, "product_group"),
    "solution": ("product_solution",), "group": ("product_group",), "company": ()}


def arr_by_level(ledger: DataFrame) -> DataFrame:
    """Balances and changes of every period at all ``LEVELS``, from one pass over the ledger.

    The ledger is summed to its finest level once; the others are grouping sets of those few
    rows. Sums stay exact until each level is rounded to cents.
    """
    columns = [*CUSTOMER_KEY, "product_solution", "product_group"]
    finest = period_sums(ledger, columns[2:])
    absent = {sum(1 << k for k, c in enumerate(reversed(columns)) if c not in by): name for name, by in LEVELS.items()}
    names = F.create_map(*[F.lit(x) for pair in absent.items() for x in pair])
    sums = finest.groupingSets([["period_date", *by] for by in LEVELS.values()], "period_date", *columns).agg(
        names[F.grouping_id().cast("int")].alias("level"), *[F.sum(c).alias(c) for c in ("p_usd", "c_usd", "p_loc", "c_loc")])
    return _with_changes(sums, ["level", "period_date", *columns]).drop("prior_local", "current_local", "change_local")


# ---------------------------------------------------------------- B2 / B14: labels

def classify_label(prior: Column, current: Column, change: Column, tol: float = 1.0) -> Column:
    """First match: New, Flat/Rounding (within ``tol``), Up Sell, Downgrade, Churn, else N/A."""
    return (F.when((prior == 0) & (current > 0), F.lit("New"))
            .when(F.abs(change) <= tol, F.when(change == 0, F.lit("Flat")).otherwise(F.lit("Rounding")))
            .when(change > tol, F.lit("Up Sell"))
            .when((change < -tol) & (current > 0), F.lit("Downgrade"))
            .when((prior > 0) & (current == 0), F.lit("Churn"))
            .otherwise(F.lit("N/A")))


def classify(delta: DataFrame, tol: float = 1.0) -> DataFrame:
    return delta.withColumn("label", classify_label(F.col("prior_usd"), F.col("current_usd"),
                                                    F.col("change_usd"), tol))


def customer_movements(ledger: DataFrame, months_per_period: int = 1) -> DataFrame:
    """Classified customer-grain deltas."""
    return classify(period_delta(ledger, months_per_period=months_per_period))


# ---------------------------------------------------------------- B3: cross-sell and downsell

def cross_and_downsell(bridge: DataFrame, scope: Sequence[str] = ("period_date", "customer_id", "currency")) -> DataFrame:
    """At product grain, New becomes Cross-sell and Churn becomes Downsell when the customer has other movements."""
    customer = Window.partitionBy(*scope)  # at most one row per product

    def several(side: str) -> Column:
        held = F.when(F.col(side) > 0, F.col("label"))
        return F.min(held).over(customer) != F.max(held).over(customer)

    df = bridge.withColumn("_cur_labels", several("current_usd")).withColumn("_pri_labels", several("prior_usd"))
    lbl = (F.when((F.col("label") == "New") & F.col("_cur_labels"), F.lit("Cross-sell"))
           .when((F.col("label") == "Churn") & F.col("_pri_labels"), F.lit("Downsell"))
           .otherwise(F.col("label")))
    return df.withColumn("label", lbl).drop("_cur_labels", "_pri_labels")


def group_movements(ledger: DataFrame, group_col: str = "product_group", months_per_period: int = 1) -> DataFrame:
    """Product-grain deltas labelled with cross-sell and downsell."""
    return cross_and_downsell(classify(period_delta(ledger, [group_col], months_per_period=months_per_period)))


# ---------------------------------------------------------------- B5: price uplift

#: Up Sell below this percentage of prior ARR is a price uplift; the threshold
#: changed on the given date.
UPLIFT_THRESHOLDS = ((_dt.date(2023, 1, 1), 5.5, 10.5),)


def uplift_threshold(date_col: Column) -> Column:
    change_on, before, after = UPLIFT_THRESHOLDS[0]
    return F.when(date_col < F.lit(change_on), F.lit(before)).otherwise(F.lit(after))


def price_uplift(bridge: DataFrame, inclusive: bool = False) -> DataFrame:
    """Up Sell under the effective threshold becomes Price Uplift.

    Customer grain compares a percentage rounded to 2 places with ``<``;
    product grains pass ``inclusive=True`` and compare the unrounded ratio with ``<=``.
    """
    ratio = F.col("change_usd").cast(WIDE) / F.col("prior_usd").cast(WIDE) * 100
    thr = uplift_threshold(F.col("period_date"))
    test = (ratio <= thr) if inclusive else (F.round(ratio, 2) < thr)
    is_up = (F.col("label") == "Up Sell") & (F.col("prior_usd") > 0)
    return bridge.withColumn("label", F.when(is_up & test, F.lit("Price Uplift")).otherwise(F.col("label")))


# ---------------------------------------------------------------- B6: swaps

def product_swaps(bridge: DataFrame, tol: float = 1.0) -> DataFrame:
    """Offsetting part of a customer's single gain and single loss between products becomes ``<label>_swap``."""
    customer = Window.partitionBy("period_date", "customer_id", "currency")  # at most one row per product
    moving = ~F.col("label").isin("Flat", "Rounding")
    df = bridge.withColumns({name: total.over(customer) for name, total in {
        "_n": F.sum(moving.cast("int")),
        "_npos": F.sum((moving & (F.col("change_usd") > 0)).cast("int")),
        "_nneg": F.sum((moving & (F.col("change_usd") < 0)).cast("int")),
        "_offset": F.min(F.when(moving, F.abs("change_usd"))),
        "_net": F.sum(F.when(moving, F.col("change_usd")))}.items()})
    q = moving & (F.col("_n") == 2) & (F.col("_npos") == 1) & (F.col("_nneg") == 1)
    swap = F.concat(F.col("label"), F.lit("_swap"))
    off = (F.signum("change_usd") * F.col("_offset")).cast(MONEY2)
    rest = (F.col("change_usd") - off).cast(MONEY2)
    whole = F.array(F.struct(F.col("label").alias("l"), F.col("change_usd").alias("c")))
    all_swap = F.array(F.struct(swap.alias("l"), F.col("change_usd").alias("c")))
    split = F.when(rest == 0, F.array(F.struct(swap.alias("l"), F.col("change_usd").alias("c")))) \
        .otherwise(F.array(F.struct(swap.alias("l"), off.alias("c")), F.struct(F.col("label").alias("l"), rest.alias("c"))))
    parts = F.when(~q, whole).when(F.abs(F.col("_net")) <= tol, all_swap).otherwise(split)
    out = df.withColumn("_p", F.explode(parts))
    ratio = F.when(F.col("change_usd") == 0, F.lit(0)).otherwise(F.col("_p.c") / F.col("change_usd"))
    whole_row = (F.col("_p.c") == F.col("change_usd")) & (F.col("change_usd") != 0)
    local = F.when(whole_row, F.col("change_local")).otherwise(F.col("change_local") * ratio)  # few rows need the long division
    out = out.withColumn("change_local", local.cast(MONEY2)) \
        .withColumn("label", F.col("_p.l")).withColumn("change_usd", F.col("_p.c").cast(MONEY2))
    return out.drop("_p", "_n", "_npos", "_nneg", "_offset", "_net")


# ---------------------------------------------------------------- B7 / B9: win-backs

def monthly_totals(ledger: DataFrame, keys: Sequence[str] = CUSTOMER_KEY) -> DataFrame:
    """Non-overage ARR per month and key, rounded to cents."""
    return ledger.where(not_overage()).groupBy("snapshot_date", *keys).agg(
        F.round(F.sum(F.col("arr_usd").cast(WIDE)), 2).cast(MONEY2).alias("total_usd"))


def winbacks(bridge: DataFrame, ledger: DataFrame, keys: Sequence[str] = CUSTOMER_KEY,
             labels: Sequence[str] = ("New",), days: int = 186, wip_days: int = 90) -> DataFrame:
    """Returning keys' New movements split into Winback (up to the old ARR) and Up Sell.

    Only the rows of qualifying movements are returned, with ``winback_days`` and
    ``wip_flag``. ``E`` is the latest month end before the period's prior date with
    a positive total; the movement qualifies when ``D - add_months(E, 1) < days``.
    """
    keys = list(keys)
    new = bridge.where(F.col("label").isin(*labels))
    month_totals = monthly_totals(ledger, keys)
    # Backward as-of search as one ordered window per key: positive month totals
    # and the New rows' prior dates in one stream, a New row seeing only strictly
    # earlier months (at equal dates it sorts first). Each key holds at most one
    # row per month plus its New rows, however many ledger rows stand behind it.
    pos = month_totals.where(F.col("total_usd") > 0).select(
        *keys, F.col("snapshot_date").alias("_at"), F.lit(1).alias("_kind"),
        F.struct(F.col("snapshot_date").alias("e"), F.col("total_usd").alias("old")).alias("_month"))
    ask = new.select(*keys, F.col("prior_date").alias("_at"), F.lit(0).alias("_kind"),
                     F.lit(None).cast(pos.schema["_month"].dataType).alias("_month"))
    w = Window.partitionBy(*keys).orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    found = pos.unionByName(ask).withColumn("_last", F.last("_month", ignorenulls=True).over(w)) \
        .where(F.col("_kind") == 0).select(*keys, F.col("_at").alias("prior_date"),
                                           F.col("_last.e").alias("_e"), F.col("_last.old").alias("_old")) \
        .where(F.col("_e").isNotNull()).dropDuplicates([*keys, "prior_date"])
    best = null_safe_join(new, found, [*keys, "prior_date"], "inner")
    best = best.withColumn("winback_days", F.datediff("period_date", F.add_months("_e", 1)))
    best = best.where(F.col("winback_days") < days)
    best = best.withColumn("wip_flag", F.when(F.col("winback_days") <= wip_days, F.lit("Y")).otherwise(F.lit("N")))
    return _split_returns(best).drop("_e")


def _split_returns(rows: DataFrame) -> DataFrame:
    """Rows with an ``_old`` balance split into Winback up to that and Up Sell beyond it; the others as they are."""
    wb = F.least(F.col("change_usd"), F.col("_old")).cast(MONEY2)
    excess = (F.col("change_usd") - wb).cast(MONEY2)
    loc_ratio = F.when(F.col("change_usd") == 0, F.lit(0)).otherwise(F.col("change_local") / F.col("change_usd"))
    part = lambda label, change: F.struct(label.alias("l"), change.alias("c"))
    parts = (F.when(F.col("_old").isNull(), F.array(part(F.col("label"), F.col("change_usd"))))
             .when(excess > 0, F.array(part(F.lit("Winback"), wb), part(F.lit("Up Sell"), excess)))
             .otherwise(F.array(part(F.lit("Winback"), F.col("change_usd")))))
    out = rows.withColumn("_p", F.explode(parts))
    local = F.when(F.col("_old").isNull(), F.col("change_local")).otherwise((F.col("_p.c") * loc_ratio).cast(MONEY2))
    return out.withColumn("change_local", local.cast(MONEY2)).withColumn("label", F.col("_p.l")) \
        .withColumn("change_usd", F.col("_p.c").cast(MONEY2)).drop("_p", "_old")


def apply_winbacks(bridge: DataFrame, keys: Sequence[str] = CUSTOMER_KEY, labels: Sequence[str] = ("New",), days: int = 186,
                   months_per_period: int = 1, others: DataFrame | None = None) -> DataFrame:
    """The bridge with qualifying New rows replaced by their win-back parts, as ``winbacks`` finds them.

    The bridge's own balances tell when a key last had ARR. ``others`` are balances of months that it lacks, with its columns.
    A bridge without its Flat rows has a column ``_joined``: if true, a balance without a row in the period before was the same there.
    """
    rows = bridge.withColumn("_own", F.lit(True))
    if others is not None:
        rows = rows.unionByName(others, allowMissingColumns=True).repartition("customer_id")
    month = F.year("period_date") * 12 + F.month("period_date")
    earlier = Window.partitionBy(*keys).orderBy(month)

    def latest(side: str, months: int) -> Column:
        held = F.when(F.col(f"{side}_usd") > 0, F.struct(
            F.col("period_date" if side == "current" else "prior_date").alias("e"), F.col(f"{side}_usd").cast(MONEY2).alias("old")))
        return F.max(held).over(earlier.rangeBetween(Window.unboundedPreceding, -months))

    # months before the prior date: later periods' prior balances, and current ones for a month without a next
    rows = rows.withColumns({"_c": latest("current", months_per_period + 1), "_p": latest("prior", 1)})
    if "_joined" in bridge.columns:
        alone = F.count("*").over(earlier.rangeBetween(-months_per_period, -months_per_period)) == 0
        same = F.struct(F.last_day(F.add_months("prior_date", -months_per_period)).alias("e"), F.col("prior_usd").cast(MONEY2).alias("old"))
        rows = rows.withColumn("_p", F.greatest("_p", F.when(F.col("_joined") & (F.col("prior_usd") > 0) & alone, same))).drop("_joined")
    rows = rows.where("_own").withColumn("_last", F.greatest("_c", "_p"))
    back = F.col("label").isin(*labels) & (F.datediff("period_date", F.add_months("_last.e", 1)) < days)
    return _split_returns(rows.withColumn("_old", F.when(back, F.col("_last.old"))).drop("_own", "_c", "_p", "_last"))


def latest_contract_start(lines: DataFrame, catalog: DataFrame | None = None, grain: str | None = None) -> DataFrame:
    """Contract starts per customer key (end customer, else bill-to), and per ``grain`` of the SKU's ``catalog`` row if named."""
    if grain:
        lines = lines.join(broadcast_if_small(catalog.select("sku", grain)), "sku")
    return lines.select(F.coalesce("end_customer_id", "customer_id").alias("_cust"),
                        F.col("date_start").alias("_start"), *([grain] if grain else [])).distinct()


def lapsed_renewals(winback_rows: DataFrame, lines: DataFrame, days: int = 94) -> DataFrame:
    """Winback rows shortly after the latest contract start become Lapsed Renewal."""
    starts = latest_contract_start(lines)
    keys = winback_rows.select("period_date", "customer_id").distinct()
    j = keys.join(starts, (F.col("customer_id") == F.col("_cust")) & (F.col("_start") <= F.col("period_date")))
    last = j.groupBy("period_date", "customer_id").agg(F.max("_start").alias("_latest"))
    out = winback_rows.join(last, ["period_date", "customer_id"], "left")
    out = out.withColumn("days_since_start", F.datediff("period_date", "_latest"))
    lapsed = (F.col("label") == "Winback") & (F.col("days_since_start") < days)
    return out.withColumn("label", F.when(lapsed, F.lit("Lapsed Renewal")).otherwise(F.col("label"))).drop("_latest")


# ---------------------------------------------------------------- B13: ramps

def ramp_totals(lines: DataFrame, intervals: DataFrame, rates: DataFrame, catalog: DataFrame | None = None,
                grain: str | None = None, months_per_period: int = 1) -> DataFrame:
    """Scheduled ramp ARR in USD per customer, currency and period end, and per ``grain`` of the SKU's ``catalog`` row if named."""
    return sum_ramps(ramp_amounts(lines, intervals, rates), catalog, grain, months_per_period)


def ramp_amounts(lines: DataFrame, intervals: DataFrame, rates: DataFrame) -> DataFrame:
    """Every scheduled ramp with its customer, SKU, month end and constant rate, to be summed by ``sum_ramps``."""
    from tallyspark.plans.billing import ramp_steps, with_rates
    return with_rates(ramp_steps(lines, intervals).withColumn("fx_month", F.col("month_end")), rates).select(
        "customer_id", "currency", "sku", "month_end", "ramp_local", "rate_cc")


def sum_ramps(r: DataFrame, catalog: DataFrame | None = None, grain: str | None = None, months_per_period: int = 1) -> DataFrame:
    by = [grain] if grain else []
    if grain:
        r = r.join(broadcast_if_small(catalog.select("sku", grain)), "sku")
    month = F.col("month_end") if months_per_period == 1 else F.last_day(F.add_months(F.trunc("month_end", "quarter"), 2))
    return r.groupBy("customer_id", "currency", *by, month.alias("period_date")).agg(
        F.round(F.sum(F.col("ramp_local") * F.col("rate_cc")).cast(WIDE), 2).cast(MONEY2).alias("ramp_usd"))


def ramp_movements(bridge: DataFrame, ramps: DataFrame) -> DataFrame:
    """Up Sell rows with the period's ramp total carved out as Price Ramp."""
    up = bridge.where(F.col("label") == "Up Sell")
    j = null_safe_join(up, ramps, ["period_date", "customer_id", "currency"], "left")
    j = j.withColumn("ramp_usd", F.when(F.col("ramp_usd") > 0, F.col("ramp_usd")))
    return carve(j, "ramp_usd", "Price Ramp").drop("ramp_usd")


# ---------------------------------------------------------------- B15: annotation

def dominant_entity(ledger: DataFrame, calendar: DataFrame) -> DataFrame:
    """Entity with the largest ARR of each customer over a period's two dates (alphabetical on ties)."""
    e = ledger.groupBy("customer_id", "snapshot_date", "entity").agg(F.sum("arr_usd").alias("_s"))
    cal = F.broadcast(calendar.select("period_date", "prior_date"))
    j = e.join(cal, (F.col("snapshot_date") == F.col("period_date")) | (F.col("snapshot_date") == F.col("prior_date")))
    g = j.groupBy("customer_id", "period_date", "entity").agg(F.sum("_s").alias("_s"))
    w = Window.partitionBy("customer_id", "period_date").orderBy(F.col("_s").desc(), F.col("entity").asc())
    return g.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(
        "customer_id", "period_date", "entity")


def annotate_bridge(bridge: DataFrame, ledger: DataFrame, accounts: DataFrame,
                    calendar: DataFrame | None = None) -> DataFrame:
    """Account name and dominant selling entity on each customer-grain row."""
    from tallyspark.plans.ledger import customer_dimension
    cal = calendar if calendar is not None else month_calendar(ledger)
    names = customer_dimension(accounts).select(F.col("account_id").alias("customer_id"), "account_name")
    return bridge.join(names, "customer_id", "left").join(dominant_entity(ledger, cal),
                                                          ["customer_id", "period_date"], "left")


# ---------------------------------------------------------------- summaries and tie-outs

#: Label families of the yearly summary.
SUMMARY_FAMILIES = {"New": "new", "Up Sell": "up_sell", "Downgrade": "churn", "Churn": "churn",
                    "Flat": "flat", "Rounding": "flat", "N/A": "flat"}


def bridge_summary(bridge: DataFrame) -> DataFrame:
    """Change per calendar year, one column per label family, and the total."""
    fam = F.create_map(*[F.lit(x) for kv in SUMMARY_FAMILIES.items() for x in kv])
    df = bridge.withColumn("_fam", fam[F.col("label")]).withColumn("year", F.year("period_date"))
    fams = ["new", "up_sell", "churn", "flat"]
    p = df.groupBy("year").pivot("_fam", fams).agg(F.sum("change_usd"))
    cols = [F.coalesce(F.col(f), F.lit(0)).cast(MONEY2).alias(f) for f in fams]
    p = p.select("year", *cols)
    return p.withColumn("total", sum((F.col(f) for f in fams[1:]), F.col(fams[0])).cast(MONEY2))


def bridge_tie_out(customer: DataFrame, product: DataFrame, tol: float = 1.0) -> DataFrame:
    """Customer-periods where customer-grain and summed product-grain changes differ beyond ``tol``."""
    keys = ["period_date", "customer_id", "currency"]
    c = customer.groupBy(*keys).agg(F.sum("change_usd").alias("customer_change"))
    p = product.groupBy(*keys).agg(F.sum("change_usd").alias("group_change"))
    j = null_safe_join(c, p, keys, "full")
    z = F.lit(0).cast(MONEY2)
    j = j.select(*keys, F.coalesce("customer_change", z).cast(MONEY2).alias("customer_change"),
                 F.coalesce("group_change", z).cast(MONEY2).alias("group_change"))
    j = j.withColumn("diff", (F.col("customer_change") - F.col("group_change")).cast(MONEY2))
    return j.where(F.abs("diff") > tol)


def label_family_tie_out(customer: DataFrame, product: DataFrame) -> DataFrame:
    """Customer-grain and product-grain change per year and label family, with each side's year and grand totals.

    Churn and Downgrade are one family, every other label is its own. A single
    movement of a customer can be several between products, so families may
    differ; the totals of a year agree but for rounding.
    """
    family = F.when(F.col("label").isin("Churn", "Downgrade"), "Churn").otherwise(F.col("label")).alias("family")
    zero = F.lit(0).cast(MONEY2)
    sides = customer.select(F.year("period_date").alias("year"), family, F.col("change_usd").alias("c"), zero.alias("g")).unionByName(
        product.select(F.year("period_date").alias("year"), family, zero.alias("c"), F.col("change_usd").alias("g")))
    out = sides.groupBy("year", "family").agg(F.sum("c").alias("customer_usd"), F.sum("g").alias("group_usd")) \
        .withColumn("diff", F.col("group_usd") - F.col("customer_usd"))
    for scope, by in (("year", Window.partitionBy("year")), ("total", Window.partitionBy())):  # a dozen rows per year
        for side in ("customer", "group"):
            out = out.withColumn(f"{side}_{scope}_usd", F.sum(f"{side}_usd").over(by))
    return out.select("year", "family", *[F.col(c).cast(MONEY2).alias(c) for c in out.columns[2:]])


# ---------------------------------------------------------------- jobs

def _movements(spark: SparkSession, base: str) -> DataFrame:
    return customer_movements(Tables(spark, base).arr_ledger)


def run_period_delta(spark: SparkSession, base: str) -> DataFrame:
    return period_delta(Tables(spark, base).arr_ledger).select(
        "period_date", "prior_date", "customer_id", "currency", "prior_usd", "current_usd", "change_usd",
        "prior_local", "current_local", "change_local")


def run_arr_by_level(spark: SparkSession, base: str) -> DataFrame:
    return arr_by_level(Tables(spark, base).arr_ledger)


def run_classify_movements(spark: SparkSession, base: str) -> DataFrame:
    return _movements(spark, base).select("period_date", "customer_id", "currency", "prior_usd", "current_usd",
                                          "change_usd", "label")


def run_cross_and_downsell(spark: SparkSession, base: str) -> DataFrame:
    return group_movements(Tables(spark, base).arr_ledger).select(
        "period_date", "customer_id", "currency", "product_group", "prior_usd", "current_usd", "change_usd", "label")


def run_price_uplift(spark: SparkSession, base: str) -> DataFrame:
    return price_uplift(_movements(spark, base)).select("period_date", "customer_id", "currency", "change_usd", "label")


def run_product_swaps(spark: SparkSession, base: str) -> DataFrame:
    return product_swaps(group_movements(Tables(spark, base).arr_ledger)).select(
        "period_date", "customer_id", "currency", "product_group", "label", "change_usd")


def run_winbacks(spark: SparkSession, base: str) -> DataFrame:
    ledger = Tables(spark, base).arr_ledger
    return winbacks(customer_movements(ledger), ledger).select(
        "period_date", "customer_id", "currency", "label", "change_usd", "winback_days", "wip_flag")


def run_lapsed_renewals(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    wb = winbacks(customer_movements(t.arr_ledger), t.arr_ledger)
    return lapsed_renewals(wb.where("label = 'Winback'"), t.contract_lines).select(
        "period_date", "customer_id", "currency", "label", "change_usd", "days_since_start")


def run_ramp_movements(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    ramps = ramp_totals(t.contract_lines, t.price_intervals, t.fx_rates)
    return ramp_movements(customer_movements(t.arr_ledger), ramps).select(
        "period_date", "customer_id", "currency", "label", "change_usd")


def run_annotate_bridge(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return annotate_bridge(customer_movements(t.arr_ledger), t.arr_ledger, t.accounts).select(
        "period_date", "customer_id", "currency", "label", "account_name", "entity")


def run_bridge_summary(spark: SparkSession, base: str) -> DataFrame:
    return bridge_summary(_movements(spark, base))


def run_bridge_tie_out(spark: SparkSession, base: str) -> DataFrame:
    ledger = Tables(spark, base).arr_ledger
    return bridge_tie_out(customer_movements(ledger), group_movements(ledger))


def run_label_family_tie_out(spark: SparkSession, base: str) -> DataFrame:
    ledger = Tables(spark, base).arr_ledger
    return label_family_tie_out(customer_movements(ledger), group_movements(ledger))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CALENDAR_SQL = """
SELECT strftime(d, '%YM%m') AS period, last_day(d - INTERVAL 1 MONTH) AS prior_date, d AS period_date
FROM (SELECT DISTINCT snapshot_date AS d FROM arr_ledger)
WHERE d > (SELECT min(snapshot_date) FROM arr_ledger)
"""

PERIOD_DELTA_SQL = f"""
WITH cal AS ({_CALENDAR_SQL}),
l AS (SELECT * FROM arr_ledger WHERE overage_flag IS DISTINCT FROM 'Y'),
k AS (SELECT DISTINCT cal.period_date, cal.prior_date, l.customer_id, l.currency
      FROM cal JOIN l ON l.snapshot_date IN (cal.period_date, cal.prior_date)),
s AS (
  SELECT k.period_date, k.prior_date, k.customer_id, k.currency,
    round(coalesce(sum(CASE WHEN l.snapshot_date = k.prior_date THEN CAST(l.arr_usd AS DECIMAL(28,6)) END), 0), 2) AS prior_usd,
    round(coalesce(sum(CASE WHEN l.snapshot_date = k.period_date THEN CAST(l.arr_usd AS DECIMAL(28,6)) END), 0), 2) AS current_usd,
    round(coalesce(sum(CASE WHEN l.snapshot_date = k.prior_date THEN CAST(l.arr_local AS DECIMAL(28,6)) END), 0), 2) AS prior_local,
    round(coalesce(sum(CASE WHEN l.snapshot_date = k.period_date THEN CAST(l.arr_local AS DECIMAL(28,6)) END), 0), 2) AS current_local
  FROM k JOIN l ON l.customer_id = k.customer_id AND l.currency IS NOT DISTINCT FROM k.currency
       AND l.snapshot_date IN (k.period_date, k.prior_date)
  GROUP BY 1, 2, 3, 4)
SELECT period_date, prior_date, customer_id, currency, prior_usd, current_usd, current_usd - prior_usd AS change_usd,
       prior_local, current_local, current_local - prior_local AS change_local
FROM s
"""

ARR_BY_LEVEL_SQL = f"""
WITH cal AS ({_CALENDAR_SQL}),
l AS (SELECT cal.period_date, customer_id, currency, product_solution, product_group,
        CASE WHEN snapshot_date = prior_date THEN CAST(arr_usd AS DECIMAL(28,6)) ELSE 0 END AS p,
        CASE WHEN snapshot_date = period_date THEN CAST(arr_usd AS DECIMAL(28,6)) ELSE 0 END AS c
      FROM arr_ledger JOIN cal ON snapshot_date IN (period_date, prior_date) WHERE overage_flag IS DISTINCT FROM 'Y'),
s AS (SELECT 'customer' AS level, period_date, customer_id, currency, NULL AS product_solution, NULL AS product_group, sum(p) AS p, sum(c) AS c FROM l GROUP BY ALL
  UNION ALL SELECT 'customer_solution', period_date, customer_id, currency, product_solution, NULL, sum(p), sum(c) FROM l GROUP BY ALL
  UNION ALL SELECT 'customer_group', period_date, customer_id, currency, NULL, product_group, sum(p), sum(c) FROM l GROUP BY ALL
  UNION ALL SELECT 'solution', period_date, NULL, NULL, product_solution, NULL, sum(p), sum(c) FROM l GROUP BY ALL
  UNION ALL SELECT 'group', period_date, NULL, NULL, NULL, product_group, sum(p), sum(c) FROM l GROUP BY ALL
  UNION ALL SELECT 'company', period_date, NULL, NULL, NULL, NULL, sum(p), sum(c) FROM l GROUP BY ALL)
SELECT * EXCLUDE (p, c), round(p, 2) AS prior_usd, round(c, 2) AS current_usd, round(c, 2) - round(p, 2) AS change_usd FROM s
"""

_LABEL_SQL = """
CASE WHEN prior_usd = 0 AND current_usd > 0 THEN 'New'
     WHEN abs(change_usd) <= 1 THEN CASE WHEN change_usd = 0 THEN 'Flat' ELSE 'Rounding' END
     WHEN change_usd > 1 THEN 'Up Sell'
     WHEN change_usd < -1 AND current_usd > 0 THEN 'Downgrade'
     WHEN prior_usd > 0 AND current_usd = 0 THEN 'Churn'
     ELSE 'N/A' END
"""

CLASSIFY_MOVEMENTS_SQL = f"""
WITH d AS ({PERIOD_DELTA_SQL})
SELECT period_date, customer_id, currency, prior_usd, current_usd, change_usd, {_LABEL_SQL} AS label FROM d
"""

PRICE_UPLIFT_SQL = f"""
WITH c AS ({CLASSIFY_MOVEMENTS_SQL})
SELECT period_date, customer_id, currency, change_usd,
  CASE WHEN label = 'Up Sell' AND prior_usd > 0
        AND round(CAST(change_usd AS DOUBLE) / CAST(prior_usd AS DOUBLE) * 100, 2)
            < CASE WHEN period_date < DATE '2023-01-01' THEN 5.5 ELSE 10.5 END
       THEN 'Price Uplift' ELSE label END AS label
FROM c
"""

BRIDGE_SUMMARY_SQL = f"""
WITH c AS ({CLASSIFY_MOVEMENTS_SQL}),
f AS (SELECT year(period_date) AS year, change_usd,
        CASE WHEN label = 'New' THEN 'new' WHEN label = 'Up Sell' THEN 'up_sell'
             WHEN label IN ('Downgrade', 'Churn') THEN 'churn' ELSE 'flat' END AS fam FROM c)
SELECT year,
  CAST(coalesce(sum(CASE WHEN fam = 'new' THEN change_usd END), 0) AS DECIMAL(18,2)) AS new,
  CAST(coalesce(sum(CASE WHEN fam = 'up_sell' THEN change_usd END), 0) AS DECIMAL(18,2)) AS up_sell,
  CAST(coalesce(sum(CASE WHEN fam = 'churn' THEN change_usd END), 0) AS DECIMAL(18,2)) AS churn,
  CAST(coalesce(sum(CASE WHEN fam = 'flat' THEN change_usd END), 0) AS DECIMAL(18,2)) AS flat,
  CAST(sum(change_usd) AS DECIMAL(18,2)) AS total
FROM f GROUP BY year
"""

_GROUP_DELTA_SQL = f"""
WITH cal AS ({_CALENDAR_SQL}),
l AS (SELECT * FROM arr_ledger WHERE overage_flag IS DISTINCT FROM 'Y'),
k AS (SELECT DISTINCT cal.period_date, cal.prior_date, l.customer_id, l.currency, l.product_group
      FROM cal JOIN l ON l.snapshot_date IN (cal.period_date, cal.prior_date)),
s AS (
  SELECT k.period_date, k.prior_date, k.customer_id, k.currency, k.product_group,
    round(coalesce(sum(CASE WHEN l.snapshot_date = k.prior_date THEN CAST(l.arr_usd AS DECIMAL(28,6)) END), 0), 2) AS prior_usd,
    round(coalesce(sum(CASE WHEN l.snapshot_date = k.period_date THEN CAST(l.arr_usd AS DECIMAL(28,6)) END), 0), 2) AS current_usd
  FROM k JOIN l ON l.customer_id = k.customer_id AND l.currency IS NOT DISTINCT FROM k.currency
       AND l.product_group IS NOT DISTINCT FROM k.product_group
       AND l.snapshot_date IN (k.period_date, k.prior_date)
  GROUP BY 1, 2, 3, 4, 5),
c AS (SELECT *, current_usd - prior_usd AS change_usd FROM s)
SELECT *, {_LABEL_SQL} AS label FROM c
"""

CROSS_AND_DOWNSELL_SQL = f"""
WITH g AS ({_GROUP_DELTA_SQL}),
n AS (SELECT period_date, customer_id, currency,
        count(DISTINCT CASE WHEN current_usd > 0 THEN label END) AS cur_labels,
        count(DISTINCT CASE WHEN prior_usd > 0 THEN label END) AS pri_labels
      FROM g GROUP BY 1, 2, 3)
SELECT g.period_date, g.customer_id, g.currency, g.product_group, g.prior_usd, g.current_usd, g.change_usd,
  CASE WHEN g.label = 'New' AND n.cur_labels > 1 THEN 'Cross-sell'
       WHEN g.label = 'Churn' AND n.pri_labels > 1 THEN 'Downsell' ELSE g.label END AS label
FROM g JOIN n ON n.period_date = g.period_date AND n.customer_id = g.customer_id
  AND n.currency IS NOT DISTINCT FROM g.currency
"""

BRIDGE_TIE_OUT_SQL = f"""
WITH c AS ({CLASSIFY_MOVEMENTS_SQL}), g AS ({CROSS_AND_DOWNSELL_SQL}),
gs AS (SELECT period_date, customer_id, currency, sum(change_usd) AS group_change FROM g GROUP BY 1, 2, 3),
j AS (SELECT coalesce(c.period_date, gs.period_date) AS period_date, coalesce(c.customer_id, gs.customer_id) AS customer_id,
        coalesce(c.currency, gs.currency) AS currency,
        CAST(coalesce(c.change_usd, 0) AS DECIMAL(18,2)) AS customer_change,
        CAST(coalesce(gs.group_change, 0) AS DECIMAL(18,2)) AS group_change
      FROM c FULL JOIN gs ON c.period_date = gs.period_date AND c.customer_id = gs.customer_id
        AND c.currency IS NOT DISTINCT FROM gs.currency)
SELECT *, CAST(customer_change - group_change AS DECIMAL(18,2)) AS diff FROM j
WHERE abs(customer_change - group_change) > 1
"""

LABEL_FAMILY_TIE_OUT_SQL = f"""
WITH b AS (SELECT year(period_date) AS year, label, change_usd AS c, 0 AS g FROM ({CLASSIFY_MOVEMENTS_SQL})
           UNION ALL SELECT year(period_date), label, 0, change_usd FROM ({CROSS_AND_DOWNSELL_SQL})),
f AS (SELECT year, CASE WHEN label = 'Downgrade' THEN 'Churn' ELSE label END AS family, sum(c) AS c, sum(g) AS g FROM b GROUP BY ALL)
SELECT year, family, c AS customer_usd, g AS group_usd, g - c AS diff,
  (SELECT sum(c) FROM f y WHERE y.year = f.year) AS customer_year_usd, (SELECT sum(g) FROM f y WHERE y.year = f.year) AS group_year_usd,
  (SELECT sum(c) FROM f) AS customer_total_usd, (SELECT sum(g) FROM f) AS group_total_usd
FROM f
"""

WINBACKS_SQL = f"""
WITH c AS ({CLASSIFY_MOVEMENTS_SQL}),
cal AS ({_CALENDAR_SQL}),
n AS (SELECT c.*, cal.prior_date FROM c JOIN cal USING (period_date) WHERE label = 'New'),
t AS (SELECT snapshot_date, customer_id, currency, round(sum(CAST(arr_usd AS DECIMAL(28,6))), 2) AS total
      FROM arr_ledger WHERE overage_flag IS DISTINCT FROM 'Y' GROUP BY 1, 2, 3),
e AS (SELECT n.*, t.snapshot_date AS e_date, t.total AS old,
        row_number() OVER (PARTITION BY n.period_date, n.customer_id, n.currency ORDER BY t.snapshot_date DESC) AS rn
      FROM n JOIN t ON t.customer_id = n.customer_id AND t.currency IS NOT DISTINCT FROM n.currency
        AND t.total > 0 AND t.snapshot_date < n.prior_date),
q AS (SELECT *, (period_date - CAST(e_date + INTERVAL 1 MONTH AS DATE)) AS days FROM e WHERE rn = 1)
SELECT period_date, customer_id, currency, 'Winback' AS label, CAST(least(change_usd, old) AS DECIMAL(18,2)) AS change_usd,
       CAST(days AS INTEGER) AS winback_days, CASE WHEN days <= 90 THEN 'Y' ELSE 'N' END AS wip_flag
FROM q WHERE days < 186
UNION ALL
SELECT period_date, customer_id, currency, 'Up Sell', CAST(change_usd - old AS DECIMAL(18,2)), CAST(days AS INTEGER),
       CASE WHEN days <= 90 THEN 'Y' ELSE 'N' END
FROM q WHERE days < 186 AND change_usd > old
"""
