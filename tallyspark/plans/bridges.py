"""Full ARR bridges at group, solution and customer grain.

Each bridge is the same chain of stages over a different key:

* group grain (customer, currency, product group): deltas, labels, cross-sell and
  downsell, price uplift, swaps, win-backs of returning products, then the
  recurrence of win-backs and reversals (``reversals.answer_movements``);
* solution grain: the same, after inheriting the group bridge's Downsell and
  Cross-sell totals onto its most negative and most positive rows;
* customer grain: deltas and labels, inherited Downsell / Cross-sell, price
  uplift, win-backs, lapsed renewals, the recurrence with scheduled ramps, and the
  account name and dominant entity.

All periods run in one plan. Every stage stays within one customer, so the period deltas
(far fewer rows than the ledger) are dealt out by customer once; the later stages are
windows, aggregates and joins that keep this layout, and no row moves again. Most periods of
a key are Flat, and the later stages would only pass them on. So the labelled deltas are stored
as soon as they are summed, and these rows go from there to the result, neither dealt out nor sorted. Of a bridge with several readers the
movements are stored too, in the shared checkpoint folder; its Flat rows are read from where they are.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.money import MONEY2
from tallyspark.operators.core import carve, null_safe_join
from tallyspark.plans import bridge as B
from tallyspark.plans.reversals import answer_movements
from tallyspark.session import job_folder
from tallyspark.sources.tables import Tables

CUSTOMER_SCOPE = ["period_date", "customer_id", "currency"]


def merge_labels(bridge: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, period and label: changes summed, balances kept."""
    return bridge.groupBy(*keys, "period_date", "prior_date", "label").agg(
        F.max("prior_usd").alias("prior_usd"), F.max("current_usd").alias("current_usd"),
        F.sum("change_usd").cast(MONEY2).alias("change_usd"), F.sum("change_local").cast(MONEY2).alias("change_local"))


def inherit_movements(bridge: DataFrame, group_bridge: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Carve the group bridge's Downsell total out of the scope's most negative row, Cross-sell out of the most positive."""
    total = lambda label: F.sum(F.when(F.col("label") == label, F.col("change_usd")))
    totals = group_bridge.where(F.col("label").isin("Downsell", "Cross-sell")).groupBy(*CUSTOMER_SCOPE).agg(
        total("Downsell").alias("_ds"), total("Cross-sell").alias("_cs"))
    df = bridge.withColumn("_own", F.lit(True)).unionByName(totals, allowMissingColumns=True).repartition("customer_id")
    tie = [F.col(k).asc_nulls_first() for k in keys if k not in CUSTOMER_SCOPE]
    scope = Window.partitionBy(*CUSTOMER_SCOPE)
    for amount, total_, change in (("_ds_amt", "_ds", F.col("change_usd").asc_nulls_last()), ("_cs_amt", "_cs", F.col("change_usd").desc_nulls_last())):
        first = (F.row_number().over(scope.orderBy(change, *tie)) == 1) & (F.col("change_usd") < 0 if total_ == "_ds" else F.col("change_usd") > 0)
        df = df.withColumn(amount, F.when(first, F.max(total_).over(scope)))
    df = df.where("_own")
    df = carve(df, "_ds_amt", "Downsell")
    df = carve(df, "_cs_amt", "Cross-sell")
    return df.drop("_own", "_ds", "_cs", "_ds_amt", "_cs_amt")


def lapsed_in_bridge(bridge: DataFrame, starts: DataFrame, days: int = 94) -> DataFrame:
    """Winback rows shortly after the latest contract start become Lapsed Renewal.

    ``starts`` are those of ``latest_contract_start``. If they name a product, only contracts for the row's product count.
    """
    product = [c for c in starts.columns if not c.startswith("_")]
    mine = starts.groupBy(F.col("_cust").alias("_customer")).agg(F.collect_set(F.struct(*product, "_start")).alias("_starts"))
    out = bridge.join(mine, (F.col("customer_id") == F.col("_customer")) & (F.col("label") == "Winback"), "left")
    known = F.filter("_starts", lambda s: reduce(Column.__and__, [s[c] == F.col(c) for c in product], s["_start"] <= F.col("period_date")))
    latest = F.array_max(F.transform(known, lambda s: s["_start"]))
    lapsed = (F.col("label") == "Winback") & (F.datediff("period_date", latest) < days)
    return out.withColumn("label", F.when(lapsed, F.lit("Lapsed Renewal")).otherwise(F.col("label"))).drop("_customer", "_starts")


def _checkpoint(df: DataFrame) -> DataFrame:
    """``df`` stored for several readers. Columns in Parquet take a fraction of the space of checkpointed rows."""
    path = f"{job_folder(df.sparkSession, 'steps')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _split_flat(bridge: DataFrame, keys: Sequence[str], calendar: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that the later stages need, and the finished Flat ones, which they would only pass on.

    The first have a column ``_joined``: the period before is one of the bridge's, so a balance without a row there was Flat.
    A Flat row stays with them if no period follows, as no other row tells its balance.
    """
    periods = calendar.select("period_date", "prior_date")
    known = lambda column, of, name: periods.select(F.col(of).alias(column), F.lit(True).alias(name)).distinct()
    periods = periods.join(F.broadcast(known("period_date", "prior_date", "_followed")), "period_date", "left") \
        .join(F.broadcast(known("prior_date", "period_date", "_joined")), "prior_date", "left") \
        .select("period_date", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("_followed", "_joined")])
    rows = _checkpoint(bridge.drop("period", "prior_local", "current_local").join(F.broadcast(periods), "period_date"))
    done = (F.col("label") == "Flat") & F.col("_followed")
    flat = rows.where(done).select(*keys, "period_date", "prior_date", F.lit("Flat").alias("source_label"), F.lit("Flat").alias("label"),
                                   "prior_usd", "current_usd", F.lit(0).cast(MONEY2).alias("change_usd"), "change_local")
    return rows.where(~done).drop("_followed"), flat


def _finished(movements: DataFrame, flat: DataFrame, shared: bool) -> DataFrame:
    """The whole bridge. If it is ``shared``, the movements are stored; the ``flat`` rows are already."""
    return (_checkpoint(movements) if shared else movements).unionByName(flat)


def _beside_flat(moving: DataFrame, flat: DataFrame) -> DataFrame:
    """``moving`` with the ``flat`` balances that its customers hold while a product comes or goes.

    These decide between New and Cross-sell, Churn and Downsell. Column ``_aside`` marks them, as they are not part of the bridge.
    """
    turns = moving.where(F.col("label").isin("New", "Churn")).select("period_date", "customer_id").distinct()
    held = flat.where(F.col("current_usd") > 0).select(*CUSTOMER_SCOPE, "label", "prior_usd", "current_usd", "change_usd", "change_local")
    held = null_safe_join(held, turns, ["period_date", "customer_id"], "left_semi")
    return moving.unionByName(held.withColumn("_aside", F.lit(True)), allowMissingColumns=True)


def _other_months(ledger: DataFrame, keys: Sequence[str], months_per_period: int, before: DataFrame | None) -> DataFrame | None:
    """Balances that the win-back search needs besides the bridge's: months between quarter ends, or earlier periods."""
    if months_per_period > 1:
        return B.monthly_totals(ledger, keys).select(*keys, F.col("snapshot_date").alias("period_date"), F.col("total_usd").alias("current_usd"))
    return None if before is None else before.select(*keys, "period_date", "prior_date", "prior_usd", "current_usd")


# ---------------------------------------------------------------- grains
# ``calendar`` names the periods to build, by default all of the ledger. ``before`` is the finished bridge of
# earlier periods, for a ledger without their months. A ``shared`` bridge can be read several times without being built anew.

def group_bridge(ledger: DataFrame, grain: str = "product_group", months_per_period: int = 1, ramps: DataFrame | None = None,
                 starts: DataFrame | None = None, calendar: DataFrame | None = None, before: DataFrame | None = None,
                 shared: bool = False) -> DataFrame:
    """The bridge per customer, currency and ``grain``, with ramps and lapsed renewals of each product if given."""
    keys = ["customer_id", "currency", grain]
    calendar = _checkpoint(B.month_calendar(ledger, months_per_period)) if calendar is None else calendar
    d, flat = _split_flat(B.classify(B.period_delta(ledger, [grain], calendar, months_per_period)), keys, calendar)
    return _answered(_beside_flat(d, flat).repartition("customer_id"), flat, ledger, keys, months_per_period, ramps, starts, before, shared)


def solution_bridge(ledger: DataFrame, groups: DataFrame, grain: str = "product_solution", months_per_period: int = 1,
                    ramps: DataFrame | None = None, starts: DataFrame | None = None, calendar: DataFrame | None = None,
                    before: DataFrame | None = None, shared: bool = False) -> DataFrame:
    keys = ["customer_id", "currency", grain]
    calendar = _checkpoint(B.month_calendar(ledger, months_per_period)) if calendar is None else calendar
    d, flat = _split_flat(B.classify(B.period_delta(ledger, [grain], calendar, months_per_period)), keys, calendar)
    return _answered(inherit_movements(_beside_flat(d, flat), groups, keys), flat, ledger, keys, months_per_period, ramps, starts, before, shared)


def _answered(d: DataFrame, flat: DataFrame, ledger: DataFrame, keys: Sequence[str], months_per_period: int, ramps: DataFrame | None,
              starts: DataFrame | None, before: DataFrame | None, shared: bool) -> DataFrame:
    """The later stages, which both product grains share, and the finished ``flat`` rows."""
    d = B.cross_and_downsell(d).where(F.col("_aside").isNull()).drop("_aside")
    d = B.product_swaps(B.price_uplift(d, inclusive=True))
    d = B.apply_winbacks(d, keys, ("New", "Cross-sell"), months_per_period=months_per_period,
                         others=_other_months(ledger, keys, months_per_period, before))
    if starts is not None:
        d = lapsed_in_bridge(d, starts)
    # like the swaps, no local change without one in USD
    flat = flat.withColumn("change_local", F.lit(0).cast(MONEY2))
    return _finished(answer_movements(merge_labels(d, keys), keys, ramps, before=before), flat, shared)


def customer_bridge(ledger: DataFrame, groups: DataFrame, lines: DataFrame | None = None,
                    accounts: DataFrame | None = None, ramps: DataFrame | None = None, months_per_period: int = 1,
                    calendar: DataFrame | None = None, before: DataFrame | None = None, shared: bool = False) -> DataFrame:
    keys = ["customer_id", "currency"]
    calendar = _checkpoint(B.month_calendar(ledger, months_per_period)) if calendar is None else calendar
    d, flat = _split_flat(B.classify(B.period_delta(ledger, (), calendar, months_per_period)), keys, calendar)
    d = inherit_movements(d, groups, keys)
    d = B.apply_winbacks(B.price_uplift(d), keys, months_per_period=months_per_period,
                         others=_other_months(ledger, keys, months_per_period, before))
    if lines is not None:
        d = lapsed_in_bridge(d, B.latest_contract_start(lines))
    d = _finished(answer_movements(merge_labels(d, keys), keys, ramps, before=before), flat, shared)
    return d if accounts is None else B.annotate_bridge(d, ledger, accounts, calendar)


def all_bridges(ledger: DataFrame, lines: DataFrame | None = None, accounts: DataFrame | None = None,
                ramps: DataFrame | None = None, months_per_period: int = 1, products: dict[str, dict] | None = None,
                calendar: DataFrame | None = None, before: dict[str, DataFrame] | None = None, shared: bool = False) -> dict:
    """Group, solution and customer bridges; the group bridge is materialised first.

    ``products`` has the ``ramps`` and ``starts`` of each product grain, see ``product_terms``. If ``shared``, all three can be read several times.
    """
    products, before = products or {"product_group": {}, "product_solution": {}}, before or {}
    calendar = _checkpoint(B.month_calendar(ledger, months_per_period)) if calendar is None else calendar
    same = {"months_per_period": months_per_period, "calendar": calendar}
    groups = group_bridge(ledger, before=before.get("group"), shared=True, **same, **products["product_group"])
    customers = customer_bridge(ledger, groups, lines, accounts, ramps, before=before.get("customer"), **same,
                                shared=shared and accounts is None)
    return {
        "group": groups,
        "solution": solution_bridge(ledger, groups, before=before.get("solution"), shared=shared, **same, **products["product_solution"]),
        # names and selling entities take a pass over the ledger, so these rows are stored whole
        "customer": _checkpoint(customers) if shared and accounts is not None else customers,
    }


# ---------------------------------------------------------------- backfill

def period_runs(ledger: DataFrame, months_per_period: int = 1) -> DataFrame:
    """Every period of the ledger with its run order, oldest first."""
    cal = B.month_calendar(ledger, months_per_period)
    return cal.select("period", "prior_date", "period_date",
                      F.row_number().over(Window.orderBy("period_date")).cast("int").alias("run_order"))


def _committed(spark: SparkSession, path: str) -> DataFrame | None:
    from tallyspark.sources.sinks import _exists
    return spark.read.parquet(path) if _exists(spark, f"{path}/_SUCCESS") else None


def backfill_bridges(ledger: DataFrame, target: str, lines: DataFrame | None = None,
                     accounts: DataFrame | None = None, ramps: DataFrame | None = None,
                     periods_per_batch: int = 12) -> DataFrame:
    """Write all bridges under ``target`` oldest periods first, resuming after a stop.

    The recurrence makes every period depend on earlier ones, so the bridges are
    computed for all periods in one plan; they are then written in batches of
    periods, oldest first, group bridge before solution and customer bridges.
    Each batch replaces only its own ``period=`` partitions (dynamic overwrite)
    and is recorded in a manifest once committed; a restart skips recorded
    periods, so no period is missing or doubled.
    """
    spark = ledger.sparkSession
    runs = period_runs(ledger)
    manifest = f"{target.rstrip('/')}/_manifest"
    done = _committed(spark, manifest)
    todo = runs if done is None else runs.join(done.select("period", "grain").where("grain = 'customer'"),
                                                 "period", "left_anti")
    orders = [r.run_order for r in todo.select("run_order").orderBy("run_order").collect()]
    if orders:
        bridges = all_bridges(ledger, lines, accounts, ramps, shared=True)
        cal = runs.select("period", "period_date")
        for start in range(0, len(orders), periods_per_batch):
            batch = orders[start:start + periods_per_batch]
            sel = runs.where(F.col("run_order").isin(batch))
            for grain in ("group", "solution", "customer"):
                rows = bridges[grain].join(F.broadcast(cal), "period_date")
                rows = rows.join(F.broadcast(sel.select("period")), "period", "left_semi")
                rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
                    .partitionBy("period").parquet(f"{target.rstrip('/')}/{grain}")
                sel.withColumn("grain", F.lit(grain)).write.mode("append").parquet(manifest)
    return spark.read.parquet(manifest).where("grain = 'customer'").select(
        "period", "prior_date", "period_date", "run_order")


# ---------------------------------------------------------------- jobs

def _ramps(t: Tables, grain: str | None = None, months_per_period: int = 1) -> DataFrame:
    return B.ramp_totals(t.contract_lines, t.price_intervals, t.fx_rates, t.sku_catalog, grain, months_per_period)


def product_terms(t: Tables, grain: str, steps: DataFrame | None = None) -> dict:
    """Scheduled ramps and contract starts of each customer's products. ``steps`` are stored ``ramp_amounts``."""
    ramps = _ramps(t, grain) if steps is None else B.sum_ramps(steps, t.sku_catalog, grain)
    return {"ramps": ramps, "starts": B.latest_contract_start(t.contract_lines, t.sku_catalog, grain)}


def full_bridges(t: Tables, ledger: DataFrame | None = None, calendar: DataFrame | None = None,
                 before: dict[str, DataFrame] | None = None) -> dict:
    """All three monthly bridges with everything that the billing tables tell about their movements."""
    steps = _checkpoint(B.ramp_amounts(t.contract_lines, t.price_intervals, t.fx_rates))  # each bridge sums them by its own keys
    return all_bridges(t.arr_ledger if ledger is None else ledger, t.contract_lines, t.accounts, B.sum_ramps(steps), calendar=calendar, before=before,
                       products={grain: product_terms(t, grain, steps) for grain in ("product_group", "product_solution")})


def run_product_group_bridge(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return group_bridge(t.arr_ledger, **product_terms(t, "product_group"))


def run_product_solution_bridge(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return solution_bridge(t.arr_ledger, group_bridge(t.arr_ledger), **product_terms(t, "product_solution"))


def monthly_customer_bridge(t: Tables, accounts: DataFrame | None = None) -> DataFrame:
    """The customer bridge; with names and selling entities only if ``accounts`` are given, as these take another pass over the ledger."""
    calendar = _checkpoint(B.month_calendar(t.arr_ledger))
    return customer_bridge(t.arr_ledger, group_bridge(t.arr_ledger, calendar=calendar), t.contract_lines, accounts, _ramps(t), calendar=calendar)


def run_customer_bridge(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return monthly_customer_bridge(t, t.accounts)


def run_quarterly_customer_bridge(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    groups = group_bridge(t.arr_ledger, months_per_period=3)
    return customer_bridge(t.arr_ledger, groups, t.contract_lines, t.accounts, _ramps(t, months_per_period=3), months_per_period=3)


def run_bridge_backfill(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return backfill_bridges(t.arr_ledger, job_folder(spark, "bridges"), t.contract_lines, t.accounts, _ramps(t))


def _customer_stage(spark: SparkSession, base: str, labels: Sequence[str]) -> DataFrame:
    bridge = monthly_customer_bridge(Tables(spark, base))
    return bridge.where(F.col("label").isin(*labels)).select(
        "period_date", "customer_id", "currency", "source_label", "label", "change_usd", "change_local")


def run_win_back_losses(spark: SparkSession, base: str) -> DataFrame:
    return _customer_stage(spark, base, ("Win back Downgrade", "Win back Downsell"))


def run_uplift_reversals(spark: SparkSession, base: str) -> DataFrame:
    return _customer_stage(spark, base, ("Price Uplift Reversal",))


def run_expansion_reversals(spark: SparkSession, base: str) -> DataFrame:
    return _customer_stage(spark, base, ("Up Sell Reversal", "Cross-sell Reversal"))


__all__ = ["group_bridge", "solution_bridge", "customer_bridge", "all_bridges", "full_bridges", "backfill_bridges",
           "inherit_movements", "merge_labels", "period_runs"]
