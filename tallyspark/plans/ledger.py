"""Ledger consolidation and repair.

The month-end ARR ledger is assembled from the legacy upload and the billing
source, keyed by the resolved customer, then corrected by manual rules and
repaired (duplicates, currencies, local amounts, materiality, region and
segment, spikes and copied months). Every step is a DataFrame transform; rule
tables are matched with equi joins on the customer where a rule names one and
with a broadcast of the (hand-entered, small) wildcard rules otherwise.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.money import WIDE
from tallyspark.operators.core import broadcast_if_small, join_group_totals, not_overage, pick_by
from tallyspark.session import storage_root
from tallyspark.sources.tables import Tables

#: Fields a ledger rule can match on; a null rule value matches anything.
RULE_MATCH_FIELDS = ("customer_id", "sku", "product_family", "currency", "entity")


# ---------------------------------------------------------------- accounts

def choose_account_version(accounts: DataFrame) -> DataFrame:
    """One version per account: primary first, then not deleted, then latest update."""
    return pick_by(accounts, ["account_id"],
                   [F.col("is_primary"), ~F.col("is_deleted"), F.col("updated_at")])


def customer_dimension(accounts: DataFrame, enterprise_employees: int = 1500) -> DataFrame:
    """Current account row per id with enterprise flag and region from the territory code."""
    acc = choose_account_version(accounts)
    terr = F.col("territory")
    region = F.when(terr.isNotNull() & (F.instr(terr, "-") > 0), F.substring_index(terr, "-", 1)) \
        .otherwise(F.col("region"))
    return acc.select(
        "account_id", F.trim("account_name").alias("account_name"), "parent_id", "employees",
        F.coalesce(F.col("employees") >= enterprise_employees, F.lit(False)).alias("enterprise"),
        region.alias("region_derived"), "is_deleted", "updated_at")


# ---------------------------------------------------------------- legacy upload

def _blank_null(c):
    t = F.trim(c)
    return F.when(t == "", None).otherwise(t)


def normalize_family(col) -> F.Column:
    """Family name without case, stray spaces or a trailing ``Suite``."""
    t = F.trim(F.regexp_replace(F.trim(col), "(?i)\\s+suite$", ""))
    t = F.when(t == "", None).otherwise(t)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(t.substr(F.lit(2), F.length(t))))


def normalize_legacy(upload: DataFrame) -> DataFrame:
    """Typed, normalised legacy rows (one per input row, soft deletes removed)."""
    cur = F.upper(_blank_null(F.col("currency")))
    flag = F.coalesce(F.upper(_blank_null(F.col("overage_flag"))), F.lit("N"))
    return upload.where(F.col("is_deleted") == 0).select(
        F.last_day("snapshot_date").alias("snapshot_date"), "customer_id",
        normalize_family(F.col("product_family")).alias("product_family"),
        _blank_null(F.col("sku")).alias("sku"), flag.alias("overage_flag"), cur.alias("currency"),
        "arr_usd", "arr_local", "uploaded_at")


def load_legacy(upload: DataFrame) -> DataFrame:
    """Legacy history netted to one month-end row per customer, family, SKU, flag and currency, floored at 0."""
    keys = ["snapshot_date", "customer_id", "product_family", "sku", "overage_flag", "currency"]
    def exact_sum(c):
        return F.sum(F.col(c).cast(WIDE)).cast("double")

    return normalize_legacy(upload).groupBy(*keys).agg(
        F.greatest(exact_sum("arr_usd"), F.lit(0.0)).alias("arr_usd"),
        F.greatest(exact_sum("arr_local"), F.lit(0.0)).alias("arr_local"))


# ---------------------------------------------------------------- enrichment and stitching

def enrich_ledger(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ledger rolled up to its grain with the customer's and parent's names."""
    keys = ["snapshot_date", "customer_id", "sku", "currency", "overage_flag"]
    grain = ledger.groupBy(*keys).agg(F.sum("arr_usd").alias("arr_usd"), F.sum("arr_local").alias("arr_local"))
    dim = customer_dimension(accounts)
    cust = dim.select(F.col("account_id").alias("_cid"), "account_name", "parent_id")
    par = dim.select(F.col("account_id").alias("_pid"), F.col("account_name").alias("parent_name"))
    out = grain.join(cust, F.col("customer_id") == F.col("_cid"), "left") \
        .join(par, F.col("parent_id") == F.col("_pid"), "left")
    return out.select(*keys, "arr_usd", "arr_local", "account_name", "parent_id", "parent_name")


def stitch_sources(legacy: DataFrame, ledger: DataFrame, accounts: DataFrame,
                   default_cutover: _dt.date) -> DataFrame:
    """Legacy rows before each customer's cut-over, billing rows from it."""
    cut = choose_account_version(accounts).select(F.col("account_id").alias("customer_id"), "cutover_date")
    k = F.lit(default_cutover).cast("date")
    leg = load_legacy(legacy).join(cut, "customer_id", "left") \
        .where(F.col("snapshot_date") < F.coalesce("cutover_date", k)) \
        .select("snapshot_date", "customer_id", "product_family", "currency", "arr_usd",
                F.lit("legacy").alias("record_source"))
    bil = ledger.where(F.col("record_source") == "billing").join(cut, "customer_id", "left") \
        .where(F.col("snapshot_date") >= F.coalesce("cutover_date", k)) \
        .select("snapshot_date", "customer_id", "product_family", "currency", "arr_usd",
                F.lit("billing").alias("record_source"))
    return leg.unionByName(bil)


def stitch_with_carve_ins(legacy: DataFrame, ledger: DataFrame, accounts: DataFrame, default_cutover: _dt.date,
                          family: str, family_month: _dt.date, entity: str) -> DataFrame:
    """One ARR history per month end, customer and product family, each from a single source.

    From a customer's cut-over on that is ``billing``. Before it, ``family`` at ``family_month`` comes
    from billing too (source ``family``), all else from ``legacy``; where legacy has nothing,
    billing rows of the acquired ``entity`` count (``acquired``). Both tables are summed together
    in one grouping, and the source is chosen from the sums.
    """
    amounts = ("legacy", "billing", "acquired")
    keys = ["snapshot_date", "customer_id", "product_family"]
    usd = F.col("arr_usd").cast(WIDE)
    none = F.lit(None).cast(WIDE)
    old = load_legacy(legacy).select(*keys, usd.alias("legacy"), none.alias("billing"), none.alias("acquired"))
    new = ledger.where(F.col("record_source") == "billing").select(
        "snapshot_date", "customer_id", normalize_family(F.col("product_family")).alias("product_family"), none.alias("legacy"),
        usd.alias("billing"), F.when(F.col("entity") == entity, usd).alias("acquired"))
    sums = old.unionByName(new).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in amounts])
    cut = choose_account_version(accounts).select(F.col("account_id").alias("customer_id"), "cutover_date")
    carved = F.col("product_family").eqNullSafe(F.lit(family)) & (F.col("snapshot_date") == F.lit(family_month))
    source = (F.when(F.col("snapshot_date") >= F.coalesce("cutover_date", F.lit(default_cutover)), "billing").when(carved, "family")
              .when(F.col("legacy").isNotNull(), "legacy").otherwise("acquired"))
    amount = F.when(F.col("source").isin("billing", "family"), F.col("billing")).when(F.col("source") == "legacy", F.col("legacy")) \
        .otherwise(F.col("acquired"))
    return sums.join(cut, "customer_id", "left").withColumn("source", source).select(
        *keys, "source", amount.cast("double").alias("arr_usd")).where(F.col("arr_usd").isNotNull())


# ---------------------------------------------------------------- de-duplication

def drop_shadowed(ledger: DataFrame, secondary_entity: str) -> DataFrame:
    """Drop the secondary entity's rows where another entity reports the same key."""
    keys = ["snapshot_date", "customer_id", "sku", "currency"]
    df = join_group_totals(ledger, keys, [
        F.max((F.col("entity") != secondary_entity).cast("int")).alias("_other")])
    shadowed = (F.col("entity") == secondary_entity) & (F.col("_other") == 1)
    return df.where(~F.coalesce(shadowed, F.lit(False))).drop("_other")


def drop_excess_duplicates(ledger: DataFrame, tol: float = 1.0) -> DataFrame:
    """Keep one row per (family, amount) only in customer-months inflated by repeats beyond ``tol``."""
    keys = ["customer_id", "snapshot_date"]
    distinct_total = ledger.distinct().groupBy(*keys).agg(F.sum("arr_usd").alias("_distinct"))
    all_total = ledger.groupBy(*keys).agg(F.sum("arr_usd").alias("_all"))
    flags = all_total.join(distinct_total, keys).select(
        *keys, ((F.col("_all") - F.col("_distinct")) > tol).alias("_excess"))
    df = ledger.join(flags, keys, "left")
    others = [c for c in ledger.columns if c not in ("customer_id", "snapshot_date", "product_family", "arr_usd")]
    w = Window.partitionBy("customer_id", "snapshot_date", "product_family", "arr_usd") \
        .orderBy(*[F.col(c).asc_nulls_first() for c in others])
    ex = df.where(F.col("_excess")).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    keep = df.where(~F.col("_excess"))
    return keep.unionByName(ex).drop("_excess")


# ---------------------------------------------------------------- rules

def _rule_condition(row_alias: str = "r", rule_alias: str = "u") -> F.Column:
    cond = (F.col(f"{rule_alias}.date_from") <= F.col(f"{row_alias}.snapshot_date")) & \
           (F.col(f"{row_alias}.snapshot_date") <= F.col(f"{rule_alias}.date_to"))
    for f in RULE_MATCH_FIELDS:
        if f == "customer_id":
            continue
        cond = cond & (F.col(f"{rule_alias}.{f}").isNull() | (F.col(f"{rule_alias}.{f}") == F.col(f"{row_alias}.{f}")))
    return cond


def match_rules(rows: DataFrame, rules: DataFrame, row_key: str = "_row") -> DataFrame:
    """Pairs (row key, rule columns) of every rule matching every row.

    Rules naming a customer join on it (hash shuffle); wildcard-customer rules are
    hand-entered and few, so they are broadcast once their count is checked.
    """
    r = rows.alias("r")
    named = rules.where(F.col("customer_id").isNotNull()).alias("u")
    wild = rules.where(F.col("customer_id").isNull()).alias("u")
    rule_cols = [F.col(f"u.{c}").alias(f"rule_{c}") for c in rules.columns]
    a = r.join(named, (F.col("r.customer_id") == F.col("u.customer_id")) & _rule_condition()) \
        .select(F.col(f"r.{row_key}").alias(row_key), *rule_cols)
    b = r.join(broadcast_if_small(wild), _rule_condition()).select(F.col(f"r.{row_key}").alias(row_key), *rule_cols)
    return a.unionByName(b)


def month_ends_between(start, end) -> F.Column:
    """Array of month ends from the month of ``start`` to that of ``end``."""
    return F.transform(F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("interval 1 month")),
                       lambda d: F.last_day(d))


def numbered(ledger: DataFrame) -> DataFrame:
    """``ledger`` with a number per row in ``_row``, kept on shared storage.

    Rules are matched by these numbers in several passes. Without the copy, a
    computed ledger could be numbered anew in each pass, and rules would hit other rows.
    """
    storage_root(ledger.sparkSession)
    return ledger.withColumn("_row", F.monotonically_increasing_id()).checkpoint()


def apply_corrections(ledger: DataFrame, rules: DataFrame, keep: Sequence[str] = (),
                      insert_values: Mapping[str, F.Column] | None = None) -> DataFrame:
    """Delete, then merge, then insert rows according to the manual rules.

    ``keep`` names further ledger columns carried through unchanged; on inserted
    rows they are null unless ``insert_values`` gives an expression over the
    rule's columns.
    """
    keep = list(keep)
    insert_values = dict(insert_values or {})
    rows = numbered(ledger)
    deletes = match_rules(rows, rules.where(F.col("action") == "delete")).select("_row").distinct()
    rows = rows.join(deletes, "_row", "left_anti")
    merges = match_rules(rows, rules.where(F.col("action") == "merge"))
    best = pick_by(merges, ["_row"], [F.col("rule_rule_id")],
                   ["rule_set_product_family", "rule_set_currency", "rule_set_arr_usd"])
    rows = rows.join(best, "_row", "left").select(
        "snapshot_date", "customer_id", "sku",
        F.coalesce("rule_set_product_family", "product_family").alias("product_family"),
        F.coalesce("rule_set_currency", "currency").alias("currency"), "entity",
        F.coalesce("rule_set_arr_usd", "arr_usd").alias("arr_usd"), "record_source", *keep)
    types = dict(ledger.dtypes)
    ins = rules.where((F.col("action") == "insert") & F.col("customer_id").isNotNull()
                      & F.col("set_arr_usd").isNotNull())
    ins = ins.select(F.explode(month_ends_between(F.col("date_from"), F.col("date_to"))).alias("snapshot_date"),
                     "customer_id", "sku", F.col("set_product_family").alias("product_family"),
                     F.col("set_currency").alias("currency"), "entity",
                     F.col("set_arr_usd").alias("arr_usd"), F.lit("manual").alias("record_source"),
                     *[insert_values.get(c, F.lit(None)).cast(types[c]).alias(c) for c in keep])
    return rows.unionByName(ins)


def apply_overrides(ledger: DataFrame, rules: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Override family and currency for matched rows, noting the old values.

    ``keep`` names further ledger columns carried through unchanged.
    """
    rows = numbered(ledger)
    m = match_rules(rows, rules.where(F.col("action") == "override"))
    best = pick_by(m, ["_row"], [F.col("rule_rule_id")],
                   ["rule_rule_id", "rule_set_product_family", "rule_set_currency"])
    out = rows.join(best, "_row", "left")
    note = F.when(F.col("rule_rule_id").isNotNull(), F.concat(
        F.lit("rule "), F.col("rule_rule_id").cast("string"), F.lit(": product_family="),
        F.coalesce(F.col("product_family"), F.lit("null")), F.lit("; currency="),
        F.coalesce(F.col("currency"), F.lit("null"))))
    return out.select(
        "snapshot_date", "customer_id", "sku",
        F.coalesce("rule_set_product_family", "product_family").alias("product_family"),
        F.coalesce("rule_set_currency", "currency").alias("currency"), "arr_usd", note.alias("audit_note"), *keep)


# ---------------------------------------------------------------- currency

def latest_currency(ledger: DataFrame) -> DataFrame:
    """Per customer, the currency at its latest month with a known currency (alphabetically first on ties)."""
    g = ledger.where(F.col("currency").isNotNull()).groupBy("customer_id", "snapshot_date") \
        .agg(F.min("currency").alias("latest_currency"))
    return pick_by(g, ["customer_id"], [F.col("snapshot_date")], ["latest_currency"])


def fill_currency(ledger: DataFrame) -> DataFrame:
    """Missing currencies from the customer's latest known one, else USD."""
    out = ledger.join(latest_currency(ledger), "customer_id", "left")
    return out.withColumn("currency_filled", F.coalesce("currency", "latest_currency", F.lit("USD"))) \
        .drop("latest_currency")


def cc_rates(rates: DataFrame) -> DataFrame:
    return rates.where(F.col("fx_type") == "cc").groupBy("currency", "fx_date").agg(F.max("fx_rate").alias("_cc"))


def harmonize_currency(ledger: DataFrame, rates: DataFrame) -> DataFrame:
    """Positive rows restated in the customer's latest currency."""
    pos = ledger.where(F.col("arr_usd") > 0)
    last = pos.groupBy("customer_id").agg(F.max("snapshot_date").alias("_last"))
    tgt = pos.join(last, "customer_id").where(F.col("snapshot_date") == F.col("_last")) \
        .groupBy("customer_id").agg(F.count_distinct("currency").alias("_n"), F.min("currency").alias("_c"))
    tgt = tgt.select("customer_id", F.when(F.col("_n") == 1, F.col("_c")).otherwise(F.lit("USD")).alias("_target"))
    cc = cc_rates(rates)
    out = ledger.join(tgt, "customer_id", "left").join(
        F.broadcast(cc), (F.col("_target") == cc.currency) & (F.col("snapshot_date") == cc.fx_date), "left") \
        .drop(cc.currency).drop("fx_date")
    rate = F.when(F.col("_target") == "USD", F.lit(1.0)).otherwise(F.col("_cc"))
    p = F.col("arr_usd") > 0
    return out.select("snapshot_date", "customer_id", "sku",
                      F.when(p, F.col("_target")).otherwise(F.col("currency")).alias("currency"), "arr_usd",
                      F.when(p, F.col("arr_usd") / rate).otherwise(F.col("arr_local")).alias("arr_local"))


def repair_local_amounts(ledger: DataFrame, rates: DataFrame, tol: float = 1.0,
                         keep: Sequence[str] = ()) -> DataFrame:
    """Relabel local-equals-USD rows as USD and recompute local amounts off by more than ``tol``.

    ``keep`` names further columns carried through unchanged.
    """
    cc = cc_rates(rates).withColumnRenamed("currency", "_rc")
    df = ledger.join(F.broadcast(cc), (F.col("currency") == F.col("_rc")) & (F.col("snapshot_date") == F.col("fx_date")),
                     "left")
    foreign = F.col("currency").isNotNull() & (F.col("currency") != "USD")
    same = foreign & (F.abs(F.col("arr_local") - F.col("arr_usd")) <= tol)
    recalc = foreign & ~same & F.col("_cc").isNotNull() & \
        (F.abs(F.col("arr_local") - F.col("arr_usd") / F.col("_cc")) > tol)
    return df.select(
        "snapshot_date", "customer_id", "sku",
        F.when(same, F.lit("USD")).otherwise(F.col("currency")).alias("currency"),
        F.when(same, F.lit(1.0)).when(recalc, F.col("_cc")).otherwise(F.col("fx_rate")).alias("fx_rate"),
        "arr_usd",
        F.when(same, F.col("arr_usd")).when(recalc, F.col("arr_usd") / F.col("_cc"))
        .otherwise(F.col("arr_local")).alias("arr_local"),
        (same | recalc).alias("repaired"), *keep)


# ---------------------------------------------------------------- materiality, region and segment

def materiality_floor(ledger: DataFrame, floor: float = 50.0) -> DataFrame:
    """Zero every row of customer-months whose total ARR is below ``floor``."""
    df = join_group_totals(ledger, ["customer_id", "snapshot_date"], [F.sum(F.col("arr_usd").cast(WIDE)).alias("_total")])
    low = F.col("_total") < floor
    return df.withColumn("arr_usd_floored", F.when(low, F.lit(0.0)).otherwise(F.col("arr_usd"))) \
        .withColumn("arr_local_floored", F.when(low, F.lit(0.0)).otherwise(F.col("arr_local"))).drop("_total")


def assign_region_segment(ledger: DataFrame, entity_regions: Mapping[str, str], since: _dt.date,
                          enterprise_arr: float = 100000.0) -> DataFrame:
    """Blank regions from the selling entity; Enterprise when mean row ARR since ``since`` is large."""
    spark = ledger.sparkSession
    emap = spark.createDataFrame(list(entity_regions.items()), "_ent string, _map_region string")
    mean = ledger.where(F.col("snapshot_date") >= F.lit(since).cast("date")) \
        .groupBy("customer_id").agg(F.avg(F.col("arr_usd").cast(WIDE)).alias("_mean"))
    df = ledger.join(F.broadcast(emap), F.col("entity") == F.col("_ent"), "left").join(mean, "customer_id", "left")
    region = F.when(F.trim(F.coalesce(F.col("region"), F.lit(""))) != "", F.col("region")).otherwise(F.col("_map_region"))
    seg = F.when(F.col("_mean") >= enterprise_arr, F.lit("Enterprise")).otherwise(F.col("segment"))
    return df.withColumn("region_filled", region).withColumn("segment_new", seg).drop("_ent", "_map_region", "_mean")


# ---------------------------------------------------------------- spikes and copies

def _flagged_months(rules: DataFrame, action: str) -> DataFrame:
    r = rules.where((F.col("action") == action) & F.col("customer_id").isNotNull())
    return r.select("customer_id", "rule_id", "copy_from",
                    F.explode(month_ends_between(F.col("date_from"), F.col("date_to"))).alias("snapshot_date"))


def spike_runs(rules: DataFrame) -> DataFrame:
    """Runs of consecutive flagged months per customer with the month after each run."""
    flagged = _flagged_months(rules, "smooth").select("customer_id", "snapshot_date").distinct()
    idx = F.year("snapshot_date") * 12 + F.month("snapshot_date")
    w = Window.partitionBy("customer_id").orderBy("snapshot_date")
    runs = flagged.withColumn("_run", idx - F.row_number().over(w))
    ends = runs.groupBy("customer_id", "_run").agg(F.min("snapshot_date").alias("run_start"),
                                                   F.max("snapshot_date").alias("run_end"))
    ends = ends.withColumn("source_month", F.last_day(F.add_months("run_end", 1)))
    return runs.join(ends, ["customer_id", "_run"]).drop("_run")


def smooth_spikes(ledger: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flagged spike months replaced by the rows of the month after each run; returns (ledger, log)."""
    runs = spike_runs(rules)
    months = runs.select("customer_id", "snapshot_date", "source_month")
    keep_flag = ~not_overage()
    base = ledger.join(months.select("customer_id", "snapshot_date"), ["customer_id", "snapshot_date"], "left_anti")
    run_rows = ledger.join(months.select("customer_id", "snapshot_date"), ["customer_id", "snapshot_date"], "left_semi")
    kept_overage = run_rows.where(keep_flag)
    src = ledger.where(not_overage()).withColumnRenamed("snapshot_date", "source_month")
    copies = src.join(months, ["customer_id", "source_month"]).drop("source_month")
    out = base.unionByName(kept_overage).unionByName(copies.select(*ledger.columns))
    log = runs.select("customer_id", "run_start", "run_end", "source_month").distinct()
    return out, log


def copy_snapshots(ledger: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customer-months replaced by copies of another month's rows; returns (ledger, log)."""
    plan = _flagged_months(rules.where(F.col("copy_from").isNotNull()), "copy")
    plan = pick_by(plan, ["customer_id", "snapshot_date"], [F.col("rule_id")], ["copy_from", "rule_id"]) \
        .withColumn("copy_from", F.last_day("copy_from"))
    base = ledger.join(plan.select("customer_id", "snapshot_date"), ["customer_id", "snapshot_date"], "left_anti")
    src = ledger.withColumnRenamed("snapshot_date", "copy_from")
    copies = src.join(plan, ["customer_id", "copy_from"]).select(*ledger.columns)
    log = plan.select("customer_id", F.col("snapshot_date").alias("target_month"),
                      F.col("copy_from").alias("source_month"), "rule_id")
    return base.unionByName(copies), log


# ---------------------------------------------------------------- allocation of support and splits

def spread_support(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Support ARR added to the customer's other positive rows pro rata (kept when there are none)."""
    cat = catalog.select(F.col("sku").alias("_sku"), F.col("category").alias("_cat"))
    df = ledger.join(F.broadcast(cat), F.col("sku") == F.col("_sku"), "left") \
        .withColumn("_support", F.coalesce(F.col("_cat") == "support", F.lit(False)))
    recv = ~F.col("_support") & (F.col("arr_usd") > 0)
    keys = ["customer_id", "snapshot_date", "currency"]
    df = join_group_totals(df, keys, [
        F.sum(F.when(F.col("_support"), F.col("arr_usd"))).alias("_s"),
        F.sum(F.when(recv, F.col("arr_usd"))).alias("_base")])
    has_base = F.col("_base").isNotNull() & (F.col("_base") > 0)
    new = F.when(recv, F.col("arr_usd") + F.coalesce(F.col("_s"), F.lit(0.0)) * F.col("arr_usd") / F.col("_base")) \
        .otherwise(F.col("arr_usd"))
    out = df.where(~F.col("_support") | ~has_base).withColumn("arr_usd_new", new)
    return out.drop("_sku", "_cat", "_support", "_s", "_base")


def split_rows(ledger: DataFrame, catalog: DataFrame, eligible: F.Column | None = None,
               main_share: float = 0.7) -> DataFrame:
    """Split positive rows of SKUs with a split hierarchy into main and split parts."""
    cat = catalog.select(F.col("sku").alias("_sku"), "split_group", "split_solution")
    df = ledger.join(F.broadcast(cat), F.col("sku") == F.col("_sku"), "left")
    cond = (F.col("arr_usd") > 0) & F.col("split_group").isNotNull()
    if eligible is not None:
        cond = cond & eligible
    df = df.withColumn("_split", cond)
    whole = F.struct(F.lit("whole").alias("part"), F.col("product_group").alias("pg"),
                     F.col("product_solution").alias("ps"), F.lit(1.0).alias("k"))
    main = F.struct(F.lit("main").alias("part"), F.col("product_group").alias("pg"),
                    F.col("product_solution").alias("ps"), F.lit(main_share).alias("k"))
    split = F.struct(F.lit("split").alias("part"), F.col("split_group").alias("pg"),
                     F.col("split_solution").alias("ps"), F.lit(round(1 - main_share, 10)).alias("k"))
    parts = F.when(F.col("_split"), F.array(main, split)).otherwise(F.array(whole))
    df = df.withColumn("_p", F.explode(parts))
    return df.select(
        "snapshot_date", "customer_id", "sku", F.col("_p.pg").alias("product_group"),
        F.col("_p.ps").alias("product_solution"), F.col("_p.part").alias("part"),
        (F.col("arr_usd") * F.col("_p.k")).alias("arr_usd"), (F.col("arr_local") * F.col("_p.k")).alias("arr_local"))


def split_when_coowned(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Split only in customer-months with positive ARR in exactly two splittable groups."""
    splittable = catalog.where(F.col("split_group").isNotNull()).select(
        F.col("product_group").alias("_sg")).distinct()
    df = ledger.join(F.broadcast(splittable), F.col("product_group") == F.col("_sg"), "left")
    g = df.where(F.col("_sg").isNotNull()).groupBy("customer_id", "snapshot_date", "product_group") \
        .agg(F.sum("arr_usd").alias("_t")).where(F.col("_t") > 0) \
        .groupBy("customer_id", "snapshot_date").agg(F.count(F.lit(1)).alias("_n"))
    df = ledger.join(g, ["customer_id", "snapshot_date"], "left")
    return split_rows(df, catalog, eligible=F.coalesce(F.col("_n") == 2, F.lit(False)))


# ---------------------------------------------------------------- jobs

#: Default parameters of the registered ledger jobs.
DEFAULT_CUTOVER = _dt.date(2023, 1, 1)
DEFAULT_SECONDARY_ENTITY = "Westmark Data"
DEFAULT_SEGMENT_SINCE = _dt.date(2024, 1, 1)
#: Home region of each selling entity, used where a ledger row's region is blank.
DEFAULT_ENTITY_REGIONS = {
    "Eastbridge Systems": "NA", "Crestline Labs": "EMEA", "Midland Apps": "NA",
    "Northwind Holdings": "EMEA", "Southvale Software": "LATAM", "Westmark Data": "APAC",
}


def run_customer_dimension(spark: SparkSession, base: str) -> DataFrame:
    return customer_dimension(Tables(spark, base).accounts)


def run_load_legacy_arr(spark: SparkSession, base: str) -> DataFrame:
    from tallyspark.session import job_folder
    out = load_legacy(Tables(spark, base).legacy_arr)
    path = job_folder(spark, "legacy_arr_normalised")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_enrich_ledger(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return enrich_ledger(t.arr_ledger, t.accounts)


def run_stitch_sources(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return stitch_sources(t.legacy_arr, t.arr_ledger, t.accounts, DEFAULT_CUTOVER)


#: Cut-over of customers without one of their own where slices are carved in, and the slices that billing provides
#: before it: a family's month, and an acquired entity.
CARVE_INS = (_dt.date(2022, 1, 1), "Atlas", _dt.date(2021, 12, 31), "Northwind Holdings")


def run_stitch_carve_ins(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return stitch_with_carve_ins(t.legacy_arr, t.arr_ledger, t.accounts, *CARVE_INS)


def run_drop_shadowed(spark: SparkSession, base: str) -> DataFrame:
    return drop_shadowed(Tables(spark, base).arr_ledger, DEFAULT_SECONDARY_ENTITY).select(
        "snapshot_date", "customer_id", "sku", "currency", "entity", "arr_usd")


def run_drop_excess_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return drop_excess_duplicates(Tables(spark, base).arr_ledger).select(
        "snapshot_date", "customer_id", "sku", "product_family", "currency", "arr_usd", "arr_local", "entity")


def run_apply_corrections(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return apply_corrections(t.arr_ledger, t.ledger_rules)


def run_apply_overrides(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return apply_overrides(t.arr_ledger, t.ledger_rules)


def run_fill_currency(spark: SparkSession, base: str) -> DataFrame:
    return fill_currency(Tables(spark, base).arr_ledger).select(
        "snapshot_date", "customer_id", "sku", "currency", "currency_filled", "arr_usd")


def run_harmonize_currency(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return harmonize_currency(t.arr_ledger, t.fx_rates)


def run_repair_local_amounts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return repair_local_amounts(t.arr_ledger, t.fx_rates)


def run_materiality_floor(spark: SparkSession, base: str) -> DataFrame:
    return materiality_floor(Tables(spark, base).arr_ledger).select(
        "snapshot_date", "customer_id", "sku", "arr_usd", "arr_usd_floored", "arr_local_floored")


def run_assign_region_segment(spark: SparkSession, base: str) -> DataFrame:
    out = assign_region_segment(Tables(spark, base).arr_ledger, DEFAULT_ENTITY_REGIONS, DEFAULT_SEGMENT_SINCE)
    return out.select("snapshot_date", "customer_id", "sku", "entity", "region_filled", "segment_new")


def run_smooth_spikes(spark: SparkSession, base: str) -> DataFrame:
    from tallyspark.session import job_folder
    t = Tables(spark, base)
    out, log = smooth_spikes(t.arr_ledger, t.ledger_rules)
    log.write.mode("overwrite").parquet(job_folder(spark, "smooth_spikes_log"))
    return out.select("snapshot_date", "customer_id", "sku", "overage_flag", "arr_usd", "arr_local")


def run_copy_snapshots(spark: SparkSession, base: str) -> DataFrame:
    from tallyspark.session import job_folder
    t = Tables(spark, base)
    out, log = copy_snapshots(t.arr_ledger, t.ledger_rules)
    log.write.mode("overwrite").parquet(job_folder(spark, "copy_snapshots_log"))
    return out.select("snapshot_date", "customer_id", "sku", "currency", "arr_usd", "arr_local")


def run_spread_support(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return spread_support(t.arr_ledger, t.sku_catalog).select(
        "snapshot_date", "customer_id", "currency", "sku", "arr_usd", "arr_usd_new")


def run_split_by_percent(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return split_rows(t.arr_ledger, t.sku_catalog)


def run_split_when_coowned(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return split_when_coowned(t.arr_ledger, t.sku_catalog)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ACCOUNT_VERSION_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id
  ORDER BY is_primary DESC, is_deleted ASC, updated_at DESC) AS rn FROM accounts) WHERE rn = 1
"""

CUSTOMER_DIMENSION_SQL = f"""
SELECT account_id, trim(account_name) AS account_name, parent_id, employees,
  coalesce(employees >= 1500, false) AS enterprise,
  CASE WHEN territory IS NOT NULL AND strpos(territory, '-') > 0 THEN split_part(territory, '-', 1)
       ELSE region END AS region_derived,
  is_deleted, updated_at
FROM ({_ACCOUNT_VERSION_SQL})
"""

_NORMAL_LEGACY_SQL = """
SELECT last_day(snapshot_date) AS snapshot_date, customer_id,
  CASE WHEN f = '' THEN NULL ELSE upper(f[1]) || lower(f[2:]) END AS product_family,
  nullif(trim(sku), '') AS sku,
  coalesce(upper(nullif(trim(overage_flag), '')), 'N') AS overage_flag,
  upper(nullif(trim(currency), '')) AS currency, arr_usd, arr_local
FROM (SELECT *, trim(regexp_replace(trim(product_family), '(?i)\\s+suite$', '')) AS f FROM legacy_arr)
WHERE is_deleted = 0
"""

LOAD_LEGACY_ARR_SQL = f"""
SELECT snapshot_date, customer_id, product_family, sku, overage_flag, currency,
  greatest(sum(arr_usd), 0) AS arr_usd, greatest(sum(arr_local), 0) AS arr_local
FROM ({_NORMAL_LEGACY_SQL}) GROUP BY ALL
"""

ENRICH_LEDGER_SQL = f"""
WITH d AS ({CUSTOMER_DIMENSION_SQL}),
g AS (SELECT snapshot_date, customer_id, sku, currency, overage_flag, sum(arr_usd) AS arr_usd, sum(arr_local) AS arr_local
      FROM arr_ledger GROUP BY ALL)
SELECT g.*, c.account_name, c.parent_id, p.account_name AS parent_name
FROM g LEFT JOIN d c ON c.account_id = g.customer_id LEFT JOIN d p ON p.account_id = c.parent_id
"""

STITCH_SOURCES_SQL = f"""
WITH a AS ({_ACCOUNT_VERSION_SQL}),
leg AS ({LOAD_LEGACY_ARR_SQL})
SELECT l.snapshot_date, l.customer_id, l.product_family, l.currency, l.arr_usd, 'legacy' AS record_source
FROM leg l LEFT JOIN a ON a.account_id = l.customer_id
WHERE l.snapshot_date < coalesce(a.cutover_date, DATE '2023-01-01')
UNION ALL
SELECT b.snapshot_date, b.customer_id, b.product_family, b.currency, b.arr_usd, 'billing'
FROM arr_ledger b LEFT JOIN a ON a.account_id = b.customer_id
WHERE b.record_source = 'billing' AND b.snapshot_date >= coalesce(a.cutover_date, DATE '2023-01-01')
"""

STITCH_CARVE_INS_SQL = f"""
WITH leg AS ({LOAD_LEGACY_ARR_SQL}),
v AS ({_ACCOUNT_VERSION_SQL}),
bil AS (SELECT snapshot_date, customer_id, entity, arr_usd, regexp_replace(trim(product_family), '\\s+suite$', '', 'i') AS f
        FROM arr_ledger WHERE record_source = 'billing'),
r AS (SELECT snapshot_date, customer_id, product_family, 'legacy' AS kind, arr_usd FROM leg UNION ALL
      SELECT snapshot_date, customer_id, upper(left(nullif(trim(f), ''), 1)) || lower(substr(nullif(trim(f), ''), 2)),
             CASE WHEN entity = 'Northwind Holdings' THEN 'acquired' ELSE 'other' END, arr_usd FROM bil),
k AS (SELECT r.*, r.snapshot_date >= coalesce(v.cutover_date, DATE '2022-01-01') AS after,
             r.snapshot_date = DATE '2021-12-31' AND r.product_family IS NOT DISTINCT FROM 'Atlas' AS carved,
             bool_or(kind = 'legacy') OVER (PARTITION BY r.snapshot_date, r.customer_id, r.product_family) AS has_legacy
      FROM r LEFT JOIN v ON v.account_id = r.customer_id)
SELECT snapshot_date, customer_id, product_family,
  CASE WHEN after THEN 'billing' WHEN carved THEN 'family' WHEN has_legacy THEN 'legacy' ELSE 'acquired' END AS source, sum(arr_usd) AS arr_usd
FROM k WHERE CASE WHEN after OR carved THEN kind <> 'legacy' WHEN has_legacy THEN kind = 'legacy' ELSE kind = 'acquired' END
GROUP BY ALL
"""

DROP_SHADOWED_SQL = """
SELECT snapshot_date, customer_id, sku, currency, entity, arr_usd FROM arr_ledger l
WHERE NOT (entity = 'Westmark Data' AND EXISTS (
  SELECT 1 FROM arr_ledger o WHERE o.snapshot_date = l.snapshot_date AND o.customer_id = l.customer_id
    AND o.sku IS NOT DISTINCT FROM l.sku AND o.currency IS NOT DISTINCT FROM l.currency AND o.entity <> l.entity))
"""

DROP_EXCESS_DUPLICATES_SQL = """
WITH t AS (SELECT customer_id, snapshot_date, sum(arr_usd) AS a FROM arr_ledger GROUP BY 1, 2),
d AS (SELECT customer_id, snapshot_date, sum(arr_usd) AS d FROM (SELECT DISTINCT * FROM arr_ledger) GROUP BY 1, 2),
f AS (SELECT t.customer_id, t.snapshot_date, (a - d) > 1 AS excess FROM t JOIN d USING (customer_id, snapshot_date)),
r AS (SELECT l.*, f.excess, row_number() OVER (PARTITION BY l.customer_id, l.snapshot_date, l.product_family, l.arr_usd
        ORDER BY sku NULLS FIRST, product_group NULLS FIRST, product_solution NULLS FIRST, currency NULLS FIRST,
                 fx_rate NULLS FIRST, arr_local NULLS FIRST, overage_flag NULLS FIRST, entity NULLS FIRST,
                 segment NULLS FIRST, region NULLS FIRST, record_source NULLS FIRST, loaded_at NULLS FIRST) AS rn
      FROM arr_ledger l JOIN f USING (customer_id, snapshot_date))
SELECT snapshot_date, customer_id, sku, product_family, currency, arr_usd, arr_local, entity FROM r
WHERE NOT excess OR rn = 1
"""

_RULE_MATCH_SQL = """
u.date_from <= l.snapshot_date AND l.snapshot_date <= u.date_to
AND (u.customer_id IS NULL OR u.customer_id = l.customer_id) AND (u.sku IS NULL OR u.sku = l.sku)
AND (u.product_family IS NULL OR u.product_family = l.product_family)
AND (u.currency IS NULL OR u.currency = l.currency) AND (u.entity IS NULL OR u.entity = l.entity)
"""

APPLY_CORRECTIONS_SQL = f"""
WITH l AS (SELECT row_number() OVER () AS rid, * FROM arr_ledger),
kept AS (SELECT * FROM l WHERE NOT EXISTS (SELECT 1 FROM ledger_rules u WHERE u.action = 'delete' AND {_RULE_MATCH_SQL})),
m AS (SELECT l.rid, u.rule_id, u.set_product_family, u.set_currency, u.set_arr_usd,
        row_number() OVER (PARTITION BY l.rid ORDER BY u.rule_id DESC) AS rn
      FROM kept l JOIN ledger_rules u ON u.action = 'merge' AND {_RULE_MATCH_SQL})
SELECT k.snapshot_date, k.customer_id, k.sku, coalesce(m.set_product_family, k.product_family) AS product_family,
  coalesce(m.set_currency, k.currency) AS currency, k.entity, coalesce(m.set_arr_usd, k.arr_usd) AS arr_usd,
  k.record_source
FROM kept k LEFT JOIN m ON m.rid = k.rid AND m.rn = 1
UNION ALL
SELECT CAST(last_day(d) AS DATE), customer_id, sku, set_product_family, set_currency, entity, set_arr_usd, 'manual'
FROM (SELECT *, unnest(generate_series(date_trunc('month', date_from), date_trunc('month', date_to), INTERVAL 1 MONTH)) AS d
      FROM ledger_rules WHERE action = 'insert' AND customer_id IS NOT NULL AND set_arr_usd IS NOT NULL)
"""

APPLY_OVERRIDES_SQL = f"""
WITH l AS (SELECT row_number() OVER () AS rid, * FROM arr_ledger),
m AS (SELECT l.rid, u.rule_id, u.set_product_family, u.set_currency,
        row_number() OVER (PARTITION BY l.rid ORDER BY u.rule_id DESC) AS rn
      FROM l JOIN ledger_rules u ON u.action = 'override' AND {_RULE_MATCH_SQL})
SELECT l.snapshot_date, l.customer_id, l.sku, coalesce(m.set_product_family, l.product_family) AS product_family,
  coalesce(m.set_currency, l.currency) AS currency, l.arr_usd,
  CASE WHEN m.rule_id IS NOT NULL THEN 'rule ' || CAST(m.rule_id AS VARCHAR) || ': product_family='
       || coalesce(l.product_family, 'null') || '; currency=' || coalesce(l.currency, 'null') END AS audit_note
FROM l LEFT JOIN m ON m.rid = l.rid AND m.rn = 1
"""

FILL_CURRENCY_SQL = """
WITH k AS (SELECT customer_id, snapshot_date, min(currency) AS c FROM arr_ledger WHERE currency IS NOT NULL GROUP BY 1, 2),
z AS (SELECT customer_id, c FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date DESC) AS rn FROM k) WHERE rn = 1)
SELECT l.snapshot_date, l.customer_id, l.sku, l.currency, coalesce(l.currency, z.c, 'USD') AS currency_filled, l.arr_usd
FROM arr_ledger l LEFT JOIN z USING (customer_id)
"""

HARMONIZE_CURRENCY_SQL = """
WITH p AS (SELECT * FROM arr_ledger WHERE arr_usd > 0),
lm AS (SELECT customer_id, max(snapshot_date) AS m FROM p GROUP BY 1),
t AS (SELECT p.customer_id, CASE WHEN count(DISTINCT p.currency) = 1 THEN min(p.currency) ELSE 'USD' END AS target
      FROM p JOIN lm ON lm.customer_id = p.customer_id AND p.snapshot_date = lm.m GROUP BY 1),
cc AS (SELECT currency, fx_date, max(fx_rate) AS r FROM fx_rates WHERE fx_type = 'cc' GROUP BY 1, 2)
SELECT l.snapshot_date, l.customer_id, l.sku,
  CASE WHEN l.arr_usd > 0 THEN t.target ELSE l.currency END AS currency, l.arr_usd,
  CASE WHEN l.arr_usd > 0 THEN l.arr_usd / (CASE WHEN t.target = 'USD' THEN 1 ELSE cc.r END) ELSE l.arr_local END AS arr_local
FROM arr_ledger l LEFT JOIN t USING (customer_id)
LEFT JOIN cc ON cc.currency = t.target AND cc.fx_date = l.snapshot_date
"""

REPAIR_LOCAL_AMOUNTS_SQL = """
WITH cc AS (SELECT currency, fx_date, max(fx_rate) AS r FROM fx_rates WHERE fx_type = 'cc' GROUP BY 1, 2),
j AS (SELECT l.*, cc.r,
        l.currency IS NOT NULL AND l.currency <> 'USD' AND abs(l.arr_local - l.arr_usd) <= 1 AS same
      FROM arr_ledger l LEFT JOIN cc ON cc.currency = l.currency AND cc.fx_date = l.snapshot_date),
k AS (SELECT *, coalesce(currency IS NOT NULL AND currency <> 'USD' AND NOT same AND r IS NOT NULL
        AND abs(arr_local - arr_usd / r) > 1, false) AS recalc FROM j)
SELECT snapshot_date, customer_id, sku, CASE WHEN same THEN 'USD' ELSE currency END AS currency,
  CASE WHEN same THEN 1.0 WHEN recalc THEN r ELSE fx_rate END AS fx_rate, arr_usd,
  CASE WHEN same THEN arr_usd WHEN recalc THEN arr_usd / r ELSE arr_local END AS arr_local,
  coalesce(same, false) OR recalc AS repaired
FROM k
"""

MATERIALITY_FLOOR_SQL = """
SELECT snapshot_date, customer_id, sku, arr_usd,
  CASE WHEN sum(arr_usd) OVER (PARTITION BY customer_id, snapshot_date) < 50 THEN 0 ELSE arr_usd END AS arr_usd_floored,
  CASE WHEN sum(arr_usd) OVER (PARTITION BY customer_id, snapshot_date) < 50 THEN 0 ELSE arr_local END AS arr_local_floored
FROM arr_ledger
"""

ASSIGN_REGION_SEGMENT_SQL = """
WITH m AS (SELECT customer_id, avg(arr_usd) AS mean_arr FROM arr_ledger WHERE snapshot_date >= DATE '2024-01-01' GROUP BY 1),
e(entity, r) AS (VALUES ('Eastbridge Systems', 'NA'), ('Crestline Labs', 'EMEA'), ('Midland Apps', 'NA'),
  ('Northwind Holdings', 'EMEA'), ('Southvale Software', 'LATAM'), ('Westmark Data', 'APAC'))
SELECT l.snapshot_date, l.customer_id, l.sku, l.entity,
  CASE WHEN trim(coalesce(l.region, '')) <> '' THEN l.region ELSE e.r END AS region_filled,
  CASE WHEN m.mean_arr >= 100000 THEN 'Enterprise' ELSE l.segment END AS segment_new
FROM arr_ledger l LEFT JOIN e ON e.entity = l.entity LEFT JOIN m USING (customer_id)
"""

_RULE_MONTHS_SQL = """
SELECT customer_id, rule_id, copy_from, CAST(last_day(d) AS DATE) AS snapshot_date
FROM (SELECT *, unnest(generate_series(date_trunc('month', date_from), date_trunc('month', date_to), INTERVAL 1 MONTH)) AS d
      FROM ledger_rules WHERE action = '{action}' AND customer_id IS NOT NULL)
"""

SMOOTH_SPIKES_SQL = f"""
WITH f AS (SELECT DISTINCT customer_id, snapshot_date FROM ({_RULE_MONTHS_SQL.format(action='smooth')})),
r AS (SELECT *, year(snapshot_date) * 12 + month(snapshot_date)
        - row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS g FROM f),
s AS (SELECT r.customer_id, r.snapshot_date,
        CAST(last_day(max(r.snapshot_date) OVER (PARTITION BY r.customer_id, r.g) + INTERVAL 1 MONTH) AS DATE) AS src
      FROM r)
SELECT l.snapshot_date, l.customer_id, l.sku, l.overage_flag, l.arr_usd, l.arr_local FROM arr_ledger l
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.customer_id = l.customer_id AND s.snapshot_date = l.snapshot_date)
   OR l.overage_flag = 'Y'
UNION ALL
SELECT s.snapshot_date, l.customer_id, l.sku, l.overage_flag, l.arr_usd, l.arr_local
FROM s JOIN arr_ledger l ON l.customer_id = s.customer_id AND l.snapshot_date = s.src
WHERE l.overage_flag IS DISTINCT FROM 'Y'
"""

COPY_SNAPSHOTS_SQL = f"""
WITH p0 AS ({_RULE_MONTHS_SQL.format(action='copy')}),
p AS (SELECT customer_id, snapshot_date, last_day(copy_from) AS src FROM
        (SELECT *, row_number() OVER (PARTITION BY customer_id, snapshot_date ORDER BY rule_id DESC) AS rn
         FROM p0 WHERE copy_from IS NOT NULL) WHERE rn = 1)
SELECT l.snapshot_date, l.customer_id, l.sku, l.currency, l.arr_usd, l.arr_local FROM arr_ledger l
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.customer_id = l.customer_id AND p.snapshot_date = l.snapshot_date)
UNION ALL
SELECT p.snapshot_date, l.customer_id, l.sku, l.currency, l.arr_usd, l.arr_local
FROM p JOIN arr_ledger l ON l.customer_id = p.customer_id AND l.snapshot_date = p.src
"""

SPREAD_SUPPORT_SQL = """
WITH l AS (SELECT l.*, coalesce(s.category = 'support', false) AS sup FROM arr_ledger l LEFT JOIN sku_catalog s ON s.sku = l.sku),
g AS (SELECT customer_id, snapshot_date, currency, sum(CASE WHEN sup THEN arr_usd END) AS s,
        sum(CASE WHEN NOT sup AND arr_usd > 0 THEN arr_usd END) AS b FROM l GROUP BY 1, 2, 3)
SELECT l.snapshot_date, l.customer_id, l.currency, l.sku, l.arr_usd,
  CASE WHEN NOT l.sup AND l.arr_usd > 0 THEN l.arr_usd + coalesce(g.s, 0) * l.arr_usd / g.b ELSE l.arr_usd END AS arr_usd_new
FROM l JOIN g ON g.customer_id = l.customer_id AND g.snapshot_date = l.snapshot_date AND g.currency IS NOT DISTINCT FROM l.currency
WHERE NOT l.sup OR coalesce(g.b, 0) <= 0
"""

_SPLIT_SQL = """
SELECT l.snapshot_date, l.customer_id, l.sku, l.product_group, l.product_solution, 'whole' AS part, l.arr_usd, l.arr_local
FROM l WHERE NOT ({cond})
UNION ALL
SELECT l.snapshot_date, l.customer_id, l.sku, l.product_group, l.product_solution, 'main', l.arr_usd * 0.7, l.arr_local * 0.7
FROM l WHERE {cond}
UNION ALL
SELECT l.snapshot_date, l.customer_id, l.sku, l.split_group, l.split_solution, 'split', l.arr_usd * 0.3, l.arr_local * 0.3
FROM l WHERE {cond}
"""

SPLIT_BY_PERCENT_SQL = "WITH l AS (SELECT a.*, s.split_group, s.split_solution FROM arr_ledger a LEFT JOIN sku_catalog s ON s.sku = a.sku)\n" \
    + _SPLIT_SQL.format(cond="coalesce(l.arr_usd > 0 AND l.split_group IS NOT NULL, false)")

SPLIT_WHEN_COOWNED_SQL = """
WITH sg AS (SELECT DISTINCT product_group FROM sku_catalog WHERE split_group IS NOT NULL),
n AS (SELECT customer_id, snapshot_date, count(*) AS n FROM (
        SELECT customer_id, snapshot_date, product_group FROM arr_ledger WHERE product_group IN (SELECT product_group FROM sg)
        GROUP BY 1, 2, 3 HAVING sum(arr_usd) > 0) GROUP BY 1, 2),
l AS (SELECT a.*, s.split_group, s.split_solution, n.n FROM arr_ledger a LEFT JOIN sku_catalog s ON s.sku = a.sku
      LEFT JOIN n USING (customer_id, snapshot_date))
""" + _SPLIT_SQL.format(cond="coalesce(l.arr_usd > 0 AND l.split_group IS NOT NULL AND l.n = 2, false)")
