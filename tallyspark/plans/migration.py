"""Migration attribution: moves from legacy products to their successors.

A customer that drops a legacy ("classic") product and takes up its successor
shows a loss on one product and a gain on another. Migration attribution
relabels the matching parts of such movements as ``<label> - migration`` so that
churn and expansion reports show only real loss and growth.

The chain, per customer, currency and period:

1. *Pathway bridge* - every ledger row is tagged with its SKU's pathway name
   (from the catalog; ``USUAL`` when the SKU has none) and the period deltas are
   taken per solution x group x pathway.
2. *Candidates* - a shrinking or vanished source pathway qualifies when a
   permitted target pathway holds current ARR; a growing or new target qualifies
   when a permitted source held prior ARR. The best partner is the one with the
   most ARR; then only the most negative and the most positive candidate of the
   customer-period-currency are kept, and positive ones only in the customer's
   first month with one.
3. *Group bridge* - matched movements of equal sign are carved: the smaller of
   the two magnitudes becomes ``<label> - migration`` and carries its pathway.
4. *Solution bridge* - group migrations are lifted to the solution row with the
   same sign and base label, capped at its change.
5. *Customer bridge* - solution migrations are matched to same-sign customer
   movements: a gap of at most 3 % first, then an equal label, then the smallest
   gap, each migration used once and each movement until it is used up.

Permitted pathways and the SKU catalog are fixed-size reference tables and are
broadcast behind a row-count check; every other join is on the customer key of
already aggregated bridge rows, so no raw ledger row crosses more than the one
shuffle of the period deltas.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.money import MONEY2
from tallyspark.operators.core import broadcast_if_small, carve, null_safe_join
from tallyspark.plans import bridge as B
from tallyspark.plans.bridges import _checkpoint, customer_bridge, group_bridge, solution_bridge
from tallyspark.sources.tables import Tables

#: Pathway name of SKUs that are on no migration pathway.
PATHWAY_NONE = "USUAL"
#: Labels whose movements may be (partly) a migration. Swaps, win-backs and
#: reversals never migrate.
MIGRATABLE = ("Up Sell", "Cross-sell", "Downsell", "Downgrade")
#: Suffix of migration labels.
SUFFIX = " - migration"
#: Relative gap under which a customer movement is a close match for a migration.
CLOSE_GAP = 0.03
#: Tolerance of the cross-grain and relabel checks, in USD.
CHECK_TOL = 1.0

SCOPE = ["period_date", "customer_id", "currency"]


def _norm(c) -> Column:
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def base_label(col: str = "label") -> Column:
    """The label without its migration suffix."""
    return F.regexp_replace(F.col(col), f"{SUFFIX}$", "")


def is_migration(col: str = "label") -> Column:
    return F.col(col).endswith(SUFFIX)


# ---------------------------------------------------------------- pathway bridge

def pathway_tags(catalog: DataFrame) -> DataFrame:
    """One pathway name per normalised SKU: the SKU's source name, else its target name."""
    tags = catalog.select(_norm("sku").alias("_sku_key"),
                          F.coalesce(F.col("migration_from"), F.col("migration_to")).alias("pathway"))
    return tags.groupBy("_sku_key").agg(F.min("pathway").alias("pathway"))


def tag_pathways(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ledger rows with a ``pathway`` column; SKUs match after trimming and lower-casing."""
    tags = broadcast_if_small(pathway_tags(catalog))
    rows = ledger.withColumn("_sku_key", _norm("sku")).join(tags, "_sku_key", "left")
    return rows.withColumn("pathway", F.coalesce(F.col("pathway"), F.lit(PATHWAY_NONE))).drop("_sku_key")


def pathway_bridge(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Prior, current and change of ARR per customer, currency, solution, group and pathway."""
    d = B.period_delta(tag_pathways(ledger, catalog), ["product_solution", "product_group", "pathway"])
    return d.select("period_date", "prior_date", "customer_id", "currency", "product_solution", "product_group",
                    "pathway", "prior_usd", "current_usd", "change_usd", "change_local")


# ---------------------------------------------------------------- candidates

def permitted_pathways(pathways: DataFrame) -> DataFrame:
    """Permitted (source, target) moves with normalised names, one id per move."""
    pw = pathways.select(_norm("source").alias("source"), _norm("target").alias("target"), "pathway_id")
    return pw.groupBy("source", "target").agg(F.min("pathway_id").alias("pathway_id"))


def migration_candidates(pbridge: DataFrame, pathways: DataFrame) -> DataFrame:
    """Every pathway row that moved along a permitted pathway, with its best partner.

    A shrinking source row (``downgrade``, or ``downsell`` when it vanished)
    pairs with the permitted target holding the most current ARR; a growing
    target row (``upsell``, or ``cross_sell`` when it is new) pairs with the
    permitted source that held the most prior ARR. Ties go to the lowest
    pathway id.
    """
    pw = broadcast_if_small(permitted_pathways(pathways))
    rows = pbridge.where(F.col("pathway") != PATHWAY_NONE).withColumn("_pw", _norm("pathway"))
    totals = rows.groupBy(*SCOPE, "_pw").agg(F.sum("prior_usd").alias("_t_prior"),
                                             F.sum("current_usd").alias("_t_current")) \
        .withColumnRenamed("_pw", "_partner")

    def side(shrinking: bool) -> DataFrame:
        own, other = ("source", "target") if shrinking else ("target", "source")
        r = rows.where(F.col("change_usd") < 0 if shrinking else F.col("change_usd") > 0)
        r = r.join(pw, F.col("_pw") == pw[own]).withColumn("_partner", F.col(other))
        r = null_safe_join(r, totals, [*SCOPE, "_partner"])
        amount = F.col("_t_current") if shrinking else F.col("_t_prior")
        r = r.where(amount > 0).withColumn("partner_usd", amount)
        move = (F.when(F.col("current_usd") > 0, F.lit("downgrade")).otherwise(F.lit("downsell")) if shrinking
                else F.when(F.col("prior_usd") > 0, F.lit("upsell")).otherwise(F.lit("cross_sell")))
        return r.select(*SCOPE, "prior_date", "product_solution", "product_group", "pathway", "prior_usd",
                        "current_usd", "change_usd", "change_local", move.alias("move"),
                        F.col("source").alias("source_pathway"), F.col("target").alias("target_pathway"),
                        "pathway_id", "partner_usd")

    cands = side(True).unionByName(side(False))
    row_key = [*SCOPE, "product_solution", "product_group", "pathway"]
    w = Window.partitionBy(*row_key).orderBy(F.col("partner_usd").desc(), F.col("pathway_id").asc())
    return cands.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def dominant_migrations(cands: DataFrame) -> DataFrame:
    """The most negative and the most positive candidate per customer, period and currency."""
    sign = F.signum("change_usd")
    w = Window.partitionBy(*SCOPE, sign).orderBy(
        F.abs("change_usd").desc(), F.col("product_group").asc_nulls_first(),
        F.col("product_solution").asc_nulls_first(), F.col("pathway"))
    return cands.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def first_positive_only(migrations: DataFrame) -> DataFrame:
    """Positive migrations only in the customer-currency's first month with one; negative ones always."""
    w = Window.partitionBy("customer_id", "currency").orderBy("period_date")
    pos = migrations.where(F.col("change_usd") > 0).withColumn("_rk", F.rank().over(w)) \
        .where("_rk = 1").drop("_rk")
    return migrations.where(F.col("change_usd") < 0).unionByName(pos)


def migrations(pbridge: DataFrame, pathways: DataFrame) -> DataFrame:
    """The migrations the bridges are relabelled with."""
    m = first_positive_only(dominant_migrations(migration_candidates(pbridge, pathways)))
    return m.withColumn("migration_pathway", F.concat_ws(" -> ", "source_pathway", "target_pathway"))


def migration_claims(pbridge: DataFrame, pathways: DataFrame) -> DataFrame:
    """What each pathway of a customer may count as migration out of the customer's net movement.

    A pathway claims its loss if a permitted successor holds ARR now, and its gain if a permitted
    predecessor held some before. Claims against the net movement's sign get nothing. Those with its sign get all they claim,
    or, if together they exceed the movement, their shares of it in whole cents; left-over cents go to the largest claims.
    """
    moves = pathways.select(_norm("source").alias("source"), _norm("target").alias("target"))
    rows = pbridge.groupBy(*SCOPE, _norm("pathway").alias("pathway")).agg(
        *[F.sum(c).cast(MONEY2).alias(c) for c in ("prior_usd", "current_usd", "change_usd")])
    for own, other in (("source", "target"), ("target", "source")):
        partners = moves.groupBy(F.col(own).alias("pathway")).agg(F.collect_set(other).alias(f"_{other}s"))
        rows = rows.join(broadcast_if_small(partners), "pathway", "left")
    customer = Window.partitionBy(*SCOPE)  # at most one row per pathway name
    holds = lambda side: F.collect_set(F.when(F.col(side) > 0, F.col("pathway"))).over(customer)
    rows = rows.select("*", holds("prior_usd").alias("_held"), holds("current_usd").alias("_holds"),
                       F.sum("change_usd").over(customer).cast(MONEY2).alias("movement_usd"))
    claims = rows.where(((F.col("change_usd") < 0) & F.arrays_overlap("_targets", "_holds"))
                        | ((F.col("change_usd") > 0) & F.arrays_overlap("_sources", "_held")))
    cents = lambda c: (F.abs(c) * 100).cast("decimal(18,0)")
    claims = claims.withColumn("_fits", F.signum("change_usd") == F.signum("movement_usd")) \
        .withColumn("_claim", F.when(F.col("_fits"), cents(F.col("change_usd"))).otherwise(0).cast("decimal(18,0)")) \
        .withColumn("_net", cents(F.col("movement_usd"))).withColumn("_all", F.sum("_claim").over(customer))
    claims = claims.withColumn("_share", F.expr("CASE WHEN _all <= _net THEN _claim ELSE (_claim * _net) div _all END"))
    left = F.least("_net", "_all") - F.sum("_share").over(customer)
    largest = Window.partitionBy(*SCOPE).orderBy(F.desc("_claim"), "pathway")
    share = F.col("_share") + F.when(F.col("_fits") & (F.row_number().over(largest) <= left), 1).otherwise(0)
    return claims.select(*SCOPE, "pathway", F.col("change_usd").alias("claim_usd"), "movement_usd",
                         (share * F.signum("change_usd").cast("int") / 100).cast(MONEY2).alias("migrated_usd"))


# ---------------------------------------------------------------- carving

def _allocate(df: DataFrame, keys: Sequence[str], amount: str) -> DataFrame:
    """Share ``amount`` (signed, per key) over the key's eligible rows, largest change first.

    Each row takes at most its own change; an amount larger than all rows
    together leaves the excess unused, a smaller one leaves remainders.
    Adds ``_take`` with the row's signed share.
    """
    eligible = F.col("label").isin(*MIGRATABLE) & F.col(amount).isNotNull() & (F.col("change_usd") != 0)
    w = Window.partitionBy(*keys).orderBy(eligible.desc(), F.abs("change_usd").desc(), F.col("label"))
    before = F.coalesce(F.sum(F.when(eligible, F.abs("change_usd"))).over(
        w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    share = F.least(F.abs("change_usd"), F.greatest(F.abs(F.col(amount)) - before, F.lit(0)))
    return df.withColumn("_take", F.when(eligible, share * F.signum("change_usd")).cast(MONEY2))


def _relabel(df: DataFrame, pathway: str) -> DataFrame:
    """Carve ``_take`` into ``<label> - migration`` rows that carry the pathway.

    A split row's balances are shared in proportion to its change, so that they still add up.
    """
    balances = ("prior_usd", "current_usd")
    share = F.when(F.col("change_usd") != 0, F.coalesce("_take", F.lit(0)) / F.col("change_usd")).otherwise(0)
    df = df.withColumns({f"_moved_{c}": F.round(F.col(c) * share, 2).cast(MONEY2) for c in balances})
    out = carve(df, "_take", F.concat(F.col("label"), F.lit(SUFFIX)))
    out = out.withColumns({c: F.when(is_migration(), F.col(f"_moved_{c}")).otherwise(F.col(c) - F.col(f"_moved_{c}")).cast(MONEY2)
                           for c in balances}).drop(*[f"_moved_{c}" for c in balances])
    return out.withColumn("migration_pathway", F.when(is_migration(), F.col(pathway))) \
        .drop("_take", pathway)


def migrate_groups(groups: DataFrame, migs: DataFrame) -> DataFrame:
    """The group bridge with matched movements carved into migration rows."""
    m = migs.groupBy(*SCOPE, "product_group", F.signum("change_usd").alias("_sign")).agg(
        F.sum("change_usd").alias("_mig"), F.min("migration_pathway").alias("_path"),
        F.min("product_solution").alias("_solution"))
    g = groups.withColumn("_sign", F.signum("change_usd"))
    j = null_safe_join(g, m, [*SCOPE, "product_group", "_sign"], "left")
    j = _allocate(j, [*SCOPE, "product_group", "_sign"], "_mig")
    out = _relabel(j, "_path")
    return out.withColumn("_solution", F.when(is_migration(), F.col("_solution"))) \
        .withColumnRenamed("_solution", "migration_solution").drop("_sign", "_mig")


def migrate_solutions(solutions: DataFrame, groups_migrated: DataFrame) -> DataFrame:
    """Group migrations lifted to the solution row of equal sign and base label, capped at its change."""
    m = groups_migrated.where(is_migration()).groupBy(
        *SCOPE, F.col("migration_solution").alias("product_solution"), base_label().alias("label"),
        F.signum("change_usd").alias("_sign")).agg(
        F.sum("change_usd").alias("_mig"), F.min("migration_pathway").alias("_path"))
    s = solutions.withColumn("_sign", F.signum("change_usd"))
    j = null_safe_join(s, m, [*SCOPE, "product_solution", "label", "_sign"], "left")
    j = _allocate(j, [*SCOPE, "product_solution", "label", "_sign"], "_mig")
    return _relabel(j, "_path").drop("_sign", "_mig")


def match_customer_migrations(customers: DataFrame, solutions_migrated: DataFrame) -> DataFrame:
    """Pairs of a solution migration and the customer movement it is matched to.

    Candidates share customer, currency, period and sign, and the movement has a
    migratable label. They are taken in order of preference - a gap of at most 3 %, an equal
    label, the smallest gap - which gives a stable matching: each migration goes to one movement, the best that
    still has room, and a movement takes further migrations until its amount is used up. The last one may be cut.
    """
    m = solutions_migrated.where(is_migration()).groupBy(
        *SCOPE, "product_solution", base_label().alias("migration_label"), F.signum("change_usd").alias("_sign")).agg(
        F.sum("change_usd").alias("migration_usd"), F.min("migration_pathway").alias("migration_pathway"))
    c = customers.where(F.col("label").isin(*MIGRATABLE) & (F.col("change_usd") != 0)) \
        .select(*SCOPE, "label", "change_usd", F.signum("change_usd").alias("_sign"))
    p = null_safe_join(c, m, [*SCOPE, "_sign"])
    gap = (F.abs(F.abs("change_usd") - F.abs("migration_usd")) / F.abs("migration_usd")).cast("double")
    pair = F.struct((gap > CLOSE_GAP).alias("far"), (F.col("label") != F.col("migration_label")).alias("other_label"), gap.alias("gap"),
                    "label", "product_solution", "migration_label", "change_usd", "migration_usd", "migration_pathway",
                    F.lit(0).cast(MONEY2).alias("taken"))
    # at most two movements and one migration per product and label share a sign
    p = p.groupBy(*SCOPE, "_sign").agg(F.sort_array(F.collect_list(pair)).alias("pairs"))

    def place(done: Column, new: Column) -> Column:
        same = F.filter(done, lambda d: d["label"] == new["label"])
        room = F.abs(new["change_usd"]) - F.aggregate(same, F.lit(0).cast(MONEY2), lambda a, d: (a + d["taken"]).cast(MONEY2))
        placed = F.exists(done, lambda d: d["product_solution"].eqNullSafe(new["product_solution"])
                          & (d["migration_label"] == new["migration_label"]))
        taken = new.withField("taken", F.least(room, F.abs(new["migration_usd"])).cast(MONEY2))
        return F.when(placed | (room <= 0), done).otherwise(F.concat(done, F.array(taken)))

    placed = F.aggregate("pairs", F.slice("pairs", 1, 0), place)
    p = p.select(*SCOPE, "_sign", F.explode(placed).alias("m"))
    return p.select(*SCOPE, "m.label", "m.change_usd", "m.product_solution", "m.migration_label", "m.migration_usd", "m.gap",
                    (F.col("m.taken") * F.col("_sign")).cast(MONEY2).alias("migrated_usd"), "m.migration_pathway")


def migrate_customers(customers: DataFrame, matches: DataFrame) -> DataFrame:
    """The customer bridge with each matched movement's migrated part carved out, under the pathway of its largest migration."""
    m = matches.groupBy(*SCOPE, "label").agg(F.sum("migrated_usd").cast(MONEY2).alias("_take"), F.max_by(
        "migration_pathway", F.struct(F.abs("migrated_usd"), "migration_pathway")).alias("_path"))
    j = null_safe_join(customers, m, [*SCOPE, "label"], "left")
    return _relabel(j, "_path")


def movements_only(bridge: DataFrame, migrate: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A stored ``bridge`` after ``migrate``, which gets only the movements that may be migrations; the others stay as they are."""
    able = F.col("label").isin(*MIGRATABLE) & (F.col("change_usd") != 0)
    return migrate(bridge.where(able)).unionByName(bridge.where(~able), allowMissingColumns=True)


def plain_bridges(ledger: DataFrame) -> dict:
    """Group, solution and customer bridges before migrations are attributed."""
    calendar = _checkpoint(B.month_calendar(ledger))
    groups = group_bridge(ledger, calendar=calendar, shared=True)
    return {"plain_group": groups, "plain_solution": solution_bridge(ledger, groups, calendar=calendar, shared=True),
            "plain_customer": customer_bridge(ledger, groups, calendar=calendar, shared=True)}


def attribute(plain: dict, ledger: DataFrame, catalog: DataFrame, pathways: DataFrame) -> dict:
    """The bridges of ``plain_bridges`` with the migrations that the pathway names in ``catalog`` give."""
    migs = _checkpoint(migrations(pathway_bridge(ledger, catalog), pathways))
    groups = movements_only(plain["plain_group"], lambda rows: _checkpoint(migrate_groups(rows, migs)))
    solutions = movements_only(plain["plain_solution"], lambda rows: _checkpoint(migrate_solutions(rows, groups)))
    matches = match_customer_migrations(plain["plain_customer"], solutions)
    customers = movements_only(plain["plain_customer"], lambda rows: migrate_customers(rows, matches))
    return {"migrations": migs, "group": groups, "solution": solutions, "customer": customers, "matches": matches}


def attributed_bridges(ledger: DataFrame, catalog: DataFrame, pathways: DataFrame) -> dict:
    """Group, solution and customer bridges with migrations attributed, plus the inputs."""
    plain = plain_bridges(ledger)
    return plain | attribute(plain, ledger, catalog, pathways)


def long_bridges(bridges: dict, prefix: str = "") -> DataFrame:
    """The three bridges as one long table with a ``bridge_type`` column."""
    parts = []
    for name, col in (("customer", None), ("group", "product_group"), ("solution", "product_solution")):
        b = bridges[prefix + name]
        mp = F.col("migration_pathway") if "migration_pathway" in b.columns else F.lit(None).cast("string")
        parts.append(b.select(
            "period_date", "customer_id", "currency",
            (F.col(col) if col else F.lit(None).cast("string")).alias("product"), "label",
            F.col("change_usd").cast(MONEY2).alias("change_usd"), F.col("change_local").cast(MONEY2).alias("change_local"),
            mp.alias("migration_pathway"), F.lit(name).alias("bridge_type")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- checks

def cross_grain_check(coarse: DataFrame, fine: DataFrame, tol: float = CHECK_TOL) -> DataFrame:
    """Where a coarser bridge migrates more than the finer one: net, by sign and per label.

    Returns one row per failed check with both amounts and the excess.
    """
    def totals(b: DataFrame) -> DataFrame:
        mig = b.where(is_migration())
        return mig.groupBy(*SCOPE).agg(
            F.sum(F.when(F.col("change_usd") > 0, F.col("change_usd")).otherwise(0)).alias("positive"),
            F.sum(F.when(F.col("change_usd") < 0, F.col("change_usd")).otherwise(0)).alias("negative"),
            F.sum("change_usd").alias("net"))

    z = F.lit(0).cast(MONEY2)
    j = null_safe_join(totals(coarse).alias("c"), totals(fine).select(
        *SCOPE, *[F.col(k).alias(f"f_{k}") for k in ("positive", "negative", "net")]), SCOPE, "full")
    checks = []
    for k in ("net", "positive", "negative"):
        c, f = F.coalesce(F.col(k), z), F.coalesce(F.col(f"f_{k}"), z)
        checks.append(j.select(*SCOPE, F.lit(k).alias("check"), F.lit(None).cast("string").alias("label"),
                               c.cast(MONEY2).alias("coarse_usd"), f.cast(MONEY2).alias("fine_usd")))
    lc = coarse.where(is_migration()).groupBy(*SCOPE, "label").agg(F.sum("change_usd").alias("coarse_usd"))
    lf = fine.where(is_migration()).groupBy(*SCOPE, "label").agg(F.sum("change_usd").alias("fine_usd"))
    lj = null_safe_join(lc, lf, [*SCOPE, "label"], "full").select(
        *SCOPE, F.lit("label").alias("check"), "label",
        F.coalesce("coarse_usd", z).cast(MONEY2).alias("coarse_usd"),
        F.coalesce("fine_usd", z).cast(MONEY2).alias("fine_usd"))
    out = checks[0]
    for c in checks[1:] + [lj]:
        out = out.unionByName(c)
    out = out.withColumn("excess_usd", (F.abs("coarse_usd") - F.abs("fine_usd")).cast(MONEY2))
    return out.where(F.col("excess_usd") > tol)


def unbalanced_relabels(before: DataFrame, after: DataFrame, keys: Sequence[str] = (),
                        tol: float = CHECK_TOL) -> DataFrame:
    """Label variances between two bridge versions not cancelled by the neighbouring label.

    A relabel moves an amount between a base label and its migration label, so
    the variances of the pair cancel. Rows of pairs whose variances do not net
    to within ``tol`` are returned with the pair's net.
    """
    k = [*SCOPE, *keys]
    moved = F.col("change_usd") != 0  # most rows are Flat, and a missing sum is 0
    b = before.where(moved).groupBy(*k, "label").agg(F.sum("change_usd").alias("before_usd"))
    a = after.where(moved).groupBy(*k, "label").agg(F.sum("change_usd").alias("after_usd"))
    z = F.lit(0).cast(MONEY2)
    j = null_safe_join(b, a, [*k, "label"], "full").select(
        *k, "label", F.coalesce("before_usd", z).cast(MONEY2).alias("before_usd"),
        F.coalesce("after_usd", z).cast(MONEY2).alias("after_usd"))
    j = j.withColumn("variance_usd", (F.col("after_usd") - F.col("before_usd")).cast(MONEY2)) \
        .withColumn("base_label", base_label())
    pair = j.groupBy(*k, "base_label").agg(F.sum("variance_usd").cast(MONEY2).alias("unbalanced_usd"))
    out = null_safe_join(j, pair, [*k, "base_label"])
    return out.where((F.abs("unbalanced_usd") > tol) & (F.col("variance_usd") != 0))


def changed_skus(before: DataFrame, after: DataFrame) -> DataFrame:
    """SKUs (trimmed, lower-case) that have a source or a target pathway name in only one of two mappings."""
    names = ("migration_from", "migration_to")

    def named(mapping: DataFrame, side: str) -> DataFrame:
        return mapping.groupBy(_norm("sku").alias("_sku_key")).agg(*[F.max(F.col(n).isNotNull()).alias(f"{side}_{n}") for n in names])

    both = named(before, "old").join(named(after, "new"), "_sku_key", "full").fillna(False)
    return both.where(" OR ".join(f"old_{n} <> new_{n}" for n in names)).select("_sku_key")


def explain_variance(before: dict, after: dict, ledger: DataFrame, changed: DataFrame) -> DataFrame:
    """Customer-grain differences between two attributions of the same bridges, with their likely cause.

    ``before`` and ``after`` are results of ``attribute`` under two mappings of
    SKUs to pathways, ``changed`` the SKUs that these map differently. Differences of up to a dollar are
    'matched'. Others are a 'pathway change' where the customer has rows of such SKUs at
    either end of the period, and a 'roll-up change' where the group bridge has
    migrations in both versions but the customer bridge only in the first.
    """
    key = ["period_date", "customer_id"]
    side = lambda bridges, own: bridges["customer"].select(
        *key, "label", *[(F.col("change_usd") if c == own else F.lit(0).cast(MONEY2)).alias(c) for c in ("before_usd", "after_usd")])
    sums = side(before, "before_usd").unionByName(side(after, "after_usd")).groupBy(*key, "label").agg(
        *[F.sum(c).cast(MONEY2).alias(c) for c in ("before_usd", "after_usd")]).where("before_usd <> 0 OR after_usd <> 0")
    rows = ledger.withColumn("_sku_key", _norm("sku")).join(broadcast_if_small(changed), "_sku_key", "left_semi")
    ends = F.explode(F.array("snapshot_date", F.last_day(F.add_months("snapshot_date", 1)))).alias("period_date")
    skus = rows.select("customer_id", "sku", ends).groupBy(*key).agg(
        F.array_join(F.sort_array(F.collect_set("sku")), ", ").alias("skus"))  # no more than there are SKUs
    moved = lambda bridge, name: bridge.where(is_migration()).select(*key, F.lit(True).alias(name)).distinct()
    out = sums.join(skus, key, "left")
    for name, bridge in (("_g_old", before["group"]), ("_g_new", after["group"]),
                         ("_c_old", before["customer"]), ("_c_new", after["customer"])):
        out = out.join(moved(bridge, name), key, "left")
    diff = F.round(F.col("after_usd") - F.col("before_usd"), 0).cast("decimal(18,0)")
    cause = (F.when(F.abs("diff") <= 1, "matched").when(F.col("skus").isNotNull(), "pathway change")
             .when(F.expr("_g_old AND _g_new AND _c_old AND _c_new IS NULL"), "roll-up change"))
    return out.withColumn("diff", diff).withColumn("cause", cause).select(
        *key, "label", "before_usd", "after_usd", "diff", "cause",
        F.when(F.col("cause") == "pathway change", F.col("skus")).alias("skus"))


# ---------------------------------------------------------------- jobs

def _bridges(spark: SparkSession, base: str) -> dict:
    t = Tables(spark, base)
    return attributed_bridges(t.arr_ledger, t.sku_catalog, t.pathways)


def run_pathway_bridge(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return pathway_bridge(t.arr_ledger, t.sku_catalog).drop("change_local")


def run_migration_candidates(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return dominant_migrations(migration_candidates(pathway_bridge(t.arr_ledger, t.sku_catalog), t.pathways))


def run_migration_claims(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return migration_claims(pathway_bridge(t.arr_ledger, t.sku_catalog), t.pathways)


def run_first_positive_migrations(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return migrations(pathway_bridge(t.arr_ledger, t.sku_catalog), t.pathways)


def run_migrate_groups(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    migs = _checkpoint(migrations(pathway_bridge(t.arr_ledger, t.sku_catalog), t.pathways))
    return movements_only(group_bridge(t.arr_ledger, shared=True), lambda rows: migrate_groups(rows, migs))


def run_customer_migration_match(spark: SparkSession, base: str) -> DataFrame:
    return _bridges(spark, base)["matches"]


def run_migration_attribution(spark: SparkSession, base: str) -> DataFrame:
    return long_bridges(_bridges(spark, base)).where(F.col("change_usd") != 0)


def run_cross_grain_check(spark: SparkSession, base: str) -> DataFrame:
    b = _bridges(spark, base)
    cs = cross_grain_check(b["customer"], b["solution"]).withColumn("grains", F.lit("customer > solution"))
    sg = cross_grain_check(b["solution"], b["group"]).withColumn("grains", F.lit("solution > group"))
    return cs.unionByName(sg)


def run_unbalanced_relabels(spark: SparkSession, base: str) -> DataFrame:
    b = _bridges(spark, base)
    parts = []
    for name, col in (("customer", None), ("group", "product_group"), ("solution", "product_solution")):
        keys = [col] if col else []
        u = unbalanced_relabels(b[f"plain_{name}"], b[name], keys)
        u = u.withColumn("product", F.col(col) if col else F.lit(None).cast("string"))
        parts.append(u.select(*SCOPE, "product", "label", "base_label", "before_usd", "after_usd",
                              "variance_usd", "unbalanced_usd", F.lit(name).alias("bridge_type")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def run_explain_variance(spark: SparkSession, base: str) -> DataFrame:
    """The catalog's pathway names against those of the newer mapping."""
    t = Tables(spark, base)
    plain = plain_bridges(t.arr_ledger)
    before, after = (attribute(plain, t.arr_ledger, mapping, t.pathways) for mapping in (t.sku_catalog, t.sku_mapping_update))
    return explain_variance(before, after, t.arr_ledger, changed_skus(t.sku_catalog, t.sku_mapping_update))


# ---------------------------------------------------------------- reference SQL (DuckDB)

PATHWAY_BRIDGE_SQL = f"""
WITH tag AS (SELECT lower(trim(sku)) AS k, min(coalesce(migration_from, migration_to)) AS pathway
             FROM sku_catalog GROUP BY 1),
cal AS ({B._CALENDAR_SQL}),
l AS (SELECT a.*, coalesce(tag.pathway, 'USUAL') AS pathway FROM arr_ledger a LEFT JOIN tag ON tag.k = lower(trim(a.sku))
      WHERE a.overage_flag IS DISTINCT FROM 'Y'),
k AS (SELECT DISTINCT cal.period_date, cal.prior_date, l.customer_id, l.currency, l.product_solution,
             l.product_group, l.pathway
      FROM cal JOIN l ON l.snapshot_date IN (cal.period_date, cal.prior_date)),
s AS (
  SELECT k.period_date, k.prior_date, k.customer_id, k.currency, k.product_solution, k.product_group, k.pathway,
    round(coalesce(sum(CASE WHEN l.snapshot_date = k.prior_date THEN CAST(l.arr_usd AS DECIMAL(28,6)) END), 0), 2) AS prior_usd,
    round(coalesce(sum(CASE WHEN l.snapshot_date = k.period_date THEN CAST(l.arr_usd AS DECIMAL(28,6)) END), 0), 2) AS current_usd
  FROM k JOIN l ON l.customer_id = k.customer_id AND l.currency IS NOT DISTINCT FROM k.currency
       AND l.product_solution IS NOT DISTINCT FROM k.product_solution
       AND l.product_group IS NOT DISTINCT FROM k.product_group AND l.pathway = k.pathway
       AND l.snapshot_date IN (k.period_date, k.prior_date)
  GROUP BY 1, 2, 3, 4, 5, 6, 7)
SELECT period_date, prior_date, customer_id, currency, product_solution, product_group, pathway,
       prior_usd, current_usd, current_usd - prior_usd AS change_usd
FROM s
"""

MIGRATION_CLAIMS_SQL = f"""
WITH p AS (SELECT period_date, customer_id, currency, lower(trim(pathway)) AS pathway, sum(prior_usd) AS prior, sum(current_usd) AS cur,
             sum(change_usd) AS chg FROM ({PATHWAY_BRIDGE_SQL}) GROUP BY ALL),
m AS (SELECT DISTINCT lower(trim(source)) AS source, lower(trim(target)) AS target FROM pathways),
net AS (SELECT period_date, customer_id, currency, sum(chg) AS movement FROM p GROUP BY ALL),
c AS (SELECT p.*, net.movement, CASE WHEN sign(chg) = sign(movement) THEN CAST(abs(chg) * 100 AS HUGEINT) ELSE 0 END AS claim,
        CAST(abs(movement) * 100 AS HUGEINT) AS m
      FROM p JOIN net ON net.period_date = p.period_date AND net.customer_id = p.customer_id AND net.currency IS NOT DISTINCT FROM p.currency
      WHERE EXISTS (SELECT 1 FROM m JOIN p o ON o.period_date = p.period_date AND o.customer_id = p.customer_id
                      AND o.currency IS NOT DISTINCT FROM p.currency
                    WHERE (p.chg < 0 AND m.source = p.pathway AND o.pathway = m.target AND o.cur > 0)
                       OR (p.chg > 0 AND m.target = p.pathway AND o.pathway = m.source AND o.prior > 0))),
s AS (SELECT *, sum(claim) OVER w AS total, row_number() OVER (PARTITION BY period_date, customer_id, currency ORDER BY claim DESC, pathway) AS rank
      FROM c WINDOW w AS (PARTITION BY period_date, customer_id, currency)),
t AS (SELECT *, CASE WHEN total <= m THEN claim ELSE claim * m // total END AS cut FROM s)
SELECT period_date, customer_id, currency, pathway, chg AS claim_usd, movement AS movement_usd,
  CAST(sign(chg) * (cut + CASE WHEN claim > 0 AND rank <= least(m, total) - sum(cut) OVER (PARTITION BY period_date, customer_id, currency)
    THEN 1 ELSE 0 END) / 100.0 AS DECIMAL(18,2)) AS migrated_usd
FROM t
"""
