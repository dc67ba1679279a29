"""Customer bridges for parts of the product range.

Seen over all products, a customer that moves from a legacy product to its successor
may not change at all. Inside one part of the range the same move looks like
churn or growth. A scope's bridge tells such moves from real loss and growth: it is the customer
bridge of the scope's ledger rows, with the migrations of its products carved out. The other
side of a move may lie outside the scope.

All scopes are built in one pass. Each ledger row stands once in every scope that
it belongs to, under a customer key that names the scope.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.money import MONEY2
from tallyspark.plans import migration as M
from tallyspark.plans.bridge import month_calendar
from tallyspark.plans.bridges import _checkpoint, customer_bridge, group_bridge, solution_bridge
from tallyspark.session import job_folder
from tallyspark.sources.tables import Tables

#: Scopes by name: a condition on ``product_solution``.
SCOPES = {"total": "true", "cloud": "product_solution LIKE '%Cloud'", "platform": "product_solution = 'Core Platform'"}
#: Every row is in this one. It gives the migrations. A scope of all rows takes its place.
WHOLE = ""


def in_scopes(rows: DataFrame, scopes: Mapping[str, str]) -> DataFrame:
    """``rows`` once for each scope that their ``product_solution`` is in, with the scope before their customer_id."""
    names = F.array_compact(F.array(*[F.when(F.expr(condition), F.lit(name)) for name, condition in scopes.items()]))
    return rows.withColumn("scope", F.explode(names)).withColumn(
        "customer_id", F.concat_ws("\t", F.col("customer_id").cast("string"), "scope")).drop("scope")


def _scope() -> Column:
    return F.substring_index("customer_id", "\t", -1)


def _out_of_scopes(rows: DataFrame) -> DataFrame:
    return rows.withColumn("scope", _scope()).withColumn("customer_id", F.substring_index("customer_id", "\t", 1).cast("long"))


def scoped_customer_bridges(ledger: DataFrame, catalog: DataFrame, pathways: DataFrame, scopes: Mapping[str, str] = SCOPES) -> DataFrame:
    """The customer bridge of each scope, with ``<label> - migration`` rows and a column ``scope``.

    Each migration of a product solution counts once in each scope that the solution is in.
    """
    total = next((name for name, condition in scopes.items() if condition == "true"), WHOLE)
    rows = in_scopes(ledger, {total: "true", **scopes})
    calendar = _checkpoint(month_calendar(ledger))
    groups = group_bridge(rows, calendar=calendar, shared=True)
    customers = customer_bridge(in_scopes(ledger, scopes), groups, calendar=calendar, shared=True)
    whole = _out_of_scopes(groups.where(_scope() == total)).drop("scope")
    migs = _checkpoint(M.migrations(M.pathway_bridge(ledger, catalog), pathways))
    able = lambda rows: rows.where(F.col("label").isin(*M.MIGRATABLE))  # only migrations are wanted of these bridges
    solutions = M.migrate_solutions(able(solution_bridge(ledger, whole, calendar=calendar)), _checkpoint(M.migrate_groups(able(whole), migs)))
    moved = _checkpoint(solutions.where(M.is_migration()))
    matches = M.match_customer_migrations(customers, in_scopes(moved, scopes))
    return _out_of_scopes(M.movements_only(customers, lambda rows: M.migrate_customers(rows, matches)))


def migrated_parts(bridges: DataFrame) -> DataFrame:
    """Balances of each customer and period of ``scoped_customer_bridges``, and how much of its gains and losses are migrations."""
    part = lambda sign: F.coalesce(F.sum(F.when(M.is_migration() & (F.signum("change_usd") == sign), F.col("change_usd"))), F.lit(0)).cast(MONEY2)
    # every movement has the period's balances, shared with its migrated part
    whole = Window.partitionBy("scope", *M.SCOPE, "source_label", M.base_label())
    rows = bridges.withColumns({c: F.sum(c).over(whole).cast(MONEY2) for c in ("prior_usd", "current_usd")})
    return rows.groupBy("scope", *M.SCOPE).agg(
        F.max("prior_usd").alias("prior_usd"), F.max("current_usd").alias("current_usd"),
        (F.max("current_usd") - F.max("prior_usd")).cast(MONEY2).alias("change_usd"),
        part(1).alias("migrated_gain"), part(-1).alias("migrated_loss"))


def run_scoped_customer_migration(spark: SparkSession, base: str) -> DataFrame:
    """Store the bridge of every scope, and return its balances and migrated parts."""
    t = Tables(spark, base)
    path = f"{job_folder(spark, 'scoped_bridges')}/bridges"
    scoped_customer_bridges(t.arr_ledger, t.sku_catalog, t.pathways).write.partitionBy("scope").parquet(path)
    return migrated_parts(spark.read.parquet(path))
