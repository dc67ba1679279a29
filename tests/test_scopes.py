"""Customer migrations inside product scopes. The ledgers and migrations of the worked cases are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import bridge, migration, scopes
from tallyspark.sources.tables import LEDGER_SCHEMA, Tables

D = dt.date
CASE = "period_date date, customer_id long, currency string, label string, change_usd decimal(18,2)"


def test_a_movement_takes_migrations_until_it_is_used_up(spark):
    from decimal import Decimal
    day = D(2021, 2, 28)
    customers = spark.createDataFrame([(day, 1, None, "Up Sell", Decimal(100)), (day, 1, None, "Cross-sell", Decimal(40)),
                                       (day, 2, "USD", "Downgrade", Decimal(-50)), (day, 3, "USD", "Churn", Decimal(-50))], CASE)
    moves = spark.createDataFrame([
        (day, 1, None, "Up Sell - migration", Decimal(98), "A", "a"),   # within 3 % of the Up Sell
        (day, 1, None, "Up Sell - migration", Decimal(30), "B", "b"),   # 2 are left there; so cut
        (day, 1, None, "Cross-sell - migration", Decimal(90), "C", "c"),  # prefers its own label
        (day, 2, "USD", "Downsell - migration", Decimal(-20), "A", "a"), (day, 2, "USD", "Downgrade - migration", Decimal(-25), "B", "b"),
        (day, 3, "USD", "Downsell - migration", Decimal(-20), "A", "a")], CASE + ", product_solution string, migration_pathway string")
    got = migration.match_customer_migrations(customers, moves)
    assert {(r.customer_id, r.product_solution, r.label, int(r.migrated_usd)) for r in got.collect()} == {
        (1, "A", "Up Sell", 98), (1, "B", "Up Sell", 2), (1, "C", "Cross-sell", 40), (2, "A", "Downgrade", -20), (2, "B", "Downgrade", -25)}


def test_the_other_side_may_lie_outside_the_scope(spark):
    stamp = dt.datetime(2021, 1, 1)
    row = lambda day, sku, solution, usd: (day, 1, sku, "F", f"{sku} group", solution, "USD", 1.0, usd, usd, "N", "E", "SMB", "EMEA", "billing", stamp)
    ledger = spark.createDataFrame([
        row(D(2021, 1, 31), "old", "Old Cloud", 1000.0), row(D(2021, 1, 31), "new", "Core Platform", 100.0),
        row(D(2021, 1, 31), "other", "Third Cloud", 50.0),
        row(D(2021, 2, 28), "old", "Old Cloud", 400.0), row(D(2021, 2, 28), "new", "Core Platform", 650.0),
        row(D(2021, 2, 28), "other", "Third Cloud", 90.0), row(D(2021, 3, 31), "other", None, 90.0)], LEDGER_SCHEMA)
    catalog = spark.createDataFrame([("old", "x classic", None), ("new", None, "x edge"), ("other", None, None)],
                                    "sku string, migration_from string, migration_to string")
    pathways = spark.createDataFrame([("x classic", "x edge", 1)], "source string, target string, pathway_id long")
    got = scopes.migrated_parts(scopes.scoped_customer_bridges(ledger, catalog, pathways)).where("period_date = '2021-02-28'").collect()
    assert {(r.scope, int(r.change_usd), int(r.migrated_gain), int(r.migrated_loss)) for r in got} == {
        ("total", -10, 0, -10), ("cloud", -560, 0, -560), ("platform", 550, 550, 0)}


@pytest.fixture(scope="module")
def scoped(spark, sf001):
    return scopes.run_scoped_customer_migration(spark, sf001).cache()


def test_balances_are_those_of_the_scope(spark, sf001, scoped):
    ledger = Tables(spark, sf001).arr_ledger
    calendar = bridge.month_calendar(ledger)
    columns = ["period_date", "customer_id", "currency", "prior_usd", "current_usd", "change_usd"]
    for name, condition in scopes.SCOPES.items():
        wanted = bridge.period_delta(ledger.where(condition), calendar=calendar).select(*columns)
        own = scoped.where(F.col("scope") == name).select(*columns)
        assert own.exceptAll(wanted).isEmpty() and wanted.exceptAll(own).isEmpty()


def test_total_agrees_with_the_attributed_bridge(spark, sf001, scoped):
    rows = migration.run_migration_attribution(spark, sf001).where("bridge_type = 'customer' AND label LIKE '% - migration'")
    sums = lambda df: {tuple(r) for r in df.collect()}
    gain, loss = (F.sum(F.when(F.signum("change_usd") == s, F.col("change_usd")).otherwise(0)).cast("decimal(18,2)") for s in (1, -1))
    wanted = sums(rows.groupBy(*migration.SCOPE).agg(gain, loss))
    assert wanted == sums(scoped.where("scope = 'total' AND (migrated_gain <> 0 OR migrated_loss <> 0)").select(
        *migration.SCOPE, "migrated_gain", "migrated_loss"))
