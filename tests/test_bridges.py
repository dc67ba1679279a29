"""Bridges conserve money, and the win-back / reversal recurrence labels worked cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import bridge as B
from tallyspark.plans import bridges
from tallyspark.sources.tables import LEDGER_SCHEMA, Tables, read_table
from tests.conftest import data_dir

D = dt.date
STAMP = dt.datetime(2021, 1, 1)


def ledger_rows(spark, rows):
    """A small ledger made up for the test: (month end, customer, group, usd)."""
    full = [(d, c, f"SKU-{g}", "Fam", g, "Sol", "USD", 1.0, usd, usd, "N", "Ent", "SMB", "EMEA", "billing", STAMP)
            for d, c, g, usd in rows]
    return spark.createDataFrame(full, LEDGER_SCHEMA)


def labels_of(df, customer):
    rows = df.where(F.col("customer_id") == customer).groupBy("period_date", "label") \
        .agg(F.sum("change_usd").alias("c")).collect()
    return {(r.period_date, r.label): float(r.c) for r in rows if r.c != 0}


@pytest.fixture(scope="module")
def worked(spark):
    rows = [
        # customer 1: up sell then its reversal two months later
        (D(2021, 1, 31), 1, "A", 1000.0), (D(2021, 2, 28), 1, "A", 1300.0), (D(2021, 3, 31), 1, "A", 1000.0),
        (D(2021, 4, 30), 1, "A", 1000.0),
        # customer 2: churn in February, back in April with more
        (D(2021, 1, 31), 2, "A", 100.0), (D(2021, 4, 30), 2, "A", 130.0),
        # customer 3: a 5% rise (a price uplift before 2023) reversed next month
        (D(2021, 1, 31), 3, "A", 1000.0), (D(2021, 2, 28), 3, "A", 1050.0), (D(2021, 3, 31), 3, "A", 1000.0),
        (D(2021, 4, 30), 3, "A", 1000.0),
        # customer 4: a downgrade, won back by an up sell next month
        (D(2021, 1, 31), 4, "A", 500.0), (D(2021, 2, 28), 4, "A", 300.0), (D(2021, 3, 31), 4, "A", 600.0),
        (D(2021, 4, 30), 4, "A", 600.0),
    ]
    ledger = ledger_rows(spark, rows)
    groups = bridges.group_bridge(ledger)
    return bridges.customer_bridge(ledger, groups)


def test_up_sell_reversal(worked):
    got = labels_of(worked, 1)
    assert got[(D(2021, 2, 28), "Up Sell")] == 300
    assert got[(D(2021, 3, 31), "Up Sell Reversal")] == -300


def test_winback_with_excess(worked):
    got = labels_of(worked, 2)
    assert got[(D(2021, 2, 28), "Churn")] == -100
    assert got[(D(2021, 4, 30), "Winback")] == 100
    assert got[(D(2021, 4, 30), "Up Sell")] == 30


def test_price_uplift_reversal(worked):
    got = labels_of(worked, 3)
    assert got[(D(2021, 2, 28), "Price Uplift")] == 50
    assert got[(D(2021, 3, 31), "Price Uplift Reversal")] == -50


def test_win_back_downgrade(worked):
    got = labels_of(worked, 4)
    assert got[(D(2021, 2, 28), "Downgrade")] == -200
    assert got[(D(2021, 3, 31), "Win back Downgrade")] == 200
    assert got[(D(2021, 3, 31), "Up Sell")] == 100


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_bridges_conserve_the_ledger_change(spark, sf):
    ledger = read_table(spark, data_dir(sf), "arr_ledger")
    keys = ["period_date", "customer_id", "currency"]
    groups = bridges.group_bridge(ledger)
    for bridge, grain in ((groups, ["product_group"]), (bridges.customer_bridge(ledger, groups), [])):
        delta = B.period_delta(ledger, grain).select(*keys, *grain, F.col("change_usd").alias("want"))
        got = bridge.groupBy(*keys, *grain).agg(F.sum("change_usd").alias("got"))
        j = delta.join(got, [delta[k].eqNullSafe(got[k]) for k in keys + grain], "full")
        bad = j.where(~F.coalesce(F.col("want"), F.lit(0)).eqNullSafe(F.coalesce(F.col("got"), F.lit(0))))
        assert bad.count() == 0


def test_rows_of_a_bridge_are_dealt_out_by_customer_once(spark, sf001):
    bridge = bridges.group_bridge(read_table(spark, sf001, "arr_ledger"))
    plan = bridge._jdf.queryExecution().executedPlan().toString()
    # one shuffle sums the ledger, one deals out the sums; the calendar has two of its own
    assert plan.count("Exchange hashpartitioning(customer_id") == 1
    assert plan.count("Exchange hashpartitioning(") <= 4
    assert "ExistingRDD" not in plan  # nothing was stored on the way


def test_shared_steps_are_stored_in_columns(spark):
    rows = spark.createDataFrame([(1, D(2021, 1, 31), None)], "customer_id long, period_date date, currency string")
    stored = bridges._checkpoint(rows)
    assert stored.schema == rows.schema and stored.collect() == rows.collect()
    assert stored.inputFiles() and all(f.endswith(".parquet") for f in stored.inputFiles())
    assert bridges._checkpoint(rows.limit(0)).isEmpty()


def test_flat_rows_skip_the_later_stages(spark, monkeypatch):
    # no ledger in April: only March's Flat row tells what customer 1 had before it returned in May
    rows = [(D(2021, m, d), 1, "A", 100.0) for m, d in ((1, 31), (2, 28), (3, 31), (6, 30))] + [
        (D(2021, m, d), 2, "A", 70.0) for m, d in ((1, 31), (2, 28), (3, 31), (5, 31), (6, 30))]
    passed, answer = [], bridges.answer_movements
    monkeypatch.setattr(bridges, "answer_movements", lambda rows, *a, **b: passed.append(rows) or answer(rows, *a, **b))
    got = {(r.period_date.month, r.customer_id, r.label): int(r.change_usd) for r in bridges.group_bridge(ledger_rows(spark, rows)).collect()}
    assert got == {(2, 1, "Flat"): 0, (3, 1, "Flat"): 0, (6, 1, "Winback"): 100, (2, 2, "Flat"): 0, (3, 2, "Flat"): 0, (5, 2, "Winback"): 70, (6, 2, "Flat"): 0}
    assert {(r.period_date.month, r.customer_id) for r in passed[0].where("label = 'Flat'").collect()} == {(3, 1), (3, 2), (6, 2)}


def test_win_backs_see_the_balances_of_flat_months(spark):
    stamp = lambda m, d, group, usd: (D(2021, m, d), 1, f"SKU-{group}", "Fam", group, "Sol", "USD", 1.0, usd, usd, "N", "Ent", "SMB", "EMEA", "billing", STAMP)
    ledger = spark.createDataFrame([stamp(m, d, "A", 60.0) for m, d in ((1, 31), (2, 28), (3, 31), (4, 30))] + [stamp(4, 30, "B", 90.0)], LEDGER_SCHEMA)
    got = bridges.solution_bridge(ledger, bridges.group_bridge(ledger)).where("period_date = '2021-04-30'").collect()
    # the solution takes over the group's Cross-sell of 90, of which 60 were held in February
    assert {(r.label, int(r.change_usd)) for r in got} == {("Winback", 60), ("Up Sell", 30)}


def test_only_flat_balances_beside_a_turn_reach_the_later_stages(spark):
    jan, feb, mar = D(2021, 1, 31), D(2021, 2, 28), D(2021, 3, 31)
    ledger = ledger_rows(spark, [
        # customer 1 keeps A while B comes in February and C goes in March; customer 2 only keeps A
        (jan, 1, "A", 100.0), (feb, 1, "A", 100.0), (mar, 1, "A", 100.0), (feb, 1, "B", 50.0), (mar, 1, "B", 50.0), (jan, 1, "C", 20.0), (feb, 1, "C", 20.0),
        (jan, 2, "A", 100.0), (feb, 2, "A", 100.0), (mar, 2, "A", 100.0)])
    calendar = B.month_calendar(ledger)
    keys = ["customer_id", "currency", "product_group"]
    moving, flat = bridges._split_flat(B.classify(B.period_delta(ledger, ["product_group"], calendar)), keys, calendar)
    aside = bridges._beside_flat(moving, flat).where("_aside").select("period_date", "customer_id", "label").collect()
    assert [tuple(r) for r in aside] == [(feb, 1, "Flat")] * 2
    got = {(r.period_date, r.customer_id, r.product_group): r.label for r in bridges.group_bridge(ledger).collect()}
    assert got == {(feb, 1, "A"): "Flat", (feb, 1, "B"): "Cross-sell", (feb, 1, "C"): "Flat", (mar, 1, "A"): "Flat",
                   (mar, 1, "B"): "Flat", (mar, 1, "C"): "Downsell", (feb, 2, "A"): "Flat", (mar, 2, "A"): "Flat"}


def test_shared_bridges_read_flat_rows_from_where_they_are(spark):
    jan, feb, mar = D(2021, 1, 31), D(2021, 2, 28), D(2021, 3, 31)
    ledger = ledger_rows(spark, [(jan, 1, "A", 100.0), (feb, 1, "A", 100.0), (mar, 1, "A", 150.0), (jan, 2, "A", 70.0), (feb, 2, "A", 70.0), (mar, 2, "A", 70.0)])
    shared = bridges.group_bridge(ledger, shared=True)
    assert shared.exceptAll(bridges.group_bridge(ledger)).isEmpty() and shared.count() == 4
    moved = shared.where("change_usd <> 0")
    plan = moved._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" not in plan and "Union" not in plan  # neither built anew nor searched for among Flat rows
    assert [(r.period_date, r.customer_id, r.label) for r in moved.collect()] == [(mar, 1, "Up Sell")]


def test_ramp_steps_are_found_once_for_all_bridges(spark, sf001, monkeypatch):
    found, amounts = [], B.ramp_amounts
    monkeypatch.setattr(B, "ramp_amounts", lambda *tables: found.append(tables) or amounts(*tables))
    monkeypatch.setattr(bridges, "all_bridges", lambda *a, **b: b["products"])
    terms = bridges.full_bridges(Tables(spark, sf001))
    assert len(found) == 1 and set(terms) == {"product_group", "product_solution"}
