"""Corporate groups over long chains and loops of parents; spikes and the rules that smooth them."""

import datetime as dt

from tallyspark.plans.groups import topmost_parents
from tallyspark.plans.ledger import smooth_spikes
from tallyspark.plans.spikes import smoothing_rules, spike_months
from tallyspark.sources.tables import LEDGER_SCHEMA, Tables
from tests.conftest import data_dir

MONTHS = [dt.date(2021, 1, 31), dt.date(2021, 2, 28), dt.date(2021, 3, 31), dt.date(2021, 4, 30), dt.date(2021, 5, 31)]


def test_topmost_parent_of_long_chains_and_loops(spark):
    parents = {i: i - 1 for i in range(2, 41)} | {1: None}  # one chain of 40
    parents |= {50: 52, 51: 50, 52: 51, 60: 50, 61: 60, 45: 61}  # a loop of 50 to 52; 45 has the smallest id, but only leads there
    parents |= {70: 70, 71: 70, 80: 999, 81: 80}  # its own parent; a parent that is not in the table
    got = dict(topmost_parents(spark.createDataFrame(list(parents.items()), "account_id long, parent_id long")).collect())
    assert got == {i: 1 for i in range(2, 41)} | dict.fromkeys([45, 50, 51, 52, 60, 61], 50) | {70: 70, 71: 70, 81: 80}


def test_accounts_without_parents(spark):
    assert topmost_parents(spark.createDataFrame([(1, None)], "account_id long, parent_id long")).count() == 0


def ledger_of(spark, totals):
    """A small ledger made up for the test: one row per customer and month; None leaves the month out."""
    rows = [(d, c, "S", "Fam", "Grp", "Sol", "USD", 1.0, float(usd), float(usd), "N", "Ent", "SMB", "EMEA", "billing", dt.datetime(2022, 1, 1))
            for c, months in totals.items() for d, usd in zip(MONTHS, months) if usd is not None]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def test_spikes_become_one_rule_that_smooths_them(spark):
    ledger = ledger_of(spark, {1: [100, 100, 900, None, 102], 2: [100, 100, 900, 900, 900], 3: [100, 140, 100, 100, 100]})
    spikes = spike_months(ledger)
    got = {(r.customer_id, r.snapshot_date): (float(r.total_usd), float(r.level_usd), r.direction) for r in spikes.collect()}
    assert got == {(1, MONTHS[2]): (900, 100, "up"), (1, MONTHS[3]): (0, 100, "down")}
    rules = smoothing_rules(spikes, ledger, Tables(spark, data_dir("sf0.01")).ledger_rules)
    assert [(r.action, r.customer_id, r.date_from, r.date_to) for r in rules.collect()] == [("smooth", 1, MONTHS[2], MONTHS[3])]
    smoothed = smooth_spikes(ledger, rules)[0].where("customer_id = 1").orderBy("snapshot_date")
    assert [r.arr_usd for r in smoothed.collect()] == [100, 100, 102, 102, 102]
