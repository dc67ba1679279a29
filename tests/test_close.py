"""The month close and its versions; product bridges with ramps and lapsed renewals. Worked cases are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import bridge, bridges, close
from tallyspark.sources.sinks import commit_tables, read_version
from tallyspark.sources.tables import Tables
from tests.oracle import duck
from tests.test_bridges import D, labels_of, ledger_rows


def test_a_stopped_run_leaves_the_old_version_whole(spark, tmp_path):
    root = str(tmp_path)
    tables = lambda n: {"a": spark.range(n), "b": spark.range(2 * n)}
    sizes = lambda tag: {name: df.count() for name, df in read_version(spark, root, tag).items()}
    commit_tables(spark, root, "june", tables(3))
    commit_tables(spark, root, "july", tables(5))
    broken = tables(7) | {"b": spark.range(4).select(F.raise_error(F.lit("stopped")).alias("id"))}
    with pytest.raises(Exception, match="stopped"):
        commit_tables(spark, root, "june", broken)
    assert sizes("june") == {"a": 3, "b": 6}
    commit_tables(spark, root, "june", tables(4))
    assert sizes("june") == {"a": 4, "b": 8} and sizes("july") == {"a": 5, "b": 10}
    with pytest.raises(FileNotFoundError):
        read_version(spark, root, "august")


def test_derived_tables_read_those_stored_before(spark, tmp_path):
    read = []
    version = commit_tables(spark, str(tmp_path), "june", {"a": spark.range(5), "b": lambda stored: read.append(stored["a"]) or stored["a"].where("id > 2")})
    assert {name: df.count() for name, df in version.items()} == {"a": 5, "b": 2}
    assert read[0].inputFiles() == version["a"].inputFiles()  # not built a second time


def test_bridges_tie_to_the_ledger(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    rows = {r.period_date: r for r in close.close_report(close.close_month(t, str(tmp_path), "june")).collect()}
    months = duck(sf001).execute("""SELECT snapshot_date, sum(CASE WHEN overage_flag IS DISTINCT FROM 'Y' THEN arr_usd ELSE 0 END),
        sum(CASE WHEN arr_usd > 0 THEN arr_usd ELSE 0 END) FROM arr_ledger GROUP BY 1 ORDER BY 1""").fetchall()
    assert set(rows) == {day for day, *_ in months[1:]} and all(r.tied for r in rows.values())
    for (_, before, _), (day, now, exported) in zip(months, months[1:]):
        assert abs(rows[day].ledger_change - (now - before)) < 0.01 and abs(rows[day].export_usd - exported) < 0.01
    labels = {r.label for r in read_version(spark, str(tmp_path), "june")["group_bridge"].select("label").distinct().collect()}
    assert "Lapsed Renewal" in labels


def test_ramps_and_lapsed_renewals_of_products(spark):
    ledger = ledger_rows(spark, [
        (D(2021, 1, 31), 1, "A", 1000.0), (D(2021, 1, 31), 1, "B", 1000.0), (D(2021, 2, 28), 1, "A", 1300.0), (D(2021, 2, 28), 1, "B", 1300.0),
        (D(2021, 1, 31), 2, "A", 100.0), (D(2021, 3, 31), 2, "A", 100.0), (D(2021, 1, 31), 3, "A", 100.0), (D(2021, 3, 31), 3, "A", 100.0)])
    ramps = spark.createDataFrame([(1, "USD", "A", D(2021, 2, 28), Decimal(120))],
                                  "customer_id long, currency string, product_group string, period_date date, ramp_usd decimal(18,2)")
    starts = spark.createDataFrame([(2, D(2021, 3, 1), "A"), (3, D(2021, 3, 1), "B"), (3, D(2020, 3, 1), "A")],
                                   "_cust long, _start date, product_group string")
    got = bridges.group_bridge(ledger, ramps=ramps, starts=starts)
    feb = D(2021, 2, 28)
    assert {(r.product_group, r.label, int(r.change_usd)) for r in got.where("customer_id = 1 AND period_date = '2021-02-28'").collect()} == {
        ("A", "Price Ramp", 120), ("A", "Up Sell", 180), ("B", "Up Sell", 300)}
    assert labels_of(got, 2) == {(feb, "Churn"): -100, (D(2021, 3, 31), "Lapsed Renewal"): 100}
    assert labels_of(got, 3) == {(feb, "Churn"): -100, (D(2021, 3, 31), "Winback"): 100}


def test_product_ramps_add_up_to_those_of_customers(spark, sf001):
    t = Tables(spark, sf001)
    total = lambda *by: bridge.ramp_totals(t.contract_lines, t.price_intervals, t.fx_rates, *by).agg(F.sum("ramp_usd")).first()[0]
    assert total() > 0 and abs(total(t.sku_catalog, "product_group") - total()) <= 1
    assert abs(total(None, None, 3) - total()) <= 1
