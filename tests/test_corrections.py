"""Worked cases for rules on computed ledgers, folder tables in streams, markers and load times."""

import datetime as dt

from pyspark.sql import functions as F

from tallyspark.plans import billing, bridge, ledger, restate
from tallyspark.sources.sinks import append_snapshot
from tallyspark.sources.tables import Tables
from tallyspark.streaming import jobs as streaming
from tests.conftest import data_dir


def test_rules_hit_the_same_rows_of_a_computed_ledger(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.01"))
    computed = t.arr_ledger.repartition(7).where("arr_usd <> 0").unionByName(t.arr_ledger.where("arr_usd = 0"))
    computed.write.parquet(str(tmp_path / "stored"))
    stored = spark.read.parquet(str(tmp_path / "stored"))
    a, b = (ledger.apply_corrections(x, t.ledger_rules) for x in (computed, stored))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_streams_read_a_table_of_part_files(spark, tmp_path):
    base = data_dir("sf0.001")
    Tables(spark, base).arr_ledger.repartition(3).write.parquet(str(tmp_path / "arr_ledger.parquet"))
    for job in (streaming.run_late_load_alerts, streaming.run_streaming_ledger_totals):
        one, parts = job(spark, base), job(spark, str(tmp_path))
        months = lambda df: sorted(r[0] for r in df.select("snapshot_date").collect())
        assert months(one) and months(one) == months(parts)


def test_an_origin_many_rows_back_is_found(spark):
    # made-up movements: a churn, twenty other rows within the half year, then the win-back
    day = dt.date(2024, 1, 31)
    rows = [(1, "USD", day, "Churn", -100.0)]
    rows += [(1, "USD", day + dt.timedelta(days=1 + k), "Rounding", 1.0) for k in range(20)]
    rows += [(1, "USD", dt.date(2024, 4, 30), "Winback", 100.0)]
    b = spark.createDataFrame(rows, "customer_id long, currency string, period_date date, label string, change_usd double")
    found = restate.reversal_markers(b.withColumn("change_local", F.col("change_usd"))).collect()
    assert [(r.origin_date, r.marker_label) for r in found] == [(day, "Winback")]


def test_two_loads_within_a_second_are_both_kept(spark, tmp_path):
    at = dt.datetime(2024, 1, 1, 0, 0, 0, 1)
    for load in (at, at + dt.timedelta(microseconds=5)):
        assert append_snapshot(spark.range(2), str(tmp_path / "t"), load)
    assert spark.read.parquet(str(tmp_path / "t")).count() == 4


def test_lapsed_renewals_come_from_winbacks_only(spark):
    labels = bridge.run_lapsed_renewals(spark, data_dir("sf0.01")).select("label").distinct().collect()
    assert {r.label for r in labels} <= {"Winback", "Lapsed Renewal"}


def test_weighted_categories_are_allocated_once(spark):
    # made-up lines: 300 of direct ARR, 100 of a platform split by weights, 60 of an add-on that follows the base
    rows = [("A", "Alpha", 200.0), ("B", "Beta", 100.0), ("P", "Platform", 100.0), ("X", "Extra", 60.0)]
    lines = spark.createDataFrame([(dt.date(2021, 1, 31), 1, "USD", *r) for r in rows],
                                  "snapshot_date date, customer_id long, currency string, sku string, product_family string, arr_usd_cc double")
    catalog = spark.createDataFrame([("A", "subscription"), ("B", "subscription"), ("P", "platform"), ("X", "addon")],
                                    "sku string, category string")
    weights = spark.createDataFrame([("platform", "Alpha", 3.0), ("platform", "Beta", 1.0)],
                                    "category string, target_family string, weight double")
    got = {(r.product_family, r.allocation): round(r.arr_usd, 6)
           for r in billing.allocate_categories(lines, catalog, weights).collect()}
    assert got == {("Alpha", "direct"): 200.0, ("Beta", "direct"): 100.0, ("Alpha", "weighted"): 75.0,
                   ("Beta", "weighted"): 25.0, ("Alpha", "allocated"): 40.0, ("Beta", "allocated"): 20.0}


def test_default_weights_keep_each_customers_total(spark):
    # made-up lines: a platform, an add-on and bases below one dollar
    lines = spark.createDataFrame(
        [(dt.date(2024, 1, 31), 1, None, "P", "Cobalt", 10.0), (dt.date(2024, 1, 31), 1, None, "A", "Dune", 4.0), (dt.date(2024, 1, 31), 1, None, "S", "Ember", 0.5),
         (dt.date(2024, 1, 31), 2, "USD", "A", "Dune", 4.0), (dt.date(2024, 1, 31), 2, "USD", "S", "Ember", 0.1), (dt.date(2024, 1, 31), 3, "USD", "A", "Dune", 4.0)],
        "snapshot_date date, customer_id long, currency string, sku string, product_family string, arr_usd_cc double")
    catalog = spark.createDataFrame([("P", "platform"), ("A", "addon"), ("S", "subscription")], "sku string, category string")
    weights = spark.createDataFrame([("platform", *w) for w in billing.PLATFORM_WEIGHTS.items()],
                                    "category string, target_family string, weight double")
    rows = billing.allocate_categories(lines, catalog, weights).collect()
    totals = {c: round(sum(r.arr_usd for r in rows if r.customer_id == c), 6) for c in (1, 2, 3)}
    assert totals == {1: 14.5, 2: 4.1, 3: 4.0}
    assert {r.product_family: round(r.arr_usd, 6) for r in rows if r.allocation == "weighted"} == {"Atlas": 7.0, "Beacon": 3.0}
    assert {(r.customer_id, r.product_family) for r in rows if r.allocation == "allocated"} == {
        (1, "Ember"), (2, "Ember"), (3, "Unallocated")}
