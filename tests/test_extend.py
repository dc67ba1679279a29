"""Bridges extended after a load against a full rebuild."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import bridges, extend
from tallyspark.plans.reversals import answer_movements
from tallyspark.sources.tables import Tables
from tests.conftest import data_dir
from tests.oracle import compare, duck


def test_extended_bridges_equal_a_full_rebuild(spark, sf001):
    t = Tables(spark, sf001)
    # a load three months before the end: two whole months are new, and some customers gain rows in older ones
    end = dt.date(2025, 9, 30)
    cutoff = F.lit(dt.datetime(2025, 10, 15))
    stamp = F.when(F.col("snapshot_date") > end, F.lit(dt.datetime(2025, 11, 1))).when(
        (F.col("customer_id") % 9 == 0) & (F.col("snapshot_date") == dt.date(2024, 5, 31)), F.lit(dt.datetime(2025, 11, 1))).otherwise(F.lit(dt.datetime(2025, 1, 1)))
    t.__dict__["arr_ledger"] = t.arr_ledger.withColumn("loaded_at", stamp)
    stored = {k: v.cache() for k, v in bridges.full_bridges(t, t.arr_ledger.where(F.col("loaded_at") < cutoff)).items()}
    whole, got = bridges.full_bridges(t), extend.extended(t, stored, cutoff)
    for grain, rows in whole.items():
        rows, own = rows.cache(), got[grain].select(*rows.columns).cache()
        assert rows.count() == own.count() > stored[grain].count()
        assert rows.exceptAll(own).isEmpty()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_changed_periods_equal_reference_sql(spark, sf):
    ledger = Tables(spark, data_dir(sf)).arr_ledger
    cutoff = F.lit(ledger.agg(F.max("snapshot_date")).first()[0]).cast("timestamp")
    compare(extend.changed_periods(ledger, cutoff), duck(data_dir(sf)), extend.CHANGED_PERIODS_SQL)


def test_keys_without_new_periods_return_nothing(spark):
    columns = "customer_id long, currency string, period_date date, prior_date date, label string, prior_usd decimal(18,2), " \
              "current_usd decimal(18,2), change_usd decimal(18,2), change_local decimal(18,2)"
    row = lambda customer, month, label, change: (customer, "USD", dt.date(2025, month, 30), dt.date(2025, month - 1, 28), label,
                                                  *[Decimal(c) for c in (100, 100 + change, change, change)])
    before = spark.createDataFrame([row(c, 4, "Downgrade", -20) for c in range(50)], columns)
    new = spark.createDataFrame([row(7, 6, "Up Sell", 30)], columns)
    got = answer_movements(new, ["customer_id", "currency"], before=before).select("customer_id", "label", "change_usd").collect()
    assert sorted(map(tuple, got)) == [(7, "Up Sell", Decimal(10)), (7, "Win back Downgrade", Decimal(20))]
    assert answer_movements(new.limit(0), ["customer_id", "currency"], before=before).isEmpty()
