"""Worked cases for the ledger refresh: merged customers and every kind of rule."""

import datetime as dt

from pyspark.sql import functions as F

from tallyspark.plans import pipeline
from tallyspark.plans.ledger import choose_account_version
from tallyspark.sources.tables import Tables
from tests.conftest import data_dir

STAMP = dt.datetime(2021, 6, 1)
MONTHS = [dt.date(2021, 1, 31), dt.date(2021, 2, 28), dt.date(2021, 3, 31), dt.date(2021, 4, 30)]
JAN, FEB, MAR, APR = MONTHS


def table(spark, like, rows):
    """Rows with the schema of ``like``; columns that a row doesn't name are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in like.columns) for r in rows], like.schema)


def test_refresh_resolves_ids_and_applies_every_rule(spark):
    t = Tables(spark, data_dir("sf0.001"))
    # made-up legacy history: customer 1 was merged into 2; 3 has a spike in February; 4 has a wrong April
    amounts = {1: (1000.0,) * 4, 3: (100.0, 900.0, 110.0, 120.0), 4: (200.0, 210.0, 220.0, 9.0), 5: (500.0,) * 4}
    legacy = table(spark, t.legacy_arr, [
        dict(snapshot_date=m, customer_id=c, product_family="Fam", currency="USD", arr_local=a, arr_usd=a,
             overage_flag="N", is_deleted=0, uploaded_at=STAMP) for c, row in amounts.items() for m, a in zip(MONTHS, row)])
    accounts = table(spark, t.accounts, [
        dict(account_id=c, account_name="x", selling_entity="Midland Apps", is_deleted=False, is_primary=True,
             merged_into_id=2 if c == 1 else None, updated_at=STAMP) for c in (1, 2, 3, 4)])
    rule = lambda k, action, c, start, end, **more: dict(
        rule_id=k, action=action, customer_id=c, date_from=start, date_to=end, note="", created_at=STAMP, **more)
    rules = table(spark, t.ledger_rules, [
        rule(1, "override", 2, JAN, JAN, set_product_family="Other"), rule(2, "smooth", 3, FEB, FEB),
        rule(3, "copy", 4, APR, APR, copy_from=JAN), rule(4, "delete", 5, FEB, APR)])
    rows = pipeline.refreshed_ledger(t.contract_lines.limit(0), legacy, accounts, rules, t.fx_rates, t.sku_catalog).collect()
    got = {(r.customer_id, r.snapshot_date): r.arr_usd for r in rows}
    assert len(rows) == len(got)
    assert [got.get((2, m)) for m in MONTHS] == [1000.0] * 4
    assert [got.get((3, m)) for m in MONTHS] == [100.0, 110.0, 110.0, 120.0]
    assert [got.get((4, m)) for m in MONTHS] == [200.0, 210.0, 220.0, 200.0]
    assert [got.get((5, m)) for m in MONTHS] == [500.0, None, None, None]  # no account is known for 5
    assert {(r.customer_id, r.snapshot_date) for r in rows if r.product_family == "Other"} == {(2, JAN)}


def test_no_merged_customer_keeps_its_old_id(spark):
    t = Tables(spark, data_dir("sf0.01"))
    out = pipeline.refreshed_ledger(t.contract_lines, t.legacy_arr, t.accounts, t.ledger_rules.where("action = 'delete'"),
                                    t.fx_rates, t.sku_catalog)
    # ids are resolved by one step, so an account that others were merged into may stay, merged or not
    accounts = choose_account_version(t.accounts).where("merged_into_id IS NOT NULL")
    merged = accounts.select(F.col("account_id").alias("customer_id")).exceptAll(
        accounts.select("merged_into_id").distinct().intersect(accounts.select("account_id")))
    assert not t.legacy_arr.join(merged, "customer_id", "left_semi").isEmpty()
    assert out.join(merged, "customer_id", "left_semi").isEmpty()
