"""Hand-entered rows, in-flight corrections, and writers that replace exactly what they are told to."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import intake, pipeline
from tallyspark.sources.sinks import overwrite_periods
from tests.conftest import data_dir
from tests.oracle import compare, duck
from tests.test_pipeline_jobs import ledger_rows

D = dt.date


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_inflight_overrides_match_reference_sql(spark, sf):
    base = data_dir(sf)
    con = duck(base)
    for t in ("integration_lines", "integration_corrections"):
        con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    compare(intake.run_override_inflight(spark, base), con, intake.OVERRIDE_INFLIGHT_SQL)


def test_manual_rows_are_typed_or_set_aside(spark):
    # made-up entries: (date, customer, amount), other cells filled alike
    cases = [
        (" 2021-01-31 ", "12 3", "12 345,60"), ("2021-01-31", "7", "-5."), ("2021-01-31", "[NULL]", "  "),
        (None, "1", "1"), ("  ", "1", "1"), ("[NULL]", "1", "1"),
        ("2021-02-30", "1", "1"), ("31.01.2021", "1", "1"), ("2021-01-31", "1", "1,234.56"),
        ("2021-01-31", "x1", "tbc"), ("2021-01-31", "99999999999999999999", "1"),
    ]
    rows = [(k, d, c, "S", "Fam ", "USD", "1 000", usd, "1", "[NULL]", "", "SMB", "NA")
            for k, (d, c, usd) in enumerate(cases)]
    schema = ", ".join(["entry_id long"] + [f"{c} string" for c in intake.MANUAL_COLUMNS if c != "entry_id"])
    root = tempfile.mkdtemp(prefix="manual-")
    entries = spark.createDataFrame(rows, schema)
    for _ in range(2):
        out = intake.load_manual_rows(entries, f"{root}/ledger", f"{root}/aside")
    got = {r.entry_id: r for r in out.collect()}
    assert {k: (r.snapshot_date, r.customer_id, r.arr_usd) for k, r in got.items()} == {
        0: (D(2021, 1, 31), 123, 12345.6), 1: (D(2021, 1, 31), 7, -5.0), 2: (D(2021, 1, 31), None, None)}
    assert (got[0].product_family, got[0].fx_rate, got[0].overage_flag, got[0].entity) == ("Fam ", 1000.0, None, "")
    aside = {r.entry_id: r.reject_reason for r in spark.read.parquet(f"{root}/aside").collect()}
    assert aside == {6: "unreadable snapshot_date", 7: "unreadable snapshot_date", 8: "unreadable arr_usd",
                     9: "unreadable customer_id, unreadable arr_usd", 10: "unreadable customer_id"}
    assert intake.load_manual_rows(entries.limit(0), f"{root}/ledger", f"{root}/aside").isEmpty()


def months(spark, path):
    return sorted((r.snapshot_date, r.arr_usd) for r in spark.read.parquet(path).collect())


def test_replaced_months_without_rows_end_up_empty(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="months-"), "ledger")
    jan, feb, mar = D(2021, 1, 31), D(2021, 2, 28), D(2021, 3, 31)
    overwrite_periods(ledger_rows(spark, [(d, 1, "A", "G", 5.0) for d in (jan, feb, mar)]), path)
    new = ledger_rows(spark, [(jan, 1, "A", "G", 6.0)])
    overwrite_periods(new, path, [jan, feb])
    assert months(spark, path) == [(jan, 6.0), (mar, 5.0)]
    overwrite_periods(new, path)
    assert months(spark, path) == [(jan, 6.0)]


def test_failed_publish_leaves_the_current_ledger(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    good = ledger_rows(spark, [(D(2021, 1, 31), 1, "A", "G", 5.0)])
    args = (f"{root}/current", f"{root}/versions")
    pipeline.publish_ledger_version(good, *args, "first")
    broken = good.withColumn("arr_usd", F.raise_error(F.lit("made up for the test")).cast("double"))
    with pytest.raises(Exception, match="made up for the test"):
        pipeline.publish_ledger_version(broken, *args, "second")
    with pytest.raises(Exception, match="made up for the test"):
        overwrite_periods(broken, args[0])
    assert months(spark, args[0]) == [(D(2021, 1, 31), 5.0)]
