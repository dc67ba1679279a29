"""Migration attribution, pipeline writers, streams and ledger statistics."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import billing, exports, migration, pipeline, restate, stats
from tallyspark.sources.tables import CONTRACT_LINES_SCHEMA, LEDGER_SCHEMA, Tables
from tallyspark.streaming import jobs as streaming
from tests.conftest import data_dir
from tests.oracle import compare, duck

D = dt.date
STAMP = dt.datetime(2021, 1, 1)

CASES = {
    "pathway_bridge": (migration.run_pathway_bridge, migration.PATHWAY_BRIDGE_SQL),
    "allocation_attributes": (billing.run_allocation_attributes, billing.ALLOCATION_ATTRIBUTES_SQL),
    "planning_export": (exports.run_planning_export, exports.PLANNING_EXPORT_SQL),
    "fill_winback_gaps": (restate.run_fill_winback_gaps, restate.FILL_WINBACK_GAPS_SQL),
    "approx_active_customers": (stats.run_approx_active_customers, stats.APPROX_ACTIVE_CUSTOMERS_SQL),
    "streaming_ledger_totals": (streaming.run_streaming_ledger_totals, streaming.STREAMING_LEDGER_TOTALS_SQL),
    "streaming_opportunity_upsert": (streaming.run_streaming_opportunity_upsert,
                                     streaming.STREAMING_OPPORTUNITY_UPSERT_SQL),
    "late_load_alerts": (streaming.run_late_load_alerts, streaming.LATE_LOAD_ALERTS_SQL),
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, sf):
    job, sql = CASES[name]
    base = data_dir(sf)
    compare(job(spark, base), duck(base), sql)


def ledger_rows(spark, rows):
    """A small ledger made up for the test: (month end, customer, sku, group, usd)."""
    full = [(d, c, sku, "Fam", g, "Sol", "USD", 1.0, usd, usd, "N", "Ent", "SMB", "EMEA", "billing", STAMP)
            for d, c, sku, g, usd in rows]
    return spark.createDataFrame(full, LEDGER_SCHEMA)


def test_migration_carves_matched_moves(spark):
    # made-up catalog and pathways: OLD-1 is a legacy product whose successor is NEW-1
    catalog = spark.createDataFrame(
        [("OLD-1", "old one", None), ("NEW-1", None, "new one"), ("OTHER", None, None)],
        "sku string, migration_from string, migration_to string")
    pathways = spark.createDataFrame([(" Old One ", "new one", 1)], "source string, target string, pathway_id long")
    led = ledger_rows(spark, [
        (D(2021, 1, 31), 1, "OLD-1", "Old", 1000.0), (D(2021, 1, 31), 1, "OTHER", "Other", 500.0),
        (D(2021, 2, 28), 1, "NEW-1", "New", 800.0), (D(2021, 2, 28), 1, "OTHER", "Other", 500.0),
        (D(2021, 3, 31), 1, "NEW-1", "New", 800.0), (D(2021, 3, 31), 1, "OTHER", "Other", 500.0),
    ])
    b = migration.attributed_bridges(led, catalog, pathways)
    for grain, keys in (("group", ["product_group"]), ("customer", [])):  # parts of a split row share its balances
        whole, parts = (b[name].groupBy("period_date", *keys, migration.base_label().alias("label")).agg(F.sum("prior_usd"), F.sum("current_usd"))
                        for name in (f"plain_{grain}", grain))
        assert whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()
    groups = {(r.product_group, r.label): float(r.change_usd) for r in b["group"].where(
        (F.col("period_date") == D(2021, 2, 28)) & (F.col("change_usd") != 0)).collect()}
    # 800 of the move is a product swap, and swaps never migrate; the rest of the loss is the migration
    assert groups == {("New", "Cross-sell_swap"): 800.0, ("Old", "Downsell_swap"): -800.0,
                      ("Old", "Downsell - migration"): -200.0}
    cust = {r.label: float(r.change_usd) for r in b["customer"].where(
        (F.col("period_date") == D(2021, 2, 28)) & (F.col("change_usd") != 0)).collect()}
    # the customer only shrank by 200 in total, and all of it is the migration
    assert cust == {"Downsell - migration": -200.0}
    # relabelling never changes a key's total
    for name in ("group", "solution", "customer"):
        assert migration.unbalanced_relabels(b[f"plain_{name}"], b[name]).count() == 0


def test_migrated_bridges_keep_totals(spark):
    t = Tables(spark, data_dir("sf0.01"))
    b = migration.attributed_bridges(t.arr_ledger, t.sku_catalog, t.pathways)
    for name in ("group", "solution", "customer"):
        before = b[f"plain_{name}"].agg(F.sum("change_usd")).first()[0]
        after = b[name].agg(F.sum("change_usd")).first()[0]
        assert before == after
        labels = {r.label for r in b[name].select("label").distinct().collect()}
        moved = {lbl.removesuffix(migration.SUFFIX) for lbl in labels if lbl.endswith(migration.SUFFIX)}
        assert moved <= set(migration.MIGRATABLE)


def test_arr_quantiles_within_rank_bounds(spark):
    base = data_dir("sf0.01")
    got = {r.snapshot_date: r for r in stats.run_arr_quantiles(spark, base).collect()}
    con = duck(base)
    vals = con.execute("""
        SELECT snapshot_date, list(total ORDER BY total) FROM (
          SELECT snapshot_date, customer_id, sum(arr_usd) AS total FROM arr_ledger
          WHERE overage_flag IS DISTINCT FROM 'Y' GROUP BY 1, 2) WHERE total > 0 GROUP BY 1""").fetchall()
    assert len(vals) == len(got)
    for month, xs in vals:
        row = got[month]
        n = len(xs)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = xs[max(0, int((q - 0.01) * n) - 1)]
            hi = xs[min(n - 1, int((q + 0.01) * n))]
            assert lo - 0.01 <= v <= hi + 0.01, (month, q, v, lo, hi)


def test_ingest_quarantines_and_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    src = os.path.join(root, "src")
    base = dict(subscription_id=1, end_customer_id=None, line_type="Recurring", sku="A", product_family="F",
                term_months=12, date_termination=None, bill_freq="Annual", status="Active", entity="E",
                mrr_local=1.0, arr_local=12.0, arr_usd_cc=12.0, arr_usd_me=12.0, arr_usd_actual=12.0,
                is_deleted=False, loaded_at=STAMP)
    # made-up snapshot rows: one good, one repeated key, one reversed dates, one missing currency, one negative term
    rows = [
        dict(base, snapshot_date=D(2021, 1, 31), line_id=1, customer_id=10, currency="USD",
             date_start=D(2021, 1, 1), date_end=D(2021, 12, 31)),
        dict(base, snapshot_date=D(2021, 1, 31), line_id=1, customer_id=10, currency="EUR",
             date_start=D(2021, 1, 1), date_end=D(2021, 12, 31)),
        dict(base, snapshot_date=D(2021, 1, 31), line_id=2, customer_id=10, currency="USD",
             date_start=D(2021, 6, 1), date_end=D(2021, 1, 1)),
        dict(base, snapshot_date=D(2021, 1, 31), line_id=3, customer_id=10, currency=None,
             date_start=D(2021, 1, 1), date_end=D(2021, 12, 31)),
        dict(base, snapshot_date=D(2021, 2, 28), line_id=4, customer_id=11, currency="USD", term_months=-1,
             date_start=D(2021, 1, 1), date_end=D(2021, 12, 31)),
    ]
    cols = [f.name for f in CONTRACT_LINES_SCHEMA.fields]
    spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], CONTRACT_LINES_SCHEMA) \
        .coalesce(1).write.parquet(src)
    for _ in range(2):
        out = pipeline.ingest_contract_lines(spark, src, os.path.join(root, "valid"), os.path.join(root, "q"))
    kept = out.collect()
    assert [(r.line_id, r.currency) for r in kept] == [(1, "USD")]
    reasons = sorted(r.reject_reason for r in spark.read.parquet(os.path.join(root, "q")).collect())
    assert reasons == ["missing key", "negative term", "repeated row", "start after end"]


def test_period_overwrite_and_publish_are_idempotent(spark):
    root = tempfile.mkdtemp(prefix="ledger-")
    old = ledger_rows(spark, [(D(2021, 1, 31), 1, "A", "G", 5.0), (D(2021, 2, 28), 1, "A", "G", 7.0)])
    new = ledger_rows(spark, [(D(2021, 2, 28), 1, "A", "G", 9.0), (D(2021, 2, 28), 1, "A", "G", 9.0),
                              (D(2021, 3, 31), 2, "B", "G", 3.0)])
    target = os.path.join(root, "ledger")
    pipeline.overwrite_ledger_periods(old, target)
    for _ in range(2):
        out = pipeline.overwrite_ledger_periods(new, target, [D(2021, 2, 28)])
    got = sorted((r.snapshot_date, r.arr_usd) for r in out.collect())
    assert got == [(D(2021, 1, 31), 5.0), (D(2021, 2, 28), 9.0), (D(2021, 2, 28), 9.0)]
    for tag in ("v1", "v1", "v2"):
        pipeline.publish_ledger_version(new if tag == "v1" else old, os.path.join(root, "cur"),
                                        os.path.join(root, "ver"), tag)
    versions = spark.read.parquet(os.path.join(root, "ver"))
    assert versions.where("version = 'v1'").count() == 3
    assert versions.where("version = 'v2'").count() == 2
    assert spark.read.parquet(os.path.join(root, "cur")).count() == 2


def test_stream_restart_does_not_double_count(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(root, "in")
    led = ledger_rows(spark, [(D(2021, 1, 31), 1, "A", "G", 5.0), (D(2021, 1, 31), 1, "A", "G", 5.0),
                              (D(2021, 1, 31), 2, "B", "G", 2.0)])
    led.coalesce(1).write.parquet(os.path.join(src, "part1"))
    out = os.path.join(root, "out")
    streaming.ledger_totals(spark, os.path.join(src, "part1"), out)
    # a late file repeating a row already counted and adding one new row
    ledger_rows(spark, [(D(2021, 1, 31), 2, "B", "G", 2.0), (D(2021, 1, 31), 3, "C", "G", 1.0)]) \
        .coalesce(1).write.mode("append").parquet(os.path.join(src, "part1"))
    streaming.ledger_totals(spark, os.path.join(src, "part1"), out)
    res = streaming.ledger_totals(spark, os.path.join(src, "part1"), out).collect()
    assert [(r.arr_usd, r.customers) for r in res] == [(8.0, 3)]


def test_stream_takes_small_files_together(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    led = ledger_rows(spark, [(D(2021, 1, 31), c, "A", "G", 5.0) for c in range(6)])
    led.repartition(6, "customer_id").write.option("maxRecordsPerFile", 1).parquet(f"{root}/in")
    assert [(r.arr_usd, r.customers) for r in streaming.ledger_totals(spark, f"{root}/in", f"{root}/out").collect()] == [(30.0, 6)]
    assert spark.read.parquet(f"{root}/out/contributions").select("batch_id").distinct().count() == 1


def test_product_markers_pair_winback_with_churn(spark):
    from tallyspark.plans import bridges
    # made-up ledger: group A churns in March and is won back in May; group B stays flat throughout
    led = ledger_rows(spark, [
        (D(2021, 1, 31), 1, "A1", "A", 100.0), (D(2021, 2, 28), 1, "A1", "A", 100.0),
        (D(2021, 5, 31), 1, "A1", "A", 100.0),
        *[(d, 1, "B1", "B", 50.0) for d in (D(2021, 1, 31), D(2021, 2, 28), D(2021, 3, 31), D(2021, 4, 30),
                                             D(2021, 5, 31))],
    ])
    markers = restate.product_markers(bridges.group_bridge(led)).collect()
    got = [(m.product_group, m.origin_label, m.origin_date, m.reversal_date, float(m.delta_usd),
            m.interval_start, m.interval_end) for m in markers]
    assert [g[:2] for g in got] == [("A", "Downsell")]
    assert got[0][2:] == (D(2021, 3, 31), D(2021, 5, 31), 100.0, D(2021, 3, 31), D(2021, 4, 30))
    restated = restate.restate_by_product(led, spark.createDataFrame(markers)).where(
        F.col("audit_note").isNotNull()).collect()
    # only group A rows inside the interval may change; there are none, so nothing is restated
    assert restated == []


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_restated_ledger_builds_its_bridge_once(spark):
    from tallyspark.plans import bridges
    led = ledger_rows(spark, [(D(2021, 1, 31), 1, "A1", "A", 100.0), (D(2021, 2, 28), 1, "A1", "A", 200.0), (D(2021, 3, 31), 1, "A1", "A", 100.0)])
    restated = restate.restated_ledger(led, bridges.customer_bridge(led, bridges.group_bridge(led)))
    assert "MapInArrow" not in plan_of(restated)
    assert sorted(r.arr_usd for r in restated.collect()) == [100.0, 100.0, 100.0]


def test_reversals_do_without_names_and_entities(spark):
    from tallyspark.plans import bridges
    assert not any("accounts" in f for f in bridges.run_expansion_reversals(spark, data_dir("sf0.01")).inputFiles())


def test_only_movements_are_matched_with_migrations(spark):
    rows = spark.createDataFrame([("Flat", 0), ("Up Sell", 5), ("Up Sell", 0), ("Churn", -5)], "label string, change_usd int")
    seen = []
    got = migration.movements_only(rows, lambda able: seen.append(able) or able.withColumn("migration_pathway", F.lit("a -> b")))
    assert [tuple(r) for r in seen[0].collect()] == [("Up Sell", 5)]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, [
        ("Flat", 0, None), ("Up Sell", 5, "a -> b"), ("Up Sell", 0, None), ("Churn", -5, None)]))


def test_reversed_gains_leave_the_ledger(spark):
    from tallyspark.plans import bridges
    # made-up ledger: an up sell in February is reversed in April; two rows share each month, one of them overage
    months = [(D(2021, 1, 31), 100.0), (D(2021, 2, 28), 200.0), (D(2021, 3, 31), 200.0), (D(2021, 4, 30), 100.0)]
    led = ledger_rows(spark, [(d, 1, "A1", "A", usd) for d, usd in months] + [(D(2021, 3, 31), 2, "A1", "A", 7.0)])
    led = led.withColumn("arr_local", F.col("arr_usd") / 2)
    markers = restate.reversal_markers(bridges.customer_bridge(led, bridges.group_bridge(led)))
    got = {(r.customer_id, r.snapshot_date): (r.arr_usd_new, r.arr_local_new, r.audit_note) for r in restate.restate(led, markers).collect()}
    note = "restated: Up Sell Reversal from 2021-02-28"
    assert got == {(1, D(2021, 1, 31)): (100.0, 50.0, None), (1, D(2021, 2, 28)): (100.0, 50.0, note), (1, D(2021, 3, 31)): (100.0, 50.0, note),
                   (1, D(2021, 4, 30)): (100.0, 50.0, None), (2, D(2021, 3, 31)): (7.0, 3.5, None)}


def test_each_row_is_restated_by_its_share(spark):
    led = ledger_rows(spark, [(D(2021, 2, 28), 1, "A1", "A", 150.0), (D(2021, 2, 28), 1, "B1", "B", 50.0), (D(2021, 2, 28), 1, "B1", "B", 50.0),
                              (D(2021, 3, 31), 1, "A1", "A", 30.0), (D(2021, 3, 31), 1, "B1", "B", -30.0)])
    marker = (1, "USD", "Up Sell Reversal", D(2021, 2, 28), D(2021, 2, 28), D(2021, 3, 31), -100, -50)
    markers = spark.createDataFrame([marker, marker], "customer_id long, currency string, marker_label string, origin_date date, "
                                    "interval_start date, interval_end date, delta_usd int, delta_local int")
    got = sorted((r.snapshot_date, r.sku, r.arr_usd_new, r.arr_local_new) for r in restate.restate(led, markers).collect())
    assert got == [(D(2021, 2, 28), "A1", 30.0, 90.0), (D(2021, 2, 28), "B1", 10.0, 30.0), (D(2021, 2, 28), "B1", 10.0, 30.0),
                   (D(2021, 3, 31), "A1", 30.0, 30.0), (D(2021, 3, 31), "B1", -30.0, -30.0)]  # a month without a total stays as it is


def test_customer_metadata_takes_latest_known_values(spark):
    # made-up ledger: the latest month has no entity and a blank region, so earlier values are used
    rows = [(D(2021, 1, 31), 7, "S", "Fam", "G", "Sol", "USD", 1.0, 10.0, 10.0, "N", "Old Co", "SMB", "EMEA",
             "billing", STAMP),
            (D(2021, 2, 28), 7, "S", "Fam", "G", "Sol", "USD", 1.0, 10.0, 10.0, "N", "New Co", "Mid", "APAC",
             "billing", STAMP),
            (D(2021, 3, 31), 7, "S", "Fam", "G", "Sol", "USD", 1.0, 10.0, 10.0, "N", None, None, " ",
             "billing", STAMP),
            (D(2021, 3, 31), 8, "S", "Fam", "G", "Sol", "USD", 1.0, 10.0, 10.0, "N", None, None, "",
             "billing", STAMP)]
    led = spark.createDataFrame(rows, LEDGER_SCHEMA)
    accounts = spark.createDataFrame(
        [(7, " Seven Ltd ", None, "NA-EAST-01", None, 10, "New Co", False, True, None, None, STAMP)],
        "account_id long, account_name string, parent_id long, territory string, region string, employees long, "
        "selling_entity string, is_deleted boolean, is_primary boolean, merged_into_id long, cutover_date date, "
        "updated_at timestamp")
    got = {r.customer_id: r for r in exports.customer_metadata(exports.planning_export(led), led, accounts).collect()}
    assert (got[7].account_name, got[7].entity, got[7].segment, got[7].territory, got[7].region) == \
        ("Seven Ltd", "New Co", "Mid", "NA-EAST-01", "APAC")
    assert (got[8].account_name, got[8].entity, got[8].region) == ("Unassigned", "Unassigned", "Unassigned")


def test_churn_model_beats_chance_on_held_out_months(spark):
    scores, metrics = stats.churn_risk(Tables(spark, data_dir("sf0.01")).arr_ledger)
    assert metrics.first().holdout_auc > 0.55
    assert "Exchange" not in plan_of(scores)  # the features are not computed again for the scores


def test_stitch_history_end_to_end(spark):
    from tallyspark.plans import crm
    t = dt.datetime
    # made-up histories: the old table names the stage column differently and has no amount column
    old = spark.createDataFrame([
        (1, t(2021, 1, 1), t(2021, 3, 1), False, "Discovery"),
        (1, t(2021, 3, 1), None, True, "Proposal"),
        (1, t(2021, 5, 1), None, True, "Stale copy"),
        (2, t(2021, 2, 1), None, True, "Discovery"),
    ], "opportunity_id long, valid_from timestamp, valid_to timestamp, is_current boolean, stage_name string")
    new = spark.createDataFrame([
        (1, t(2021, 4, 1), None, True, "Closed Won", 100.0),
        (3, t(2021, 6, 1), None, True, "Discovery", None),
    ], "opportunity_id long, valid_from timestamp, valid_to timestamp, is_current boolean, stage string, "
       "new_recurring double")
    out = crm.stitch_history(old, new, {"stage_name": "stage"})
    got = sorted((r.opportunity_id, r.valid_from, r.valid_to, r.is_current, r.stage, r.new_recurring)
                 for r in out.collect())
    assert got == [
        (1, t(2021, 1, 1), t(2021, 3, 1), False, "Discovery", None),
        (1, t(2021, 3, 1), t(2021, 4, 1), False, "Proposal", None),
        (1, t(2021, 4, 1), None, True, "Closed Won", 100.0),
        (2, t(2021, 2, 1), None, True, "Discovery", None),
        (3, t(2021, 6, 1), None, True, "Discovery", None),
    ]


def test_refresh_ledger_is_idempotent_and_respects_cutover(spark):
    from tallyspark.plans import ledger as L
    t = Tables(spark, data_dir("sf0.01"))
    target = os.path.join(tempfile.mkdtemp(prefix="refresh-"), "arr_ledger")
    first = sorted(map(tuple, pipeline.refresh_ledger(t, target).collect()), key=repr)
    second = pipeline.refresh_ledger(t, target)
    assert sorted(map(tuple, second.collect()), key=repr) == first
    assert second.where(F.col("currency").isNull()).count() == 0
    assert {r.record_source for r in second.select("record_source").distinct().collect()} <= \
        {"legacy", "billing", "manual"}
    cut = L.choose_account_version(t.accounts).select(F.col("account_id").alias("customer_id"), "cutover_date")
    legacy = second.where(F.col("record_source") == "legacy").join(cut, "customer_id", "left")
    k = F.coalesce("cutover_date", F.lit(L.DEFAULT_CUTOVER).cast("date"))
    assert legacy.where(F.col("snapshot_date") >= k).count() == 0
    billing = second.where(F.col("record_source") == "billing").join(cut, "customer_id", "left")
    assert billing.where(F.col("snapshot_date") < k).count() == 0


def test_stream_of_only_overage_rows_gives_empty_totals(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    # a made-up ledger file holding only overage rows, which the totals leave out
    rows = [(D(2021, 1, 31), 1, "A", "Fam", "G", "Sol", "USD", 1.0, 5.0, 5.0, "Y", "Ent", "SMB", "EMEA", "billing",
             STAMP)]
    spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.parquet(os.path.join(root, "in"))
    out = streaming.ledger_totals(spark, os.path.join(root, "in"), os.path.join(root, "out"))
    assert out.count() == 0 and out.columns == ["snapshot_date", "currency", "arr_usd", "customers"]


def test_only_movements_are_stored_for_migrations(spark, monkeypatch):
    t = Tables(spark, data_dir("sf0.001"))
    stored, store = [], migration._checkpoint
    monkeypatch.setattr(migration, "_checkpoint", lambda rows: stored.append(store(rows)) or stored[-1])
    migrated = migration.attributed_bridges(t.arr_ledger, t.sku_catalog, t.pathways)
    labelled = [rows for rows in stored if "label" in rows.columns]
    assert len(labelled) == 2 and all(rows.where("label = 'Flat'").isEmpty() for rows in labelled)
    assert not migrated["group"].where("label = 'Flat'").isEmpty()
