"""Differences between two mappings of SKUs to pathways, by their cause."""

from tallyspark.plans.migration import changed_skus, run_explain_variance
from tests.conftest import data_dir


def test_a_sku_changes_when_only_one_mapping_names_it(spark):
    schema = "sku string, migration_from string, migration_to string"
    old = spark.createDataFrame([("A", "x", None), ("B", "x", None), ("C", None, "y"), ("D", None, None), ("E", "x", None)], schema)
    new = spark.createDataFrame([(" a ", "z", None), ("B", None, None), ("F", None, "y"), ("D", None, "y"), ("e", None, "x")], schema)
    assert sorted(r[0] for r in changed_skus(old, new).collect()) == ["b", "c", "d", "e", "f"]


def test_mappings_move_amounts_between_labels_only(spark):
    rows = run_explain_variance(spark, data_dir("sf0.01")).collect()
    assert len({(r.period_date, r.customer_id, r.label) for r in rows}) == len(rows)
    sums = {}
    for r in rows:
        sums[r.period_date, r.customer_id] = sums.get((r.period_date, r.customer_id), 0) + r.after_usd - r.before_usd
        assert (r.cause == "matched") == (abs(r.diff) <= 1) and (r.cause == "pathway change") == (r.skus is not None)
    assert not any(sums.values())
    assert {"matched", "pathway change"} <= {r.cause for r in rows}
