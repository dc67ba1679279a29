"""Each job against an independent DuckDB statement of its result, on two data sets."""

import pytest

from tallyspark.plans import (billing, bridge, groups, ledger, migration, progress, retention, runoff, sales_review,
                              spikes)
from tests.conftest import data_dir
from tests.oracle import compare, duck

CASES = {
    "month_end_snapshots": (billing.run_month_end_snapshots, billing.MONTH_END_SNAPSHOTS_SQL),
    "active_lines": (billing.run_active_lines, billing.ACTIVE_LINES_SQL),
    "annualize_lines": (billing.run_annualize_lines, billing.ANNUALIZE_LINES_SQL),
    "latest_revision": (billing.run_latest_revision, billing.LATEST_REVISION_SQL),
    "termination_memo_filter": (billing.run_termination_memo_filter, billing.TERMINATION_MEMO_FILTER_SQL),
    "convert_fx": (billing.run_convert_fx, billing.CONVERT_FX_SQL),
    "attach_product": (billing.run_attach_product, billing.ATTACH_PRODUCT_SQL),
    "recurring_only": (billing.run_recurring_only, billing.RECURRING_ONLY_SQL),
    "unbundle_bundles": (billing.run_unbundle_bundles, billing.UNBUNDLE_BUNDLES_SQL),
    "carry_exclusions": (billing.run_carry_exclusions, billing.CARRY_EXCLUSIONS_SQL),
    "future_ramps": (billing.run_future_ramps, billing.FUTURE_RAMPS_SQL),
    "renewal_baseline": (billing.run_renewal_baseline, billing.RENEWAL_BASELINE_SQL),
    "unmapped_skus": (billing.run_unmapped_skus, billing.UNMAPPED_SKUS_SQL),
    "stage_tie_out": (billing.run_stage_tie_out, billing.STAGE_TIE_OUT_SQL),
    "resolve_customer_ids": (billing.run_resolve_customer_ids, billing.RESOLVE_CUSTOMER_IDS_SQL),
    "price_ramps": (billing.run_price_ramps, billing.PRICE_RAMPS_SQL),
    "period_delta": (bridge.run_period_delta, bridge.PERIOD_DELTA_SQL),
    "classify_movements": (bridge.run_classify_movements, bridge.CLASSIFY_MOVEMENTS_SQL),
    "price_uplift": (bridge.run_price_uplift, bridge.PRICE_UPLIFT_SQL),
    "bridge_summary": (bridge.run_bridge_summary, bridge.BRIDGE_SUMMARY_SQL),
    "cross_and_downsell": (bridge.run_cross_and_downsell, bridge.CROSS_AND_DOWNSELL_SQL),
    "bridge_tie_out": (bridge.run_bridge_tie_out, bridge.BRIDGE_TIE_OUT_SQL),
    "winbacks": (bridge.run_winbacks, bridge.WINBACKS_SQL),
}


CASES.update({
    "customer_dimension": (ledger.run_customer_dimension, ledger.CUSTOMER_DIMENSION_SQL),
    "load_legacy_arr": (ledger.run_load_legacy_arr, ledger.LOAD_LEGACY_ARR_SQL),
    "enrich_ledger": (ledger.run_enrich_ledger, ledger.ENRICH_LEDGER_SQL),
    "stitch_sources": (ledger.run_stitch_sources, ledger.STITCH_SOURCES_SQL),
    "drop_shadowed": (ledger.run_drop_shadowed, ledger.DROP_SHADOWED_SQL),
    "drop_excess_duplicates": (ledger.run_drop_excess_duplicates, ledger.DROP_EXCESS_DUPLICATES_SQL),
    "apply_corrections": (ledger.run_apply_corrections, ledger.APPLY_CORRECTIONS_SQL),
    "apply_overrides": (ledger.run_apply_overrides, ledger.APPLY_OVERRIDES_SQL),
    "fill_currency": (ledger.run_fill_currency, ledger.FILL_CURRENCY_SQL),
    "harmonize_currency": (ledger.run_harmonize_currency, ledger.HARMONIZE_CURRENCY_SQL),
    "repair_local_amounts": (ledger.run_repair_local_amounts, ledger.REPAIR_LOCAL_AMOUNTS_SQL),
    "materiality_floor": (ledger.run_materiality_floor, ledger.MATERIALITY_FLOOR_SQL),
    "assign_region_segment": (ledger.run_assign_region_segment, ledger.ASSIGN_REGION_SEGMENT_SQL),
    "smooth_spikes": (ledger.run_smooth_spikes, ledger.SMOOTH_SPIKES_SQL),
    "copy_snapshots": (ledger.run_copy_snapshots, ledger.COPY_SNAPSHOTS_SQL),
    "spread_support": (ledger.run_spread_support, ledger.SPREAD_SUPPORT_SQL),
    "split_by_percent": (ledger.run_split_by_percent, ledger.SPLIT_BY_PERCENT_SQL),
    "split_when_coowned": (ledger.run_split_when_coowned, ledger.SPLIT_WHEN_COOWNED_SQL),
})

CASES.update({
    "arr_by_level": (bridge.run_arr_by_level, bridge.ARR_BY_LEVEL_SQL),
    "migration_claims": (migration.run_migration_claims, migration.MIGRATION_CLAIMS_SQL),
    "stitch_carve_ins": (ledger.run_stitch_carve_ins, ledger.STITCH_CARVE_INS_SQL),
    "label_family_tie_out": (bridge.run_label_family_tie_out, bridge.LABEL_FAMILY_TIE_OUT_SQL),
    "revenue_retention": (retention.run_revenue_retention, retention.REVENUE_RETENTION_SQL),
    "churn_outcomes": (retention.run_churn_outcomes, retention.CHURN_OUTCOMES_SQL),
    "opportunity_waterfall": (sales_review.run_opportunity_waterfall, sales_review.OPPORTUNITY_WATERFALL_SQL),
    "contracted_arr": (runoff.run_contracted_arr, runoff.CONTRACTED_ARR_SQL),
    "corporate_group_arr": (groups.run_corporate_group_arr, groups.CORPORATE_GROUP_ARR_SQL),
    "migration_progress": (progress.run_migration_progress, progress.MIGRATION_PROGRESS_SQL),
    "spike_months": (spikes.run_spike_months, spikes.SPIKE_MONTHS_SQL),
    "renewal_coverage": (sales_review.run_renewal_coverage, sales_review.RENEWAL_COVERAGE_SQL),
})


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, sf):
    job, sql = CASES[name]
    base = data_dir(sf)
    compare(job(spark, base), duck(base), sql)
