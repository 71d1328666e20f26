"""Tests that jobs run on empty tables and still return their data-independent rows."""

from __future__ import annotations

import pytest

from holdfast.catalog import discover_jobs

FIXED_ROW_COUNTS = {
    "load_analysis_tables": 50,
    "typed_layer_refresh": 50,
    "typed_export_census": 50,
    "clean_layer_export": 51,
    "column_type_inference": 50,
    "table_census": 50,
    "data_quality_report": 30,
    "orphan_counts": 4,
    "temporal_completeness": 7,
    "boundary_value_counts": 1,
    "numeric_profile": 11,
    "entity_summary_profile": 15,
    "approx_numeric_quantiles": 55,
    "approx_distinct_ids": 9,
    "portfolio_overview": 2,
    "revenue_report": 1,
    "revenue_and_refund_concentration": 3,
    "churn_overview": 1,
    "usage_overview": 1,
    "support_overview": 1,
    "account_correlation_matrix": 196,
    "account_feature_quality": 27,
    "subscription_feature_quality": 19,
    "mann_whitney_tests": 21,
    "chi_square_tests": 6,
    "account_feature_selection": 63,
}
# The first needs CSV input, the second needs a saved model, and the third only chains steps the other jobs cover.
EXCLUDED_JOBS = ("import_csv_delivery", "score_delivery", "churn_study_end_to_end")


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize(
    "job", [job for job in discover_jobs() if job not in EXCLUDED_JOBS]
)
def test_job_handles_empty_input(job, job_result):
    assert len(job_result.rows) == FIXED_ROW_COUNTS.get(job, 0)
