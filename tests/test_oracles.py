"""Each job against an independent DuckDB statement of its result, at sf0.01."""

from __future__ import annotations

import importlib

import pytest

from tests.compare import assert_same_bag, duck, rows_of_duck, rows_of_spark

CASES = {
    "claims": [
        "raw_row_count", "duplicate_claim_ids", "distinct_raw_statuses", "missing_amount_rows",
        "negative_amount_rows", "missing_patient_rows", "invalid_status_rows", "standardized_claims",
        "full_rule_valid_rows", "full_rule_rejects", "all_rule_reasons", "latest_claim_versions",
        "older_claim_versions", "staged_claims", "quarantined_claims", "full_reconciliation",
        "strict_valid_claims", "strict_rejected_claims", "strict_validation_counts",
    ],
    "roster": ["valid_patients", "rejected_patients", "staged_patients", "patient_identity_conflicts"],
    "mart": ["claims_mart", "claims_mart_partitioned", "orphan_staged_claims", "mart_status_totals"],
    "quality": [
        "dq_duplicate_ids", "dq_invalid_status", "dq_null_required", "dq_negative_amount",
        "dq_missing_from_mart", "dq_suite", "dq_check_rows", "dq_gate", "latest_dq_results", "dq_daily_failures",
    ],
    "monitoring": ["run_monitoring", "run_alerts", "run_health_summary"],
    "batches": [
        "incremental_rule_valid_rows", "incremental_rule_rejects", "batch_reconciliation", "batch_audit_counts",
        "batch_touched_claims", "merge_first_batch_staging", "merge_first_batch_rejects",
        "merge_first_batch_mart", "retry_first_batch_rejects",
    ],
    "history": ["claim_history", "month_end_claims"],
    "landing": [
        "select_batch_files", "landing_file_status", "landing_typed_rows", "landing_lenient_rows",
        "landing_coerced_rows", "landing_file_runs", "strict_landing_validation",
    ],
}

PARAMS = [(m, q) for m, qs in CASES.items() for q in qs]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("module,query", PARAMS, ids=[q for _, q in PARAMS])
def test_matches_sql(spark, sf001, con, module, query):
    mod = importlib.import_module(f"claimtide.plans.{module}")
    got = rows_of_spark(getattr(mod, query)(spark, sf001))
    want = rows_of_duck(con, getattr(mod, f"{query.upper()}_SQL"))
    assert_same_bag(got, want)
