"""Plan shape: no Python UDFs anywhere, filters reach the Parquet scan."""

from __future__ import annotations

import pytest

from claimtide.jobs import JOBS

# Jobs that only plan lazily (no writes while the frame is built).
LAZY = [
    "staged_claims", "quarantined_claims", "claims_mart", "strict_rejected_claims", "dq_suite", "run_alerts",
    "landing_typed_rows", "landing_lenient_rows", "strict_landing_validation", "batch_touched_claims",
    "orphan_staged_claims", "latest_dq_results",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_no_python_udf_in_plan(spark, sf001, name):
    plan = plan_text(JOBS[name](spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, f"{name} runs Python in its plan: {node}"


def test_rule_filters_reach_the_scan(spark, sf001):
    plan = plan_text(JOBS["full_rule_valid_rows"](spark, sf001))
    assert "PushedFilters: [IsNotNull(claim_id), IsNotNull(patient_id), IsNotNull(claim_amount)" in plan
    pruned = plan_text(JOBS["missing_amount_rows"](spark, sf001))
    assert "ReadSchema: struct<claim_id:string,claim_amount:bigint>" in pruned
