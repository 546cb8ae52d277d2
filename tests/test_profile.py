"""Profiling estimates against exact counts."""

from __future__ import annotations

from claimtide.plans import claims as PC
from tests.compare import duck


def test_distinct_id_estimates_within_five_percent(spark, sf001):
    got = PC.approx_distinct_claim_ids(spark, sf001).first()
    exact = duck(sf001).execute(
        "SELECT count(DISTINCT claim_id), count(DISTINCT patient_id) FROM raw_claims"
    ).fetchall()[0]
    assert abs(got["claim_ids"] - exact[0]) <= 0.05 * exact[0]
    assert abs(got["patient_ids"] - exact[1]) <= 0.05 * exact[1]
