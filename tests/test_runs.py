"""Table-writing jobs: full refresh, audited batch runs and the CSV export."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from claimtide.operators.monitoring import run_alerts
from claimtide.plans import claims as PC
from claimtide.plans import runs
from claimtide.sources.tables import TableStore, read_table
from tests.compare import assert_same_bag, rows_of_spark

UTC = dt.timezone.utc
D1 = dt.date(2026, 1, 1)


def t(h: int) -> dt.datetime:
    return dt.datetime(2026, 1, 1, tzinfo=UTC) + dt.timedelta(hours=h)


def fixed_clock():
    return dt.datetime(2027, 1, 1, tzinfo=UTC)


def test_full_refresh_reconciles_and_replaces(spark, sf001, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    raw, patients = read_table(spark, sf001, "raw_claims"), read_table(spark, sf001, "raw_patients")
    first = runs.refresh_tables(store, raw, patients)
    expected = PC.full_reconciliation(spark, sf001).first().asDict()
    assert first == expected
    assert_same_bag(rows_of_spark(store.read("stg_claims")), rows_of_spark(PC.staged_claims(spark, sf001)))
    before = {n: rows_of_spark(store.read(n)) for n in ("stg_claims", "rejected_claims", "fct_claims")}
    second = runs.refresh_tables(store, raw, patients)
    assert second == first and store.version("stg_claims") == 2
    for name, rows in before.items():
        assert_same_bag(rows_of_spark(store.read(name)), rows)
    dates = [c for c in os.listdir(os.path.join(store.path("fct_claims", 2))) if c.startswith("claim_date=")]
    assert len(dates) > 1


# Made-up claims and members for the audited runs.
RAW = [("C1", "P1", 100, "PAID", D1, t(1)), ("C2", "P2", 50, "PENDING", D1, t(1))]
PATIENTS = [("P1", "Ann Lee", "TX"), ("P2", "Bo Kim", "CA"), ("P3", "Cy Day", "NY")]
