"""Many audited runs on stored tables, against applying one batch at a time in plain Python."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from claimtide.operators.mart import enrich_claims
from claimtide.operators.patients import stage_patients
from claimtide.plans import replay, runs
from claimtide.sources.tables import TableStore
from tests import bruteforce

__all__ = []

HEADER = "claim_id,patient_id,claim_amount,claim_status,claim_date,updated_at"


def newest(rows: list[dict]) -> dict:
    null_low = lambda v: (not bruteforce.isnull(v), v)
    return max(rows, key=lambda r: [null_low(r[c]) for c in ("updated_at", "patient_id", "claim_amount", "claim_status", "claim_date")])


def test_purge_spares_versions_of_others_and_those_to_keep(spark, scratch_dir):
    other, store = TableStore(spark, scratch_dir), TableStore(spark, scratch_dir)
    other.replace("t", spark.range(1).coalesce(1))
    for n in (2, 3, 4):
        store.replace("t", spark.range(n).coalesce(1))
    assert store.purge("t", keep=[2]) == 1 and store.purge("t", keep=[2]) == 0
    assert store.unused_files("t") == 2 and store.read("t").count() == 4 and store.read_version("t", 2).count() == 2
