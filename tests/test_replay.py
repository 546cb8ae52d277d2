"""The set-based replay against a one-batch-at-a-time replay of the same rules."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from claimtide.operators import claims as C
from claimtide.operators.replay import StagingReplay, replay_rejects
from claimtide.sources.tables import read_table
from tests import bruteforce
from tests.compare import _norm_value, assert_same_bag, rows_of_spark


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replay_matches_sequential_application(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    raw = read_table(spark, d, "raw_claims").select(*C.CLAIM_COLUMNS)
    batches = read_table(spark, d, "incoming_claims")
    replay = StagingReplay(C.stage_claims(raw), batches)
    got_stg = rows_of_spark(replay.final_staging())
    got_rej = rows_of_spark(replay_rejects(C.quarantine_claims(raw), replay.ok_batches()))

    stg = [r.asDict() for r in C.stage_claims(raw).collect()]
    rej = [r.asDict() for r in C.quarantine_claims(raw).collect()]
    grouped, landed = defaultdict(list), {}
    for r in batches.collect():
        row = r.asDict()
        name, at = row.pop("batch_file"), row.pop("landed_at")
        grouped[name].append(row)
        landed[name] = at
    order = sorted(grouped, key=lambda b: (landed[b], b))
    S, R, failed = bruteforce.replay(stg, rej, [(b, grouped[b]) for b in order])
    assert_same_bag(got_stg, [tuple(_norm_value(r[c]) for c in C.CLAIM_COLUMNS) for r in S])
    assert_same_bag(got_rej, [tuple(_norm_value(r[c]) for c in C.REJECT_COLUMNS) for r in R])
    assert replay.failed_batches().count() == len(failed)
