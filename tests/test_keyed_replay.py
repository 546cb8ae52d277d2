"""Upserts of several batches at once: the table in the end and after each batch, made-up rows."""

from __future__ import annotations

import pytest

from claimtide.operators.replay import KeyedReplay
from tests.compare import assert_same_bag, rows_of_spark

COLUMNS = ["id", "at", "value"]
STORED = [("a", 1, "a1"), ("a", 2, "a2"), (None, 1, "n1"), ("b", 5, "b5"), ("c", 1, "c1")]
SOURCE = [
    (1, "a", 3, "a3"), (1, "d", 1, "d1"), (1, "d", 2, "d2"), (1, "b", 4, "b4"),
    (2, "d", 2, "new"), (2, "c", 2, "c2"),
    # two rows newer than the stored one: this batch changes nothing
    (3, "c", 3, "c3"), (3, "c", 4, "c4"), (3, "e", 1, "e1"),
]
AFTER = [("a", 3, "a3"), ("a", 3, "a3"), ("b", 5, "b5"), ("c", 2, "c2"), ("d", 2, "new"), ("d", 2, "d2")]


@pytest.mark.parametrize("keep_final", [True, False])
def test_rows_in_the_end_and_after_each_batch(spark, keep_final):
    stored = spark.createDataFrame(STORED, "id string, at int, value string")
    source = spark.createDataFrame(SOURCE, "_bo int, id string, at int, value string")
    named = spark.createDataFrame([(2, "b"), (2, "d"), (3, "a"), (2, "unknown")], "_bo int, id string")
    replay = KeyedReplay(stored, source, COLUMNS, key="id", version="at", named=named, keep_final=keep_final)
    assert_same_bag(rows_of_spark(replay.final_rows()), [*AFTER, (None, 1, "n1")])
    first = [("a", 3, "a3"), ("a", 3, "a3"), ("b", 5, "b5"), ("d", 1, "d1"), ("d", 2, "d2")]
    second = [("b", 5, "b5"), ("c", 2, "c2"), ("d", 2, "new"), ("d", 2, "d2")]
    assert_same_bag(rows_of_spark(replay.rows_after_each().select(*COLUMNS, "_bo")), [(*r, 1) for r in first] + [(*r, 2) for r in second])


def test_final_rows_are_read_without_moving_the_table_again(spark):
    stored = spark.createDataFrame(STORED, "id string, at int, value string")
    source = spark.createDataFrame(SOURCE, "_bo int, id string, at int, value string")
    replay = KeyedReplay(stored, source, COLUMNS, key="id", version="at", keep_final=True)
    assert "Exchange" not in replay.final_rows()._jdf.queryExecution().executedPlan().toString()
