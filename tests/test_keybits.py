"""Rows that can share a key with a smaller set of rows, made-up keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimtide.operators.keybits import KeyBits
from claimtide.operators.merge import upsert_parts
from claimtide.operators.replay import KeyedReplay
from tests.compare import assert_same_bag, rows_of_spark


def test_every_partner_is_found_and_most_others_are_not(spark):
    table = spark.range(200_000).select(F.concat(F.lit("k"), "id").alias("id"), "id").toDF("id", "n")
    table = table.unionByName(spark.createDataFrame([(None, -1), (None, -2)], "id string, n long"))
    few = table.filter("n % 20 = 0 OR n = -1").select("id")
    found, rest = KeyBits(few, "id").split(table)
    assert found.filter("n % 20 = 0").count() == 10_000
    assert rest.filter("n >= 0 AND n % 20 = 0").count() == 0
    assert found.count() < 40_000
    assert found.count() + rest.count() == 200_002
    assert rest.filter("id IS NULL").count() == 2


def test_no_keys_leave_every_row_where_it_is(spark):
    table = spark.createDataFrame([("a",), (None,)], "id string")
    found, rest = KeyBits(table.limit(0), "id").split(table)
    assert (found.count(), rest.count()) == (0, 2)


def test_a_bitmap_that_is_too_small_loses_no_partner(spark):
    table = spark.range(100_000).select(F.col("id").cast("string").alias("id"))
    found, _ = KeyBits(table.filter("id < 90000"), "id", max_bits=2**15).split(table)
    assert found.filter("id < 90000").count() == 90_000


def test_rows_that_no_batch_names_are_not_put_in_order(spark):
    stored = spark.range(50_000).select(F.concat(F.lit("k"), "id").alias("id"), F.lit(1).alias("at"), F.lit("old").alias("value"))
    source = spark.createDataFrame([(1, "k7", 2, "new"), (1, "x", 1, "new")], "_bo int, id string, at int, value string")
    replay = KeyedReplay(stored, source, ["id", "at", "value"], key="id", version="at", keep_final=True)
    assert replay._timeline().count() < 1_000
    assert replay.final_rows().count() == 50_001
    assert_same_bag(rows_of_spark(replay.final_rows().filter("value = 'new'")), [("k7", 2, "new"), ("x", 1, "new")])


def test_many_batch_rows_do_not_move_the_rows_they_leave_alone(spark):
    stored = spark.range(50_000).select(F.concat(F.lit("k"), "id").alias("id"), F.lit(1).alias("at"), F.lit("old").alias("value"))
    source = stored.filter("hash(id) % 5 = 0").select(F.lit(1).alias("_bo"), "id", F.lit(2).alias("at"), F.lit("new").alias("value"))
    replay = KeyedReplay(stored, source, ["id", "at", "value"], key="id", version="at", keep_final=True)
    final = replay.final_rows()
    assert "hashpartitioning" not in final._jdf.queryExecution().executedPlan().toString()
    assert final.filter("value = 'new'").count() == source.count() > 4_096
    assert final.count() == 50_000


def test_an_upsert_joins_only_stored_rows_that_the_source_may_name(spark):
    stored = spark.range(50_000).select(F.concat(F.lit("k"), "id").alias("id"), F.lit(1).alias("at"), F.lit("old").alias("value"))
    source = spark.createDataFrame([("k7", 2, "new"), ("x", 1, "new")], "id string, at int, value string")
    reached, kept = upsert_parts(stored, source, "id", "at", ["id", "at", "value"])
    assert_same_bag(rows_of_spark(reached.filter("value = 'new'")), [("k7", 2, "new"), ("x", 1, "new")])
    assert reached.count() < 1_000 and reached.count() + kept.count() == 50_001
    assert "Exchange" not in kept._jdf.queryExecution().executedPlan().toString()
