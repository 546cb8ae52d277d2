"""Rule sets, deduplication and merges on small hand-made rows, odd cases included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from claimtide.operators import claims as C
from claimtide.operators import patients as P
from claimtide.operators.bags import bag_subtract
from claimtide.operators.dedup import latest_claim_versions, older_claim_versions
from tests.compare import assert_same_bag, rows_of_spark

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def ts(hours: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


D = dt.date(2026, 1, 1)


def test_bag_subtract_splits_large_counts(spark):
    left = spark.range(0, 2500).select(F.lit("x").alias("v"))
    right = spark.range(0, 3).select(F.lit("x").alias("v"))
    import claimtide.operators.bags as B

    out = B.expand_counts(
        left.groupBy("v").agg(F.count(F.lit(1)).alias("_n")).withColumn("_n", F.col("_n") - 3), "_n", chunk=100
    )
    assert out.count() == 2497
    assert bag_subtract(left, right).count() == 2497


def test_salted_join_equals_plain_join(spark):
    from claimtide.operators.joins import salted_join

    # Member P0 is hot: most claims carry it; some claims have no member.
    claims_rows = [(f"C{i}", "P0" if i % 4 else f"P{i % 7}", i) for i in range(400)] + [("CX", None, 1)]
    big = spark.createDataFrame(claims_rows, "claim_id string, patient_id string, amount int")
    small = spark.createDataFrame(
        [("P0", "Ann"), ("P0", "Ann B"), ("P1", "Bo"), ("P3", "Cy"), ("P8", "Di")], "patient_id string, name string"
    )
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = rows_of_spark(big.join(small, "patient_id", how))
        salted = rows_of_spark(salted_join(big, small, "patient_id", how, hot_rows=50, salts=8))
        assert_same_bag(salted, plain)
