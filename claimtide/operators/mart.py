"""Claims mart: staged claims enriched with the member's name and state.

The join is an inner equi-join on the exact member id.  The roster is not
broadcast by hint because it grows with the data; adaptive execution turns
the join into a broadcast at run time when the staged roster is measured to
be small.  Members holding a large share of the claims are split explicitly
(``claimtide.operators.joins.salted_join``), whatever the session settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.functions.text import strip_ws
from claimtide.operators.claims import CLAIM_COLUMNS
from claimtide.operators.joins import HOT_KEY_ROWS, salted_join

MART_COLUMNS: tuple[str, ...] = (
    "claim_id",
    "patient_id",
    "patient_name",
    "state",
    "claim_amount",
    "claim_status",
    "claim_date",
    "updated_at",
)


def enrich_claims(staged_claims: DataFrame, staged_patients: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """One row per (claim, staged member row) with exactly equal member id."""
    patients = staged_patients.select("patient_id", "patient_name", "state")
    return salted_join(staged_claims, patients, "patient_id", "inner", hot_rows=hot_rows).select(*MART_COLUMNS)


def orphan_claims(staged_claims: DataFrame, staged_patients: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Staged claims whose member id matches no staged member exactly.

    ``padded_match`` tells whether stripping the claim's member id would have
    found the member, i.e. the claim is lost only to padding.
    """
    ids = staged_patients.select("patient_id").distinct()
    orphans = salted_join(staged_claims, ids, "patient_id", "left_anti", hot_rows=hot_rows)
    stripped = orphans.withColumn("_stripped", strip_ws("patient_id"))
    # Blank ids, and padded copies of a busy member's, can be many: split them as well.
    known = ids.withColumnRenamed("patient_id", "_stripped").withColumn("_hit", F.lit(True))
    matched = salted_join(stripped, known, "_stripped", "left", hot_rows=hot_rows)
    return matched.select(*CLAIM_COLUMNS, F.coalesce(F.col("_hit"), F.lit(False)).alias("padded_match"))


def status_totals(mart: DataFrame) -> DataFrame:
    """Row count and 64-bit amount total per claim status."""
    return mart.groupBy("claim_status").agg(
        F.count(F.lit(1)).cast("long").alias("claims"),
        F.sum("claim_amount").cast("long").alias("total_amount"),
    )


def mart_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per ``claim_date`` of either mart: rows of ``old`` that ``new`` lacks (``removed_rows``) and the reverse (``added_rows``).

    Rows are compared on all columns, NULLs being equal, and repeats count.  What is shuffled of a row is its day and
    a digest of 96 bits that stands for all its columns, not the row.
    """
    # Hashes pass over NULLs, so where those are is hashed as well.
    cells = [*[F.col(c) for c in MART_COLUMNS], *[F.col(c).isNull() for c in MART_COLUMNS]]
    digest = ["claim_date", F.xxhash64(*cells).alias("_h"), F.hash(*cells).alias("_g")]
    signed = old.select(*digest, F.lit(1).alias("n")).unionByName(new.select(*digest, F.lit(-1).alias("n")))
    surplus = signed.groupBy("claim_date", "_h", "_g").agg(F.sum("n").alias("n"))
    above_zero = lambda n: F.sum(F.greatest(n, F.lit(0))).cast("long")
    return surplus.groupBy("claim_date").agg(above_zero(F.col("n")).alias("removed_rows"), above_zero(-F.col("n")).alias("added_rows"))
