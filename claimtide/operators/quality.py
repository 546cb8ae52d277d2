"""Data-quality checks over staging and the mart, and the check history.

Every check reduces to one global aggregate, so each returns exactly one row
even for empty tables, and the suite is always five rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.functions.text import ACCEPTED_STATUSES
from claimtide.functions.timeutil import utc_date, utc_timestamp

DUPLICATE_CLAIM_IDS = "DUPLICATE_CLAIM_IDS"
INVALID_CLAIM_STATUS = "INVALID_CLAIM_STATUS"
NULL_REQUIRED_FIELDS = "NULL_REQUIRED_FIELDS"
NEGATIVE_CLAIM_AMOUNT = "NEGATIVE_CLAIM_AMOUNT"
STAGING_CLAIM_MISSING_FROM_MART = "STAGING_CLAIM_MISSING_FROM_MART"

# Suite order and what each check requires.
CHECK_DESCRIPTIONS: dict[str, str] = {
    DUPLICATE_CLAIM_IDS: "Each claim id appears at most once in staging.",
    INVALID_CLAIM_STATUS: "Every staged status is exactly PAID, PENDING or DENIED.",
    NULL_REQUIRED_FIELDS: "Staged claim id, member id, amount, claim date and update time are all present.",
    NEGATIVE_CLAIM_AMOUNT: "No staged claim amount is below zero.",
    STAGING_CLAIM_MISSING_FROM_MART: "Every staged claim id is present in the claims mart.",
}

REQUIRED_CLAIM_COLUMNS: tuple[str, ...] = ("claim_id", "patient_id", "claim_amount", "claim_date", "updated_at")

DQ_COLUMNS: tuple[str, ...] = (
    "run_id",
    "test_name",
    "test_status",
    "failed_record_count",
    "check_time",
    "test_description",
)


def _count(name: str = "failed_record_count") -> Column:
    return F.count(F.lit(1)).cast("long").alias(name)


def _invalid_status() -> Column:
    return ~F.coalesce(F.col("claim_status").isin(*ACCEPTED_STATUSES), F.lit(False))


def _null_required() -> Column:
    out = None
    for c in REQUIRED_CLAIM_COLUMNS:
        out = F.col(c).isNull() if out is None else out | F.col(c).isNull()
    return out


def dq_duplicate_ids(stg: DataFrame) -> DataFrame:
    """Number of claim ids (NULL as one) on two or more staging rows."""
    per_id = stg.groupBy("claim_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_id.agg(F.count_if(F.col("_n") > 1).cast("long").alias("failed_record_count"))


def dq_invalid_status(stg: DataFrame) -> DataFrame:
    return stg.agg(F.count_if(_invalid_status()).cast("long").alias("failed_record_count"))


def dq_null_required(stg: DataFrame) -> DataFrame:
    return stg.agg(F.count_if(_null_required()).cast("long").alias("failed_record_count"))


def dq_negative_amount(stg: DataFrame) -> DataFrame:
    return stg.agg(F.count_if(F.col("claim_amount") < 0).cast("long").alias("failed_record_count"))


def dq_missing_from_mart(stg: DataFrame, mart: DataFrame) -> DataFrame:
    """Staging rows whose claim id is absent from the mart (NULL ids count)."""
    missing = stg.select("claim_id").join(mart.select("claim_id"), "claim_id", "left_anti")
    return missing.agg(_count())


def dq_suite(stg: DataFrame, mart: DataFrame) -> DataFrame:
    """The five checks stacked: test_name, failed_record_count, test_description.

    The three row-level checks share one scan of staging.
    """
    row_checks = stg.agg(
        F.count_if(_invalid_status()).cast("long").alias("a"),
        F.count_if(_null_required()).cast("long").alias("b"),
        F.count_if(F.col("claim_amount") < 0).cast("long").alias("c"),
    ).select(
        F.expr(
            f"stack(3, '{INVALID_CLAIM_STATUS}', a, '{NULL_REQUIRED_FIELDS}', b, '{NEGATIVE_CLAIM_AMOUNT}', c)"
        ).alias("test_name", "failed_record_count")
    )
    dup = dq_duplicate_ids(stg).select(F.lit(DUPLICATE_CLAIM_IDS).alias("test_name"), "failed_record_count")
    missing = dq_missing_from_mart(stg, mart).select(
        F.lit(STAGING_CLAIM_MISSING_FROM_MART).alias("test_name"), "failed_record_count"
    )
    desc = F.create_map(*[F.lit(x) for kv in CHECK_DESCRIPTIONS.items() for x in kv])
    return (
        dup.unionByName(row_checks)
        .unionByName(missing)
        .withColumn("test_description", desc[F.col("test_name")])
    )


def failed_check_rows(stg: DataFrame, mart: DataFrame) -> DataFrame:
    """The staging rows behind each check: ``test_name`` and the row, once for every check that it fails.

    What a claim id alone decides, a repeated or missing id, is settled once per id; only failing ids are joined back.
    """
    known = mart.select("claim_id").filter(F.col("claim_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    per_id = stg.groupBy("claim_id").agg(F.count(F.lit(1)).alias("_n")).join(known, "claim_id", "left")
    bad = per_id.select(F.col("claim_id").alias("_k"), (F.col("_n") > 1).alias("_repeated"), F.col("_known").isNull().alias("_missing"))
    rows = stg.join(bad.filter("_repeated or _missing"), F.col("claim_id").eqNullSafe(F.col("_k")), "left")
    failed = {
        DUPLICATE_CLAIM_IDS: F.col("_repeated"),
        INVALID_CLAIM_STATUS: _invalid_status(),
        NULL_REQUIRED_FIELDS: _null_required(),
        NEGATIVE_CLAIM_AMOUNT: F.col("claim_amount") < 0,
        STAGING_CLAIM_MISSING_FROM_MART: F.col("_missing"),
    }
    tests = F.array_compact(F.array(*[F.when(is_bad, F.lit(name)) for name, is_bad in failed.items()]))
    return rows.select(F.explode(tests).alias("test_name"), *stg.columns)


def dq_check_rows(suite: DataFrame, run_id: str, check_time: dt.datetime | str) -> DataFrame:
    """History rows for one run: PASS when the count is 0, else FAIL."""
    return suite.select(
        F.lit(run_id).alias("run_id"),
        "test_name",
        F.when(F.col("failed_record_count") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("test_status"),
        "failed_record_count",
        utc_timestamp(check_time).alias("check_time"),
        "test_description",
    )


def dq_gate(history: DataFrame) -> DataFrame:
    """Per run: stored FAIL rows (repeats and retries included) and whether it passes."""
    return (
        history.groupBy("run_id")
        .agg(F.count_if(F.col("test_status") == "FAIL").cast("long").alias("failed_checks"))
        .withColumn("passed", F.col("failed_checks") == 0)
    )


def latest_dq_results(history: DataFrame) -> DataFrame:
    """Newest stored row per (run, check); later retries supersede earlier ones.

    Ties on check time go to the larger count, then status and description
    descending (NULL last).  Picked with a map-side-combined ``max(struct)``.
    """
    top = F.max(F.struct("check_time", "failed_record_count", "test_status", "test_description")).alias("_t")
    return history.groupBy("run_id", "test_name").agg(top).select(
        "run_id",
        "test_name",
        "_t.test_status",
        "_t.failed_record_count",
        "_t.check_time",
        "_t.test_description",
    )


def dq_daily_failures(history: DataFrame) -> DataFrame:
    """Per UTC day and check: checks run, checks failed, records failed."""
    return (
        history.withColumn("check_date", utc_date("check_time"))
        .groupBy("check_date", "test_name")
        .agg(
            F.count(F.lit(1)).cast("long").alias("checks"),
            F.count_if(F.col("test_status") == "FAIL").cast("long").alias("failures"),
            F.coalesce(F.sum("failed_record_count"), F.lit(0)).cast("long").alias("failed_records"),
        )
    )
