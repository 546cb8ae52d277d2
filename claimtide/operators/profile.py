"""Profiling of raw claims before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.functions.text import ACCEPTED_STATUSES, norm_upper

# Relative standard deviation asked of the HyperLogLog++ sketches.  At 1% the
# estimate falls within 5% of the true count with overwhelming probability.
APPROX_RSD = 0.01


def row_count(raw: DataFrame) -> DataFrame:
    return raw.agg(F.count(F.lit(1)).cast("long").alias("total_records"))


def duplicate_keys(raw: DataFrame, key: str = "claim_id") -> DataFrame:
    """Keys on more than one row (NULL is one key) with their row counts."""
    return (
        raw.groupBy(key)
        .agg(F.count(F.lit(1)).cast("long").alias("duplicate_count"))
        .filter(F.col("duplicate_count") > 1)
    )


def distinct_statuses(raw: DataFrame) -> DataFrame:
    """Distinct statuses as received, NULL first, then by code point."""
    return raw.select("claim_status").distinct().orderBy(F.col("claim_status").asc_nulls_first())


def missing_amount_rows(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("claim_amount").isNull()).select("claim_id", "claim_amount")


def negative_amount_rows(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("claim_amount") < 0).select("claim_id", "claim_amount")


def missing_patient_rows(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("patient_id").isNull()).select("claim_id", "patient_id")


def invalid_status_rows(raw: DataFrame) -> DataFrame:
    """Rows whose normalized status is present but still not accepted."""
    std = norm_upper("claim_status")
    return raw.filter(std.isNotNull() & ~std.isin(*ACCEPTED_STATUSES)).select(
        "claim_id", F.col("claim_status").alias("original_status"), std.alias("standardized_status")
    )


def approx_distinct_ids(raw: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog estimates of distinct non-NULL claim and member ids."""
    return raw.agg(
        F.approx_count_distinct("claim_id", rsd).cast("double").alias("claim_ids"),
        F.approx_count_distinct("patient_id", rsd).cast("double").alias("patient_ids"),
    )
