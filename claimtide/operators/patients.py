"""Member roster: validation, quarantine and the staged (deduplicated) roster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.functions.rules import PATIENT_RULES, fails_any, first_reason, passes_all
from claimtide.functions.text import norm_upper, strip_ws

PATIENT_COLUMNS: tuple[str, ...] = ("patient_id", "patient_name", "state")


def valid_patients(raw: DataFrame) -> DataFrame:
    """Roster rows passing every member rule, values as received."""
    return raw.select(*PATIENT_COLUMNS).filter(passes_all(PATIENT_RULES))


def rejected_patients(raw: DataFrame) -> DataFrame:
    """Roster rows failing a member rule, as received, with the first reason."""
    return (
        raw.select(*PATIENT_COLUMNS)
        .filter(fails_any(PATIENT_RULES))
        .withColumn("error_reason", first_reason(PATIENT_RULES))
    )


def stage_patients(raw: DataFrame) -> DataFrame:
    """Passing rows, stripped (state upper-cased), distinct on the whole row."""
    return (
        valid_patients(raw)
        .select(
            strip_ws("patient_id").alias("patient_id"),
            strip_ws("patient_name").alias("patient_name"),
            norm_upper("state").alias("state"),
        )
        .distinct()
    )


def patient_identity_conflicts(staged: DataFrame) -> DataFrame:
    """Member ids held with more than one (name, state) row in the staged roster."""
    return (
        staged.groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("patient_name").alias("names"),
            F.count_distinct("state").alias("states"),
        )
        .filter(F.col("versions") >= 2)
        .select(
            "patient_id",
            F.col("versions").cast("long"),
            F.col("names").cast("long"),
            F.col("states").cast("long"),
        )
    )
