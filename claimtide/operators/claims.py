"""Claim validation: normalization, the three rule sets, staging and quarantine.

Three rule sets exist (see ``claimtide.functions.rules``):

* FULL, used when staging is rebuilt from every raw version: newest version
  first, then the rules, dates unchecked.
* INCREMENTAL, used for one landed batch: no deduplication, dates required.
* STRICT, the stand-alone validator: normalized values, all reasons listed,
  valid and rejected are complements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.functions.rules import (
    FULL_RULES,
    INCREMENTAL_RULES,
    OLDER_DUPLICATE_RECORD,
    STRICT_RULES,
    RuleSet,
    all_reasons,
    fails_any,
    first_reason,
    passes_all,
)
from claimtide.functions.text import norm_upper, strip_ws
from claimtide.operators.dedup import CLAIM_VERSION_ORDER, latest_per_key, mark_older

CLAIM_COLUMNS: tuple[str, ...] = ("claim_id", "patient_id", "claim_amount", "claim_status", "claim_date", "updated_at")
REJECT_COLUMNS: tuple[str, ...] = CLAIM_COLUMNS + ("error_reason",)


def standardize_claims(df: DataFrame) -> DataFrame:
    """Strip member ids and statuses, upper-case statuses; claim ids untouched."""
    return df.withColumns({"patient_id": strip_ws("patient_id"), "claim_status": norm_upper("claim_status")})


def rule_valid_rows(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Rows passing every rule, with the status normalized."""
    return df.filter(passes_all(rules)).withColumn("claim_status", norm_upper("claim_status"))


def rule_rejects(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Rows breaking some rule, values as received, labelled with the first reason."""
    return df.filter(fails_any(rules)).withColumn("error_reason", first_reason(rules))


def full_rule_valid_rows(raw: DataFrame) -> DataFrame:
    return rule_valid_rows(raw, FULL_RULES).select(*CLAIM_COLUMNS)


def full_rule_rejects(raw: DataFrame) -> DataFrame:
    return rule_rejects(raw, FULL_RULES).select(*REJECT_COLUMNS)


def incremental_rule_valid_rows(batch: DataFrame) -> DataFrame:
    return rule_valid_rows(batch, INCREMENTAL_RULES)


def incremental_rule_rejects(batch: DataFrame) -> DataFrame:
    return rule_rejects(batch, INCREMENTAL_RULES)


def tag_all_reasons(raw: DataFrame) -> DataFrame:
    """Normalized rows with every broken strict rule, pipe-joined (NULL when clean)."""
    return standardize_claims(raw).select(*CLAIM_COLUMNS).withColumn("reasons", all_reasons(STRICT_RULES))


# --- full build -------------------------------------------------------------


def stage_claims(raw: DataFrame) -> DataFrame:
    """Newest version of each claim, kept when it passes FULL, status normalized."""
    latest = latest_per_key(raw.select(*CLAIM_COLUMNS), "claim_id", CLAIM_VERSION_ORDER)
    return rule_valid_rows(latest, FULL_RULES).select(*CLAIM_COLUMNS)


def mark_versions(raw: DataFrame) -> DataFrame:
    """Every row with ``is_older``: false for the newest version of each claim."""
    return mark_older(raw.select(*CLAIM_COLUMNS), ["claim_id"], CLAIM_VERSION_ORDER)


def staged_versions(marked: DataFrame) -> DataFrame:
    """``stage_claims`` of rows that ``mark_versions`` has marked."""
    return rule_valid_rows(marked.filter(~F.col("is_older")), FULL_RULES).select(*CLAIM_COLUMNS)


def quarantine_claims(raw: DataFrame) -> DataFrame:
    """Older versions plus newest versions failing FULL, one reason each."""
    return quarantined_versions(mark_versions(raw))


def quarantined_versions(marked: DataFrame) -> DataFrame:
    """``quarantine_claims`` of rows that ``mark_versions`` has marked."""
    reason = F.when(F.col("is_older"), OLDER_DUPLICATE_RECORD).otherwise(first_reason(FULL_RULES))
    return marked.filter(F.col("is_older") | fails_any(FULL_RULES)).withColumn("error_reason", reason).select(*REJECT_COLUMNS)


def full_build_counts(raw: DataFrame) -> DataFrame:
    """raw_count, valid_count, rejected_count of a full build in one pass.

    Each claim id is reduced to its newest row and its number of versions; the
    quarantine holds every non-newest version plus the failing newest rows.
    """
    per_claim = latest_per_key(raw.select(*CLAIM_COLUMNS), "claim_id", CLAIM_VERSION_ORDER, count_col="_versions")
    valid = F.coalesce(passes_all(FULL_RULES), F.lit(False))
    failing = F.coalesce(fails_any(FULL_RULES), F.lit(False))
    return per_claim.agg(
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("long").alias("raw_count"),
        F.count_if(valid).cast("long").alias("valid_count"),
        (F.coalesce(F.sum("_versions"), F.lit(0)) - F.count(F.lit(1)) + F.count_if(failing)).cast("long").alias(
            "rejected_count"
        ),
    )


# --- strict validator -------------------------------------------------------


def strict_normalize(raw: DataFrame) -> DataFrame:
    """Strict validator's view of the rows: stripped ids/status, amount as double."""
    return standardize_claims(raw.select(*CLAIM_COLUMNS)).withColumn(
        "claim_amount", F.col("claim_amount").cast("double")
    )


def strict_judged(raw: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Every row as the strict validator sees it, with ``error_reason``: NULL for accepted claims.

    ``group_cols`` validates each group separately (for example one landed file
    at a time); the newest version is then chosen per group and claim id.
    """
    norm = standardize_claims(raw).withColumn("claim_amount", F.col("claim_amount").cast("double"))
    marked = mark_older(norm.select(*group_cols, *CLAIM_COLUMNS), [*group_cols, "claim_id"], CLAIM_VERSION_ORDER)
    reason = F.when(F.col("is_older"), OLDER_DUPLICATE_RECORD).otherwise(all_reasons(STRICT_RULES))
    return marked.withColumn("error_reason", reason).drop("is_older")


def strict_split(raw: DataFrame, group_cols: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) of the strict validator; see ``strict_judged``."""
    judged = strict_judged(raw, group_cols)
    return judged.filter("error_reason IS NULL").drop("error_reason"), judged.filter("error_reason IS NOT NULL")


def strict_valid_claims(raw: DataFrame) -> DataFrame:
    return strict_split(raw)[0]


def strict_rejected_claims(raw: DataFrame) -> DataFrame:
    return strict_split(raw)[1]


def strict_counts(raw: DataFrame) -> DataFrame:
    """input_count, valid_count, rejected_count of the strict validator in one pass.

    Every non-newest row is a duplicate, so rejected = rows - accepted.
    """
    norm = strict_normalize(raw)
    per_claim = latest_per_key(norm, "claim_id", CLAIM_VERSION_ORDER, count_col="_versions")
    total = F.coalesce(F.sum("_versions"), F.lit(0)).cast("long")
    accepted = F.count_if(passes_all(STRICT_RULES)).cast("long")
    return per_claim.agg(total.alias("input_count"), accepted.alias("valid_count")).withColumn(
        "rejected_count", F.col("input_count") - F.col("valid_count")
    )
