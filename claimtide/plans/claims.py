"""Jobs over the raw claim versions: profiling, rule checks, full-build staging
and quarantine, and the strict validator.

Each job takes the Spark session and the folder holding the input tables and
returns a lazy DataFrame.  The ``*_SQL`` constants state the same results in
plain DuckDB SQL over tables registered under their names; the tests run both
and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimtide.functions.text import ACCEPTED_SQL, norm_upper_sql, strip_sql
from claimtide.operators import claims as C
from claimtide.operators import dedup, profile
from claimtide.sources.tables import read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_claims").select(*C.CLAIM_COLUMNS)


# --- profiling ----------------------------------------------------------------


def raw_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of raw_claims before any cleaning."""
    return profile.row_count(_raw(spark, tables_dir))


def duplicate_claim_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw claim ids on more than one row, with their row counts."""
    return profile.duplicate_keys(_raw(spark, tables_dir), "claim_id")


def distinct_raw_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct statuses exactly as received, NULL first, then ascending."""
    return profile.distinct_statuses(_raw(spark, tables_dir))


def missing_amount_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows without a claim amount."""
    return profile.missing_amount_rows(_raw(spark, tables_dir))


def negative_amount_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with a claim amount below zero."""
    return profile.negative_amount_rows(_raw(spark, tables_dir))


def missing_patient_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows without a member id (blank ids are not missing)."""
    return profile.missing_patient_rows(_raw(spark, tables_dir))


def invalid_status_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose status is present but not accepted after normalizing."""
    return profile.invalid_status_rows(_raw(spark, tables_dir))


def approx_distinct_claim_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct claim and member ids (1% RSD)."""
    return profile.approx_distinct_ids(_raw(spark, tables_dir))


RAW_ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_records FROM raw_claims"

DUPLICATE_CLAIM_IDS_SQL = """
SELECT claim_id, CAST(count(*) AS BIGINT) AS duplicate_count
FROM raw_claims GROUP BY claim_id HAVING count(*) > 1
"""

DISTINCT_RAW_STATUSES_SQL = "SELECT DISTINCT claim_status FROM raw_claims ORDER BY claim_status NULLS FIRST"

MISSING_AMOUNT_ROWS_SQL = "SELECT claim_id, claim_amount FROM raw_claims WHERE claim_amount IS NULL"

NEGATIVE_AMOUNT_ROWS_SQL = "SELECT claim_id, claim_amount FROM raw_claims WHERE claim_amount < 0"

MISSING_PATIENT_ROWS_SQL = "SELECT claim_id, patient_id FROM raw_claims WHERE patient_id IS NULL"

INVALID_STATUS_ROWS_SQL = f"""
SELECT claim_id, claim_status AS original_status, {norm_upper_sql('claim_status')} AS standardized_status
FROM raw_claims
WHERE {norm_upper_sql('claim_status')} NOT IN ({ACCEPTED_SQL})
"""


# --- rule sets over raw rows ----------------------------------------------------


def standardized_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member ids and statuses stripped, statuses upper-cased; claim ids untouched."""
    return C.standardize_claims(_raw(spark, tables_dir)).select(*C.CLAIM_COLUMNS)


def full_rule_valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows passing the full-build rules before deduplication, status normalized."""
    return C.full_rule_valid_rows(_raw(spark, tables_dir))


def full_rule_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows breaking a full-build rule, values as received, with the first broken rule."""
    return C.full_rule_rejects(_raw(spark, tables_dir))


def all_rule_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row, normalized, with all strict rules it breaks joined by "|" (NULL when clean)."""
    return C.tag_all_reasons(_raw(spark, tables_dir))


_STATUS = norm_upper_sql("claim_status")
_FULL_VALID = f"""claim_id IS NOT NULL AND patient_id IS NOT NULL AND claim_amount IS NOT NULL
  AND claim_amount >= 0 AND {_STATUS} IN ({ACCEPTED_SQL})"""
_FULL_REJECT = f"""claim_id IS NULL OR patient_id IS NULL OR claim_amount IS NULL OR claim_amount < 0
  OR {_STATUS} NOT IN ({ACCEPTED_SQL})"""
_FIRST_REASON = f"""CASE WHEN claim_id IS NULL THEN 'MISSING_CLAIM_ID'
  WHEN patient_id IS NULL THEN 'MISSING_PATIENT_ID'
  WHEN claim_amount IS NULL THEN 'MISSING_CLAIM_AMOUNT'
  WHEN claim_amount < 0 THEN 'NEGATIVE_CLAIM_AMOUNT'
  WHEN {_STATUS} NOT IN ({ACCEPTED_SQL}) THEN 'INVALID_CLAIM_STATUS' END"""

STANDARDIZED_CLAIMS_SQL = f"""
SELECT claim_id, {strip_sql('patient_id')} AS patient_id, claim_amount, {_STATUS} AS claim_status,
       claim_date, updated_at
FROM raw_claims
"""

FULL_RULE_VALID_ROWS_SQL = f"""
SELECT claim_id, patient_id, claim_amount, {_STATUS} AS claim_status, claim_date, updated_at
FROM raw_claims WHERE {_FULL_VALID}
"""

FULL_RULE_REJECTS_SQL = f"""
SELECT claim_id, patient_id, claim_amount, claim_status, claim_date, updated_at, {_FIRST_REASON} AS error_reason
FROM raw_claims WHERE {_FULL_REJECT}
"""

ALL_RULE_REASONS_SQL = f"""
WITH s AS ({STANDARDIZED_CLAIMS_SQL}),
t AS (
  SELECT *, concat_ws('|',
    CASE WHEN claim_id IS NULL OR {strip_sql('claim_id')} = '' THEN 'MISSING_CLAIM_ID' END,
    CASE WHEN patient_id IS NULL OR patient_id = '' THEN 'MISSING_PATIENT_ID' END,
    CASE WHEN claim_amount IS NULL THEN 'MISSING_CLAIM_AMOUNT'
         WHEN claim_amount < 0 THEN 'NEGATIVE_CLAIM_AMOUNT' END,
    CASE WHEN claim_status IS NULL OR claim_status NOT IN ({ACCEPTED_SQL}) THEN 'INVALID_CLAIM_STATUS' END,
    CASE WHEN claim_date IS NULL THEN 'INVALID_CLAIM_DATE' END,
    CASE WHEN updated_at IS NULL THEN 'INVALID_UPDATED_AT' END) AS r
  FROM s)
SELECT claim_id, patient_id, claim_amount, claim_status, claim_date, updated_at, NULLIF(r, '') AS reasons FROM t
"""


# --- full build -------------------------------------------------------------------


def latest_claim_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest version of every claim id (NULL ids one group), ties broken by
    the other columns descending."""
    return dedup.latest_claim_versions(_raw(spark, tables_dir))


def older_claim_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row except its claim's newest, marked OLDER_DUPLICATE_RECORD."""
    return dedup.older_claim_versions(_raw(spark, tables_dir)).select(*C.REJECT_COLUMNS)


def staged_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-build staging: newest version per claim if it passes the full rules."""
    return C.stage_claims(_raw(spark, tables_dir))


def quarantined_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-build quarantine: older versions and failing newest versions."""
    return C.quarantine_claims(_raw(spark, tables_dir))


def full_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """raw_count, valid_count (staging rows), rejected_count (quarantine rows)."""
    return C.full_build_counts(_raw(spark, tables_dir))


_RANKED = """
SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY updated_at DESC NULLS LAST,
  patient_id DESC NULLS LAST, claim_amount DESC NULLS LAST, claim_status DESC NULLS LAST,
  claim_date DESC NULLS LAST) AS rn
FROM {source}
"""

LATEST_CLAIM_VERSIONS_SQL = f"""
SELECT claim_id, patient_id, claim_amount, claim_status, claim_date, updated_at
FROM ({_RANKED.format(source='raw_claims')}) WHERE rn = 1
"""

OLDER_CLAIM_VERSIONS_SQL = f"""
SELECT claim_id, patient_id, claim_amount, claim_status, claim_date, updated_at,
       'OLDER_DUPLICATE_RECORD' AS error_reason
FROM ({_RANKED.format(source='raw_claims')}) WHERE rn > 1
"""

STAGED_CLAIMS_SQL = f"""
SELECT claim_id, patient_id, claim_amount, {_STATUS} AS claim_status, claim_date, updated_at
FROM ({LATEST_CLAIM_VERSIONS_SQL}) WHERE {_FULL_VALID}
"""

QUARANTINED_CLAIMS_SQL = f"""
{OLDER_CLAIM_VERSIONS_SQL}
UNION ALL
SELECT claim_id, patient_id, claim_amount, claim_status, claim_date, updated_at, {_FIRST_REASON}
FROM ({LATEST_CLAIM_VERSIONS_SQL}) WHERE {_FULL_REJECT}
"""

FULL_RECONCILIATION_SQL = f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM raw_claims) AS raw_count,
       (SELECT CAST(count(*) AS BIGINT) FROM ({STAGED_CLAIMS_SQL})) AS valid_count,
       (SELECT CAST(count(*) AS BIGINT) FROM ({QUARANTINED_CLAIMS_SQL})) AS rejected_count
"""


# --- strict validator ---------------------------------------------------------------


def strict_valid_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest normalized version per claim passing every strict rule."""
    return C.strict_valid_claims(_raw(spark, tables_dir))


def strict_rejected_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing newest versions with all reasons, plus every older version."""
    return C.strict_rejected_claims(_raw(spark, tables_dir))


def strict_validation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input, accepted and rejected rows of the strict validator; accepted + rejected = input."""
    return C.strict_counts(_raw(spark, tables_dir))


_STRICT_NORM = f"""
SELECT claim_id, {strip_sql('patient_id')} AS patient_id, CAST(claim_amount AS DOUBLE) AS claim_amount,
       {_STATUS} AS claim_status, claim_date, updated_at
FROM raw_claims
"""

_STRICT_RANKED = f"""
SELECT *, ((claim_id IS NULL OR {strip_sql('claim_id')} = '') OR (patient_id IS NULL OR patient_id = '')
   OR claim_amount IS NULL OR claim_amount < 0 OR claim_status IS NULL
   OR claim_status NOT IN ({ACCEPTED_SQL}) OR claim_date IS NULL OR updated_at IS NULL) AS bad
FROM ({_RANKED.format(source='(' + _STRICT_NORM + ')')})
"""

STRICT_VALID_CLAIMS_SQL = f"""
SELECT claim_id, patient_id, claim_amount, claim_status, claim_date, updated_at
FROM ({_STRICT_RANKED}) WHERE rn = 1 AND NOT bad
"""

STRICT_REJECTED_CLAIMS_SQL = f"""
SELECT claim_id, patient_id, claim_amount, claim_status, claim_date, updated_at,
  CASE WHEN rn > 1 THEN 'OLDER_DUPLICATE_RECORD' ELSE concat_ws('|',
    CASE WHEN claim_id IS NULL OR {strip_sql('claim_id')} = '' THEN 'MISSING_CLAIM_ID' END,
    CASE WHEN patient_id IS NULL OR patient_id = '' THEN 'MISSING_PATIENT_ID' END,
    CASE WHEN claim_amount IS NULL THEN 'MISSING_CLAIM_AMOUNT'
         WHEN claim_amount < 0 THEN 'NEGATIVE_CLAIM_AMOUNT' END,
    CASE WHEN claim_status IS NULL OR claim_status NOT IN ({ACCEPTED_SQL}) THEN 'INVALID_CLAIM_STATUS' END,
    CASE WHEN claim_date IS NULL THEN 'INVALID_CLAIM_DATE' END,
    CASE WHEN updated_at IS NULL THEN 'INVALID_UPDATED_AT' END) END AS error_reason
FROM ({_STRICT_RANKED}) WHERE rn > 1 OR bad
"""

STRICT_VALIDATION_COUNTS_SQL = f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM raw_claims) AS input_count,
       (SELECT CAST(count(*) AS BIGINT) FROM ({STRICT_VALID_CLAIMS_SQL})) AS valid_count,
       (SELECT CAST(count(*) AS BIGINT) FROM ({STRICT_REJECTED_CLAIMS_SQL})) AS rejected_count
"""
