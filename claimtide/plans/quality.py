"""Quality checks on the full build, and reports on the check history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimtide.operators import mart as M
from claimtide.operators import quality as Q
from claimtide.plans.claims import STAGED_CLAIMS_SQL
from claimtide.plans.mart import CLAIMS_MART_SQL, staged_inputs
from claimtide.sources.tables import TableStore, new_run_dir, read_table
from claimtide import schemas

# Run id and check time used when the full build's checks are recorded.
FULL_REFRESH_RUN_ID = "full_refresh"
FULL_REFRESH_CHECK_TIME = "2027-01-01T00:00:00"


def _stg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_inputs(spark, tables_dir)[0]


def dq_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check on full-build staging: claim ids stored on more than one row."""
    return Q.dq_duplicate_ids(_stg(spark, tables_dir))


def dq_invalid_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check on full-build staging: rows whose status is NULL or not exactly accepted."""
    return Q.dq_invalid_status(_stg(spark, tables_dir))


def dq_null_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check on full-build staging: rows with a NULL in a required column."""
    return Q.dq_null_required(_stg(spark, tables_dir))


def dq_negative_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check on full-build staging: rows with a negative amount."""
    return Q.dq_negative_amount(_stg(spark, tables_dir))


def dq_missing_from_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check on full-build staging: rows whose claim id is absent from the mart."""
    stg, patients = staged_inputs(spark, tables_dir)
    return Q.dq_missing_from_mart(stg, M.enrich_claims(stg, patients))


def dq_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five checks of the full build, one row each."""
    stg, patients = staged_inputs(spark, tables_dir)
    return Q.dq_suite(stg, M.enrich_claims(stg, patients))


def dq_check_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full build's checks as history rows, appended to a fresh quality
    history (partitioned by day) and read back."""
    rows = Q.dq_check_rows(dq_suite(spark, tables_dir), FULL_REFRESH_RUN_ID, FULL_REFRESH_CHECK_TIME)
    store = TableStore(spark, new_run_dir(spark, "dq-history"))
    store.append_control("data_quality_results", rows, "check_time", Q.DQ_COLUMNS[:-1])
    return store.read_control("data_quality_results", schemas.DQ_RESULT)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dq_results").select(*Q.DQ_COLUMNS)


def dq_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run in the check history: failed checks stored, and whether the run passes."""
    return Q.dq_gate(_history(spark, tables_dir))


def latest_dq_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest stored result of every check of every run; retried checks supersede earlier ones."""
    return Q.latest_dq_results(_history(spark, tables_dir))


def dq_daily_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and check: checks stored, checks failed and records failed."""
    return Q.dq_daily_failures(_history(spark, tables_dir))


DQ_DUPLICATE_IDS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS failed_record_count
FROM (SELECT claim_id FROM ({STAGED_CLAIMS_SQL}) GROUP BY claim_id HAVING count(*) > 1)
"""

DQ_INVALID_STATUS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS failed_record_count FROM ({STAGED_CLAIMS_SQL})
WHERE claim_status IS NULL OR claim_status NOT IN ('PAID', 'PENDING', 'DENIED')
"""

DQ_NULL_REQUIRED_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS failed_record_count FROM ({STAGED_CLAIMS_SQL})
WHERE claim_id IS NULL OR patient_id IS NULL OR claim_amount IS NULL OR claim_date IS NULL OR updated_at IS NULL
"""

DQ_NEGATIVE_AMOUNT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS failed_record_count FROM ({STAGED_CLAIMS_SQL}) WHERE claim_amount < 0
"""

DQ_MISSING_FROM_MART_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS failed_record_count FROM ({STAGED_CLAIMS_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM ({CLAIMS_MART_SQL}) m WHERE m.claim_id = s.claim_id)
"""

_DESCRIPTION_SQL = "CASE test_name " + " ".join(
    f"WHEN '{k}' THEN '{v}'" for k, v in Q.CHECK_DESCRIPTIONS.items()
) + " END"

DQ_SUITE_SQL = f"""
SELECT test_name, failed_record_count, {_DESCRIPTION_SQL} AS test_description FROM (
  SELECT 'DUPLICATE_CLAIM_IDS' AS test_name, ({DQ_DUPLICATE_IDS_SQL}) AS failed_record_count
  UNION ALL SELECT 'INVALID_CLAIM_STATUS', ({DQ_INVALID_STATUS_SQL})
  UNION ALL SELECT 'NULL_REQUIRED_FIELDS', ({DQ_NULL_REQUIRED_SQL})
  UNION ALL SELECT 'NEGATIVE_CLAIM_AMOUNT', ({DQ_NEGATIVE_AMOUNT_SQL})
  UNION ALL SELECT 'STAGING_CLAIM_MISSING_FROM_MART', ({DQ_MISSING_FROM_MART_SQL}))
"""

DQ_CHECK_ROWS_SQL = f"""
SELECT 'full_refresh' AS run_id, test_name,
  CASE WHEN failed_record_count = 0 THEN 'PASS' ELSE 'FAIL' END AS test_status, failed_record_count,
  TIMESTAMPTZ '2027-01-01 00:00:00+00' AS check_time, test_description
FROM ({DQ_SUITE_SQL})
"""

DQ_GATE_SQL = """
SELECT run_id, CAST(count(*) FILTER (WHERE test_status = 'FAIL') AS BIGINT) AS failed_checks,
       count(*) FILTER (WHERE test_status = 'FAIL') = 0 AS passed
FROM dq_results GROUP BY run_id
"""

LATEST_DQ_RESULTS_SQL = """
SELECT run_id, test_name, test_status, failed_record_count, check_time, test_description FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, test_name ORDER BY check_time DESC,
    failed_record_count DESC, test_status DESC, test_description DESC NULLS LAST) AS rn
  FROM dq_results) WHERE rn = 1
"""

DQ_DAILY_FAILURES_SQL = """
SELECT CAST(timezone('UTC', check_time) AS DATE) AS check_date, test_name, CAST(count(*) AS BIGINT) AS checks,
       CAST(count(*) FILTER (WHERE test_status = 'FAIL') AS BIGINT) AS failures,
       CAST(sum(failed_record_count) AS BIGINT) AS failed_records
FROM dq_results GROUP BY 1, 2
"""
