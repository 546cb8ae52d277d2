"""Jobs over the member roster: validation, quarantine, staging, conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimtide.functions.text import norm_upper_sql, strip_sql
from claimtide.operators import patients as P
from claimtide.sources.tables import read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_patients").select(*P.PATIENT_COLUMNS)


def valid_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows passing every member rule, as received."""
    return P.valid_patients(_raw(spark, tables_dir))


def rejected_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows failing a member rule, as received, with the first reason."""
    return P.rejected_patients(_raw(spark, tables_dir))


def staged_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passing rows normalized and deduplicated on the whole row."""
    return P.stage_patients(_raw(spark, tables_dir))


def patient_identity_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member ids with several staged (name, state) rows."""
    return P.patient_identity_conflicts(P.stage_patients(_raw(spark, tables_dir)))


def _blank(c: str) -> str:
    return f"({c} IS NULL OR {strip_sql(c)} = '')"


_STATE_OK = f"regexp_full_match({norm_upper_sql('state')}, '[A-Z]{{2}}')"

VALID_PATIENTS_SQL = f"""
SELECT patient_id, patient_name, state FROM raw_patients
WHERE NOT {_blank('patient_id')} AND NOT {_blank('patient_name')} AND NOT {_blank('state')} AND {_STATE_OK}
"""

REJECTED_PATIENTS_SQL = f"""
SELECT patient_id, patient_name, state,
  CASE WHEN {_blank('patient_id')} THEN 'MISSING_PATIENT_ID'
       WHEN {_blank('patient_name')} THEN 'MISSING_PATIENT_NAME'
       WHEN {_blank('state')} THEN 'MISSING_STATE'
       ELSE 'INVALID_STATE' END AS error_reason
FROM raw_patients
WHERE {_blank('patient_id')} OR {_blank('patient_name')} OR {_blank('state')} OR NOT {_STATE_OK}
"""

STAGED_PATIENTS_SQL = f"""
SELECT DISTINCT {strip_sql('patient_id')} AS patient_id, {strip_sql('patient_name')} AS patient_name,
       {norm_upper_sql('state')} AS state
FROM ({VALID_PATIENTS_SQL})
"""

PATIENT_IDENTITY_CONFLICTS_SQL = f"""
SELECT patient_id, CAST(count(*) AS BIGINT) AS versions, CAST(count(DISTINCT patient_name) AS BIGINT) AS names,
       CAST(count(DISTINCT state) AS BIGINT) AS states
FROM ({STAGED_PATIENTS_SQL}) GROUP BY patient_id HAVING count(*) >= 2
"""
