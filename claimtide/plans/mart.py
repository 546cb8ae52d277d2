"""Jobs building and reporting on the full-build claims mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimtide.functions.text import strip_sql
from claimtide.operators import claims as C
from claimtide.operators import mart as M
from claimtide.operators import patients as P
from claimtide.plans.claims import STAGED_CLAIMS_SQL
from claimtide.plans.roster import STAGED_PATIENTS_SQL
from claimtide.sources.tables import TableStore, new_run_dir, read_table
from claimtide import schemas

# Layout of the mart table: one folder per claim date, rows ordered by state
# and status inside each folder for min/max skipping.
MART_PARTITION = ("claim_date",)
MART_CLUSTER = ("state", "claim_status")


def staged_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    raw_claims = read_table(spark, tables_dir, "raw_claims").select(*C.CLAIM_COLUMNS)
    raw_patients = read_table(spark, tables_dir, "raw_patients").select(*P.PATIENT_COLUMNS)
    return C.stage_claims(raw_claims), P.stage_patients(raw_patients)


def claims_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged claims joined to every staged member row with the same id."""
    stg, patients = staged_inputs(spark, tables_dir)
    return M.enrich_claims(stg, patients)


def orphan_staged_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged claims with no staged member, flagging padding-only mismatches."""
    stg, patients = staged_inputs(spark, tables_dir)
    return M.orphan_claims(stg, patients)


def mart_status_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims and total amount per status in the mart."""
    return M.status_totals(claims_mart(spark, tables_dir))


def write_mart(store: TableStore, mart: DataFrame) -> int:
    """Replace the mart table, partitioned by claim date and clustered."""
    return store.replace("fct_claims", mart, partition_by=MART_PARTITION, sort_within=MART_CLUSTER)


def claims_mart_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the mart partitioned by claim date in a fresh folder of the
    shared work area, then read the whole table back."""
    store = TableStore(spark, new_run_dir(spark, "claims-mart"))
    write_mart(store, claims_mart(spark, tables_dir))
    return store.read("fct_claims", schemas.MART).select(*M.MART_COLUMNS)


CLAIMS_MART_SQL = f"""
SELECT c.claim_id, c.patient_id, p.patient_name, p.state, c.claim_amount, c.claim_status, c.claim_date, c.updated_at
FROM ({STAGED_CLAIMS_SQL}) c JOIN ({STAGED_PATIENTS_SQL}) p ON c.patient_id = p.patient_id
"""

CLAIMS_MART_PARTITIONED_SQL = CLAIMS_MART_SQL

ORPHAN_STAGED_CLAIMS_SQL = f"""
WITH c AS ({STAGED_CLAIMS_SQL}), p AS (SELECT DISTINCT patient_id FROM ({STAGED_PATIENTS_SQL}))
SELECT c.*, EXISTS (SELECT 1 FROM p WHERE p.patient_id = {strip_sql('c.patient_id')}) AS padded_match
FROM c WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.patient_id = c.patient_id)
"""

MART_STATUS_TOTALS_SQL = f"""
SELECT claim_status, CAST(count(*) AS BIGINT) AS claims, CAST(sum(claim_amount) AS BIGINT) AS total_amount
FROM ({CLAIMS_MART_SQL}) GROUP BY claim_status
"""
