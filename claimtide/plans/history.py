"""Jobs on claims over time, from the raw extract and all landed batches together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimtide.functions.text import WHITESPACE_SQL
from claimtide.operators import history as H
from claimtide.operators.claims import CLAIM_COLUMNS
from claimtide.sources.tables import read_table


def claim_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid version of each claim with the period it was in force, for reports as of a past date."""
    versions = [read_table(spark, tables_dir, t).select(*CLAIM_COLUMNS) for t in ("raw_claims", "incoming_claims")]
    return H.claim_history(versions[0].unionByName(versions[1]))


def month_end_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims and their total amount per status at the end of every month."""
    return H.month_end_claims(claim_history(spark, tables_dir))


CLAIM_HISTORY_SQL = f"""
WITH versions AS (
    SELECT claim_id, patient_id, claim_amount, claim_status, claim_date, updated_at FROM raw_claims
    UNION ALL
    SELECT claim_id, patient_id, claim_amount, claim_status, claim_date, updated_at FROM incoming_claims
), valid AS (
    SELECT * REPLACE (upper(trim(claim_status, {WHITESPACE_SQL})) AS claim_status) FROM versions
    WHERE claim_id IS NOT NULL AND patient_id IS NOT NULL AND claim_amount >= 0 AND claim_date IS NOT NULL
      AND updated_at IS NOT NULL AND upper(trim(claim_status, {WHITESPACE_SQL})) IN ('PAID', 'PENDING', 'DENIED')
), chosen AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY claim_id, updated_at
        ORDER BY patient_id DESC, claim_amount DESC, claim_status DESC, claim_date DESC) = 1
)
SELECT claim_id, patient_id, claim_amount, claim_status, claim_date, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY claim_id ORDER BY updated_at) AS valid_to
FROM chosen
"""

MONTH_END_CLAIMS_SQL = f"""
WITH history AS ({CLAIM_HISTORY_SQL}), bounds AS (
    SELECT date_trunc('month', min(valid_from)) AS first, date_trunc('month', max(valid_from)) AS last FROM history
), months AS (
    SELECT unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS month FROM bounds
)
SELECT CAST(month AS DATE) AS month, claim_status, count(*) AS claims, CAST(sum(claim_amount) AS DECIMAL(38,0)) AS total_amount
FROM months JOIN history
  ON valid_from < month + INTERVAL 1 MONTH AND (valid_to IS NULL OR valid_to >= month + INTERVAL 1 MONTH)
GROUP BY ALL
"""
