"""Jobs over landed batches: per-batch rule checks and counts, and the merge of
the first landed batch into the full-build tables.

Landing order is ``landed_at``, then ``batch_file``.  The first batch is picked
lazily with a one-row ``min(struct(landed_at, batch_file))`` aggregate and a
semi join, so no batch list is pulled to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.functions.text import ACCEPTED_SQL, norm_upper_sql
from claimtide.operators import claims as C
from claimtide.operators import mart as M
from claimtide.operators import merge as MG
from claimtide.operators import patients as P
from claimtide.operators import reconcile as R
from claimtide.plans.claims import QUARANTINED_CLAIMS_SQL, STAGED_CLAIMS_SQL
from claimtide.plans.roster import STAGED_PATIENTS_SQL
from claimtide.sources.tables import materialize, read_table

INCOMING_COLUMNS: tuple[str, ...] = ("batch_file",) + C.CLAIM_COLUMNS


def incoming(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incoming_claims").select("landed_at", *INCOMING_COLUMNS)


def first_batch(batches: DataFrame) -> DataFrame:
    """Rows of the first landed batch (smallest landed_at, then batch_file)."""
    first = batches.agg(F.min(F.struct("landed_at", "batch_file")).alias("_f")).select("_f.batch_file")
    return batches.join(first, "batch_file", "left_semi")


# --- per-batch checks -------------------------------------------------------------


def incremental_rule_valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows passing the incremental rules, status normalized."""
    return C.incremental_rule_valid_rows(incoming(spark, tables_dir)).select(*INCOMING_COLUMNS)


def incremental_rule_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows breaking an incremental rule, first named reason (NULL for dates)."""
    return C.incremental_rule_rejects(incoming(spark, tables_dir)).select(*INCOMING_COLUMNS, "error_reason")


def batch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed batch: rows, and rows valid and rejected under the full-build rules (dates unchecked)."""
    return R.batch_reconciliation(incoming(spark, tables_dir))


def batch_audit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed batch: rows, and rows valid and rejected under the incremental rules."""
    return R.batch_audit_counts(incoming(spark, tables_dir))


def batch_touched_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, the staged claims whose id occurs anywhere in that batch."""
    stg = C.stage_claims(read_table(spark, tables_dir, "raw_claims"))
    pairs = incoming(spark, tables_dir).select("batch_file", "claim_id").filter(F.col("claim_id").isNotNull()).distinct()
    return pairs.join(stg, "claim_id").select("batch_file", *C.CLAIM_COLUMNS)


# --- first batch merges ---------------------------------------------------------------


def merged_first_batch(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, bool]:
    """(full-build staging, staging after the first batch, merge succeeded)."""
    raw = read_table(spark, tables_dir, "raw_claims").select(*C.CLAIM_COLUMNS)
    # The merge reads staging several times, and it is an aggregation over the largest table: computed once.
    stg = materialize(C.stage_claims(raw), "full-build-staging")
    batch = first_batch(incoming(spark, tables_dir))
    valid = C.incremental_rule_valid_rows(batch).select(*C.CLAIM_COLUMNS)
    try:
        return stg, MG.upsert_newer(stg, valid, "claim_id", "updated_at", C.CLAIM_COLUMNS), True
    except MG.MergeConflictError:
        return stg, stg, False


def merge_first_batch_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-build staging after upserting the first batch's valid rows; the
    staging unchanged when the merge is ambiguous."""
    return merged_first_batch(spark, tables_dir)[1]


def _first_batch_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    batch = first_batch(incoming(spark, tables_dir))
    return C.incremental_rule_rejects(batch).select(*C.REJECT_COLUMNS)


def merge_first_batch_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-build quarantine plus the first batch's failing rows that are not
    already stored under the same (claim_id, updated_at)."""
    quarantine = C.quarantine_claims(read_table(spark, tables_dir, "raw_claims"))
    if not merged_first_batch(spark, tables_dir)[2]:
        return quarantine
    return MG.append_unless_stored(quarantine, _first_batch_rejects(spark, tables_dir), ["claim_id", "updated_at"])


def retry_first_batch_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine after the first batch's reject merge ran twice: rows
    with a NULL id or update time are stored twice, the others once."""
    quarantine = C.quarantine_claims(read_table(spark, tables_dir, "raw_claims"))
    if not merged_first_batch(spark, tables_dir)[2]:
        return quarantine
    rejects = _first_batch_rejects(spark, tables_dir)
    once = MG.append_unless_stored(quarantine, rejects, ["claim_id", "updated_at"])
    return MG.append_unless_stored(once, rejects, ["claim_id", "updated_at"])


def merge_first_batch_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-build mart refreshed for the claims the first batch touches, from
    staging after that batch; unchanged when either merge is ambiguous."""
    raw_patients = read_table(spark, tables_dir, "raw_patients").select(*P.PATIENT_COLUMNS)
    patients = materialize(P.stage_patients(raw_patients), "full-build-patients")
    stg, stg2, ok = merged_first_batch(spark, tables_dir)
    if not ok:
        return M.enrich_claims(stg, patients)
    mart = materialize(M.enrich_claims(stg, patients), "full-build-mart")
    batch = first_batch(incoming(spark, tables_dir))
    source = materialize(M.enrich_claims(MG.touched_by(stg2, batch), patients), "first-batch-mart-source")
    try:
        return MG.upsert_newer(mart, source, "claim_id", "updated_at", M.MART_COLUMNS)
    except MG.MergeConflictError:
        return mart


_FIRST_BATCH = """
SELECT * FROM incoming_claims WHERE batch_file = (
  SELECT batch_file FROM incoming_claims ORDER BY landed_at, batch_file LIMIT 1)
"""

_STATUS = norm_upper_sql("claim_status")
_INCR_VALID = f"""claim_id IS NOT NULL AND patient_id IS NOT NULL AND claim_amount IS NOT NULL
  AND claim_date IS NOT NULL AND updated_at IS NOT NULL AND claim_amount >= 0 AND {_STATUS} IN ({ACCEPTED_SQL})"""
_INCR_REJECT = f"""claim_id IS NULL OR patient_id IS NULL OR claim_amount IS NULL OR claim_date IS NULL
  OR updated_at IS NULL OR claim_amount < 0 OR {_STATUS} NOT IN ({ACCEPTED_SQL})"""
_INCR_REASON = f"""CASE WHEN claim_id IS NULL THEN 'MISSING_CLAIM_ID'
  WHEN patient_id IS NULL THEN 'MISSING_PATIENT_ID'
  WHEN claim_amount IS NULL THEN 'MISSING_CLAIM_AMOUNT'
  WHEN claim_amount < 0 THEN 'NEGATIVE_CLAIM_AMOUNT'
  WHEN {_STATUS} NOT IN ({ACCEPTED_SQL}) THEN 'INVALID_CLAIM_STATUS' END"""
_FULL_VALID = f"""claim_id IS NOT NULL AND patient_id IS NOT NULL AND claim_amount IS NOT NULL
  AND claim_amount >= 0 AND {_STATUS} IN ({ACCEPTED_SQL})"""
_FULL_REJECT = f"""claim_id IS NULL OR patient_id IS NULL OR claim_amount IS NULL OR claim_amount < 0
  OR {_STATUS} NOT IN ({ACCEPTED_SQL})"""

INCREMENTAL_RULE_VALID_ROWS_SQL = f"""
SELECT batch_file, claim_id, patient_id, claim_amount, {_STATUS} AS claim_status, claim_date, updated_at
FROM incoming_claims WHERE {_INCR_VALID}
"""

INCREMENTAL_RULE_REJECTS_SQL = f"""
SELECT batch_file, claim_id, patient_id, claim_amount, claim_status, claim_date, updated_at,
       {_INCR_REASON} AS error_reason
FROM incoming_claims WHERE {_INCR_REJECT}
"""

BATCH_RECONCILIATION_SQL = f"""
SELECT batch_file, CAST(count(*) AS BIGINT) AS incoming_count,
  CAST(count(*) FILTER (WHERE {_FULL_VALID}) AS BIGINT) AS valid_incoming_count,
  CAST(count(*) FILTER (WHERE {_FULL_REJECT}) AS BIGINT) AS rejected_incoming_count
FROM incoming_claims GROUP BY batch_file
"""

BATCH_AUDIT_COUNTS_SQL = f"""
SELECT batch_file, CAST(count(*) AS BIGINT) AS raw_record_count,
  CAST(count(*) FILTER (WHERE {_INCR_VALID}) AS BIGINT) AS valid_record_count,
  CAST(count(*) FILTER (WHERE {_INCR_REJECT}) AS BIGINT) AS rejected_record_count
FROM incoming_claims GROUP BY batch_file
"""

BATCH_TOUCHED_CLAIMS_SQL = f"""
SELECT b.batch_file, s.* FROM (SELECT DISTINCT batch_file, claim_id FROM incoming_claims) b
JOIN ({STAGED_CLAIMS_SQL}) s ON s.claim_id = b.claim_id
"""

_MERGE_PARTS = f"""
WITH s AS ({STAGED_CLAIMS_SQL}),
v AS (SELECT claim_id, patient_id, claim_amount, {_STATUS} AS claim_status, claim_date, updated_at
      FROM ({_FIRST_BATCH}) WHERE {_INCR_VALID}),
conflict AS (SELECT count(*) > 0 AS bad FROM (
  SELECT s.claim_id FROM s JOIN v ON v.claim_id = s.claim_id AND v.updated_at > s.updated_at
  GROUP BY s.claim_id HAVING count(*) >= 2)),
merged AS (
  SELECT s.claim_id, coalesce(v.patient_id, s.patient_id) AS patient_id,
    CASE WHEN v.claim_id IS NULL THEN s.claim_amount ELSE v.claim_amount END AS claim_amount,
    CASE WHEN v.claim_id IS NULL THEN s.claim_status ELSE v.claim_status END AS claim_status,
    CASE WHEN v.claim_id IS NULL THEN s.claim_date ELSE v.claim_date END AS claim_date,
    CASE WHEN v.claim_id IS NULL THEN s.updated_at ELSE v.updated_at END AS updated_at
  FROM s LEFT JOIN v ON v.claim_id = s.claim_id AND v.updated_at > s.updated_at
  UNION ALL
  SELECT * FROM v WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.claim_id = v.claim_id))
"""

MERGE_FIRST_BATCH_STAGING_SQL = f"""
{_MERGE_PARTS}
SELECT * FROM merged WHERE NOT (SELECT bad FROM conflict)
UNION ALL
SELECT * FROM s WHERE (SELECT bad FROM conflict)
"""

_REJECT_MERGE = f"""
q AS ({QUARANTINED_CLAIMS_SQL}),
r AS (SELECT claim_id, patient_id, claim_amount, claim_status, claim_date, updated_at, {_INCR_REASON} AS error_reason
      FROM ({_FIRST_BATCH}) WHERE {_INCR_REJECT}),
once AS (SELECT * FROM q WHERE true UNION ALL SELECT * FROM r WHERE NOT (SELECT bad FROM conflict)
  AND NOT EXISTS (SELECT 1 FROM q WHERE q.claim_id = r.claim_id AND q.updated_at = r.updated_at))
"""

MERGE_FIRST_BATCH_REJECTS_SQL = f"""
{_MERGE_PARTS}, {_REJECT_MERGE}
SELECT * FROM once
"""

RETRY_FIRST_BATCH_REJECTS_SQL = f"""
{_MERGE_PARTS}, {_REJECT_MERGE}
SELECT * FROM once
UNION ALL
SELECT * FROM r WHERE NOT (SELECT bad FROM conflict)
  AND NOT EXISTS (SELECT 1 FROM once WHERE once.claim_id = r.claim_id AND once.updated_at = r.updated_at)
"""

MERGE_FIRST_BATCH_MART_SQL = f"""
{_MERGE_PARTS},
p AS ({STAGED_PATIENTS_SQL}),
m AS (SELECT s.claim_id, s.patient_id, p.patient_name, p.state, s.claim_amount, s.claim_status, s.claim_date,
             s.updated_at FROM s JOIN p ON p.patient_id = s.patient_id),
s2 AS (SELECT * FROM merged WHERE NOT (SELECT bad FROM conflict) UNION ALL SELECT * FROM s WHERE (SELECT bad FROM conflict)),
src AS (SELECT s2.claim_id, s2.patient_id, p.patient_name, p.state, s2.claim_amount, s2.claim_status, s2.claim_date,
               s2.updated_at
        FROM s2 JOIN p ON p.patient_id = s2.patient_id
        WHERE s2.claim_id IN (SELECT claim_id FROM ({_FIRST_BATCH}) WHERE claim_id IS NOT NULL)),
mconf AS (SELECT count(*) > 0 AS bad FROM m
          WHERE (SELECT count(*) FROM src WHERE src.claim_id = m.claim_id AND src.updated_at > m.updated_at) >= 2),
upd AS (
  SELECT m.claim_id,
    CASE WHEN src.claim_id IS NULL THEN m.patient_id ELSE src.patient_id END AS patient_id,
    CASE WHEN src.claim_id IS NULL THEN m.patient_name ELSE src.patient_name END AS patient_name,
    CASE WHEN src.claim_id IS NULL THEN m.state ELSE src.state END AS state,
    CASE WHEN src.claim_id IS NULL THEN m.claim_amount ELSE src.claim_amount END AS claim_amount,
    CASE WHEN src.claim_id IS NULL THEN m.claim_status ELSE src.claim_status END AS claim_status,
    CASE WHEN src.claim_id IS NULL THEN m.claim_date ELSE src.claim_date END AS claim_date,
    CASE WHEN src.claim_id IS NULL THEN m.updated_at ELSE src.updated_at END AS updated_at
  FROM m LEFT JOIN src ON src.claim_id = m.claim_id AND src.updated_at > m.updated_at
  UNION ALL
  SELECT * FROM src WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.claim_id = src.claim_id))
SELECT * FROM upd WHERE NOT (SELECT bad FROM conflict) AND NOT (SELECT bad FROM mconf)
UNION ALL
SELECT * FROM m WHERE (SELECT bad FROM conflict) OR (SELECT bad FROM mconf)
"""
