"""Jobs over landed files: which files are batches, whether each loads, the
typed and lenient readings, per-file run counts and per-file strict checks.

The input table ``landing_lines`` holds each landed file as numbered lines;
``claimtide.sources.landing.read_landing_files`` produces the same shape from
a folder, so every job here runs unchanged over files on storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.functions.rules import STRICT_RULES, passes_all
from claimtide.functions.text import norm_upper_sql, strip_sql
from claimtide.operators import reconcile as R
from claimtide.operators.dedup import CLAIM_VERSION_ORDER, latest_per_key
from claimtide.sources import landing as L
from claimtide.sources.tables import read_table


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_lines").select("file_path", "landed_at", "line_no", "line")


def select_batch_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: landing time, admitted as a claim batch, batch name."""
    return L.select_batch_files(lines(spark, tables_dir))


def landing_file_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per admitted file: does the typed load succeed, and its data rows."""
    return L.file_load_status(lines(spark, tables_dir))


def landing_typed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim rows of every admitted file that loads, fields by position."""
    return L.typed_rows(lines(spark, tables_dir))


def landing_lenient_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable file's data lines as text, fields by header name."""
    return L.lenient_rows(lines(spark, tables_dir))


def landing_coerced_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient rows coerced to typed, normalized values (bad values NULL)."""
    return L.coerce_rows(L.lenient_rows(lines(spark, tables_dir)))


def landing_file_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per admitted file: loaded or not, and its raw, valid and rejected rows
    under the incremental rules (NULL counts when the load fails)."""
    src = lines(spark, tables_dir)
    status = L.file_load_status(src)
    counts = R.batch_audit_counts(L.typed_rows(src), by="file_path")
    loaded = F.col("loads")
    return status.join(counts, "file_path", "left").select(
        "file_path",
        L.batch_file_name(F.col("file_path")).alias("batch_file"),
        loaded.alias("loaded"),
        *[
            F.when(loaded, F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c)
            for c in ("raw_record_count", "valid_record_count", "rejected_record_count")
        ],
    )


def strict_landing_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strict validator run on each readable file separately.

    Newest version per (file, claim id); every other row is a duplicate, so
    rejected = input - accepted.
    """
    src = lines(spark, tables_dir)
    coerced = L.coerce_rows(L.lenient_rows(src)).drop("line_no")
    keyed = coerced.withColumn("_key", F.struct("file_path", "claim_id")).drop("file_path", "claim_id")
    per_claim = latest_per_key(keyed, "_key", CLAIM_VERSION_ORDER, count_col="_versions")
    per_file = (
        per_claim.withColumn("claim_id", F.col("_key.claim_id"))
        .groupBy(F.col("_key.file_path").alias("file_path"))
        .agg(
            F.sum("_versions").alias("_rows"),
            F.count_if(passes_all(STRICT_RULES)).alias("_valid"),
        )
    )
    rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("long")
    valid = F.coalesce(F.col("_valid"), F.lit(0)).cast("long")
    return L.readable_files(src).join(per_file, "file_path", "left").select(
        "file_path", rows.alias("input_count"), valid.alias("valid_count"), (rows - valid).alias("rejected_count")
    )


SELECT_BATCH_FILES_SQL = """
SELECT file_path, min(landed_at) AS landed_at,
  starts_with(file_path, 'raw/claims_batch_') AND ends_with(lower(file_path), '.csv') AS admitted,
  CASE WHEN starts_with(file_path, 'raw/claims_batch_') AND ends_with(lower(file_path), '.csv')
       THEN regexp_extract(file_path, '[^/]*$') END AS batch_file
FROM landing_lines GROUP BY file_path
"""

_TYPED = f"""
admitted AS (SELECT file_path FROM ({SELECT_BATCH_FILES_SQL}) WHERE admitted),
d AS (SELECT file_path, line_no, regexp_replace(line, '\\r$', '') AS l FROM landing_lines
      WHERE line_no > 1 AND file_path IN (SELECT file_path FROM admitted)),
p AS (SELECT file_path, line_no, len(f) AS n, nullif(f[1], '') AS claim_id, nullif(f[2], '') AS patient_id,
        nullif(f[3], '') AS a, nullif(f[4], '') AS claim_status, nullif(f[5], '') AS dt, nullif(f[6], '') AS ts
      FROM (SELECT file_path, line_no, string_split(l, ',') AS f FROM d WHERE l <> '')),
q AS (SELECT *,
        CASE WHEN regexp_full_match(a, '-?[0-9]+') THEN TRY_CAST(a AS BIGINT) END AS claim_amount,
        CASE WHEN regexp_full_match(dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             THEN CAST(TRY_STRPTIME(dt, '%Y-%m-%d') AS DATE) END AS claim_date,
        CASE WHEN regexp_full_match(ts, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}( UTC)?')
             THEN timezone('UTC', TRY_STRPTIME(replace(replace(ts, ' UTC', ''), 'T', ' '), '%Y-%m-%d %H:%M:%S'))
             END AS updated_at
      FROM p),
fit AS (SELECT *, (n = 6 AND (a IS NULL OR claim_amount IS NOT NULL) AND (dt IS NULL OR claim_date IS NOT NULL)
        AND (ts IS NULL OR updated_at IS NOT NULL)) AS fits FROM q),
status AS (SELECT a.file_path, coalesce(bool_and(fits), true) AS loads, count(fit.file_path) AS rows
           FROM admitted a LEFT JOIN fit ON fit.file_path = a.file_path GROUP BY a.file_path)
"""

LANDING_FILE_STATUS_SQL = f"""
WITH {_TYPED}
SELECT file_path, loads, CASE WHEN loads THEN CAST(rows AS BIGINT) END AS data_rows FROM status
"""

LANDING_TYPED_ROWS_SQL = f"""
WITH {_TYPED}
SELECT file_path, regexp_extract(file_path, '[^/]*$') AS batch_file, line_no, claim_id, patient_id, claim_amount,
       claim_status, claim_date, updated_at
FROM fit WHERE file_path IN (SELECT file_path FROM status WHERE loads)
"""

LANDING_FILE_RUNS_SQL = f"""
WITH {_TYPED},
c AS (SELECT file_path, count(*) AS raw,
  count(*) FILTER (WHERE claim_id IS NOT NULL AND patient_id IS NOT NULL AND claim_amount IS NOT NULL
    AND claim_date IS NOT NULL AND updated_at IS NOT NULL AND claim_amount >= 0
    AND {norm_upper_sql('claim_status')} IN ('PAID', 'PENDING', 'DENIED')) AS valid,
  count(*) FILTER (WHERE claim_id IS NULL OR patient_id IS NULL OR claim_amount IS NULL
    OR claim_date IS NULL OR updated_at IS NULL OR claim_amount < 0
    OR {norm_upper_sql('claim_status')} NOT IN ('PAID', 'PENDING', 'DENIED')) AS rejected
  FROM fit GROUP BY file_path)
SELECT s.file_path, regexp_extract(s.file_path, '[^/]*$') AS batch_file, s.loads AS loaded,
  CASE WHEN s.loads THEN CAST(coalesce(c.raw, 0) AS BIGINT) END AS raw_record_count,
  CASE WHEN s.loads THEN CAST(coalesce(c.valid, 0) AS BIGINT) END AS valid_record_count,
  CASE WHEN s.loads THEN CAST(coalesce(c.rejected, 0) AS BIGINT) END AS rejected_record_count
FROM status s LEFT JOIN c ON c.file_path = s.file_path
"""

_LENIENT = """
c AS (SELECT file_path, line_no, regexp_replace(line, '\\r$', '') AS l FROM landing_lines),
readable AS (SELECT file_path FROM c GROUP BY file_path
             HAVING coalesce(max(CASE WHEN l <> '' THEN len(string_split(l, ',')) END), 0) <= 6),
h AS (SELECT file_path, string_split(regexp_replace(l, '^' || chr(65279), ''), ',') AS hdr FROM c WHERE line_no = 1),
d AS (SELECT c.file_path, c.line_no, string_split(c.l, ',') AS f, h.hdr FROM c JOIN h ON h.file_path = c.file_path
      WHERE c.line_no > 1 AND c.l <> '' AND c.file_path IN (SELECT file_path FROM readable)),
v AS (SELECT file_path, line_no,
  CASE WHEN coalesce(list_position(hdr, 'claim_id'), 0) BETWEEN 1 AND len(f) THEN f[list_position(hdr, 'claim_id')] END AS claim_id,
  CASE WHEN coalesce(list_position(hdr, 'patient_id'), 0) BETWEEN 1 AND len(f) THEN f[list_position(hdr, 'patient_id')] END AS patient_id,
  CASE WHEN coalesce(list_position(hdr, 'claim_amount'), 0) BETWEEN 1 AND len(f) THEN f[list_position(hdr, 'claim_amount')] END AS claim_amount,
  CASE WHEN coalesce(list_position(hdr, 'claim_status'), 0) BETWEEN 1 AND len(f) THEN f[list_position(hdr, 'claim_status')] END AS claim_status,
  CASE WHEN coalesce(list_position(hdr, 'claim_date'), 0) BETWEEN 1 AND len(f) THEN f[list_position(hdr, 'claim_date')] END AS claim_date,
  CASE WHEN coalesce(list_position(hdr, 'updated_at'), 0) BETWEEN 1 AND len(f) THEN f[list_position(hdr, 'updated_at')] END AS updated_at
  FROM d),
lenient AS (SELECT file_path, line_no,
  CASE WHEN claim_id IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN') THEN NULL ELSE claim_id END AS claim_id,
  CASE WHEN patient_id IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN') THEN NULL ELSE patient_id END AS patient_id,
  CASE WHEN claim_amount IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN') THEN NULL ELSE claim_amount END AS claim_amount,
  CASE WHEN claim_status IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN') THEN NULL ELSE claim_status END AS claim_status,
  CASE WHEN claim_date IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN') THEN NULL ELSE claim_date END AS claim_date,
  CASE WHEN updated_at IN ('', 'NA', 'N/A', 'NULL', 'null', 'nan', 'NaN') THEN NULL ELSE updated_at END AS updated_at
  FROM v)
"""

LANDING_LENIENT_ROWS_SQL = f"WITH {_LENIENT} SELECT * FROM lenient"

_COERCED = f"""
SELECT file_path, line_no, claim_id, {strip_sql('patient_id')} AS patient_id,
  CASE WHEN regexp_full_match(claim_amount, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(claim_amount AS DOUBLE) END AS claim_amount,
  {norm_upper_sql('claim_status')} AS claim_status,
  CASE WHEN regexp_full_match(claim_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN CAST(TRY_STRPTIME(claim_date, '%Y-%m-%d') AS DATE) END AS claim_date,
  CASE WHEN regexp_full_match(updated_at, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}( UTC)?')
       THEN timezone('UTC', TRY_STRPTIME(replace(replace(updated_at, ' UTC', ''), 'T', ' '), '%Y-%m-%d %H:%M:%S'))
       END AS updated_at
FROM lenient
"""

LANDING_COERCED_ROWS_SQL = f"WITH {_LENIENT} {_COERCED}"

STRICT_LANDING_VALIDATION_SQL = f"""
WITH {_LENIENT},
coerced AS ({_COERCED}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY file_path, claim_id ORDER BY updated_at DESC NULLS LAST,
    patient_id DESC NULLS LAST, claim_amount DESC NULLS LAST, claim_status DESC NULLS LAST,
    claim_date DESC NULLS LAST) AS rn
  FROM coerced),
per_file AS (SELECT file_path, count(*) AS n,
  count(*) FILTER (WHERE rn = 1 AND claim_id IS NOT NULL AND {strip_sql('claim_id')} <> ''
    AND patient_id IS NOT NULL AND patient_id <> '' AND claim_amount IS NOT NULL AND claim_amount >= 0
    AND claim_status IN ('PAID', 'PENDING', 'DENIED') AND claim_date IS NOT NULL AND updated_at IS NOT NULL) AS ok
  FROM ranked GROUP BY file_path)
SELECT r.file_path, CAST(coalesce(p.n, 0) AS BIGINT) AS input_count, CAST(coalesce(p.ok, 0) AS BIGINT) AS valid_count,
       CAST(coalesce(p.n, 0) - coalesce(p.ok, 0) AS BIGINT) AS rejected_count
FROM readable r LEFT JOIN per_file p ON p.file_path = r.file_path
"""
