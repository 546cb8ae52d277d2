"""Full refresh and audited batch runs, writing real tables.

Tables live in a :class:`~claimtide.sources.tables.TableStore`:

=====================  ==========================================================
``stg_claims``         staged claims (one version folder per write)
``rejected_claims``    claim quarantine
``stg_patients``       staged member roster
``rejected_patients``  member quarantine
``fct_claims``         claims mart, partitioned by claim date
``claims_incoming``    landing copy of the batch being applied
``pipeline_audit``     append-only run audit, partitioned by start day
``data_quality_results`` append-only check history, partitioned by check day
=====================  ==========================================================

A batch run executes its steps in order and stops at the first error; tables
already written stay written (there is no rollback), the failure is recorded
in the audit with its step, and the error is raised again.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.operators import audit as A
from claimtide.operators import claims as C
from claimtide.operators import mart as M
from claimtide.operators import merge as MG
from claimtide.operators import patients as P
from claimtide.operators import quality as Q
from claimtide.operators import reconcile as R
from claimtide.operators.monitoring import run_monitoring
from claimtide.plans.batches import first_batch, incoming
from claimtide.plans.mart import MART_CLUSTER, MART_PARTITION
from claimtide.sources import landing as L
from claimtide.sources.tables import TableStore, materialize, new_run_dir, read_table

Clock = Callable[[], dt.datetime]

log = logging.getLogger(__name__)

# Audit columns that must never be NULL when a row is appended.
AUDIT_REQUIRED = ["run_id", "batch_file", "start_time", "run_status", "seq"]


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class BatchRunError(RuntimeError):
    """A batch run failed at ``step``; the audit records it."""

    def __init__(self, step: str, cause: BaseException):
        super().__init__(f"{step}: {cause}")
        self.step = step
        self.cause = cause


class DataQualityError(RuntimeError):
    """One or more quality checks failed after the merges."""


# --- full refresh -----------------------------------------------------------


def refresh_tables(store: TableStore, raw_claims: DataFrame, raw_patients: DataFrame) -> dict[str, int]:
    """Replace staging, quarantine, roster tables and the mart from raw input,
    then reconcile: raw rows vs rows written to staging and quarantine."""
    raw_claims = raw_claims.select(*C.CLAIM_COLUMNS)
    raw_patients = raw_patients.select(*P.PATIENT_COLUMNS)
    # Both tables are cut from one shuffle.  What does not fit in memory is read from its files again.
    versions = C.mark_versions(raw_claims).persist(StorageLevel.MEMORY_ONLY)
    try:
        store.replace("stg_claims", C.staged_versions(versions))
        store.replace("rejected_claims", C.quarantined_versions(versions))
    finally:
        versions.unpersist()
    store.replace("stg_patients", P.stage_patients(raw_patients))
    store.replace("rejected_patients", P.rejected_patients(raw_patients))
    mart = M.enrich_claims(store.read("stg_claims"), store.read("stg_patients"))
    store.replace("fct_claims", mart, partition_by=MART_PARTITION, sort_within=MART_CLUSTER)
    return {
        "raw_count": raw_claims.count(),
        "valid_count": store.read("stg_claims").count(),
        "rejected_count": store.read("rejected_claims").count(),
    }


def load_full_extract(store: TableStore, path: str) -> DataFrame:
    """Replace ``raw_claims`` by the claims in the CSV file at ``path`` and return the staged claims of a full build.

    The file loads as a whole or not at all: a line that does not fit leaves the table as it was.  Many tasks share
    the file, so it can be larger than a worker.
    """
    store.replace("raw_claims", L.strict_rows(L.read_large_file(store.spark, path)))
    store.replace("stg_claims", C.stage_claims(store.read("raw_claims")))
    return store.read("stg_claims")


# --- audited batch run --------------------------------------------------------


def apply_batch(
    store: TableStore,
    batch: DataFrame,
    batch_file: str,
    run_id: str | None = None,
    clock: Clock = utc_now,
    null_safe_rejects: bool = False,
) -> dict[str, object]:
    """Apply one landed batch (claim columns) under audit; returns the counts.

    Steps: AUDIT_START, RAW_TABLE_LOAD, VALID_CLAIMS_MERGE,
    REJECTED_CLAIMS_MERGE, MART_MERGE, RECONCILIATION, DATA_QUALITY_CHECKS,
    AUDIT_SUCCESS.  Raises :class:`BatchRunError` on the first failure.
    """
    spark = batch.sparkSession
    run_id = run_id or str(uuid.uuid4())
    started = clock()
    step = A.AUDIT_START
    try:
        store.append_control(
            "pipeline_audit",
            A.audit_row(spark, run_id, batch_file, started, A.STARTED),
            "start_time",
            AUDIT_REQUIRED,
        )
        step = A.RAW_TABLE_LOAD
        store.replace("claims_incoming", batch.select(*C.CLAIM_COLUMNS))
        landed = store.read("claims_incoming")

        step = A.VALID_CLAIMS_MERGE
        stg = store.read("stg_claims", schemas.CLAIM)
        valid = C.incremental_rule_valid_rows(landed).select(*C.CLAIM_COLUMNS)
        store.replace("stg_claims", MG.upsert_newer(stg, valid, "claim_id", "updated_at", C.CLAIM_COLUMNS))

        step = A.REJECTED_CLAIMS_MERGE
        rejected = store.read("rejected_claims", schemas.REJECTED_CLAIM)
        new_rejects = C.incremental_rule_rejects(landed).select(*C.REJECT_COLUMNS)
        store.replace(
            "rejected_claims",
            MG.append_unless_stored(rejected, new_rejects, ["claim_id", "updated_at"], null_safe=null_safe_rejects),
        )

        step = A.MART_MERGE
        mart = store.read("fct_claims", schemas.MART).select(*M.MART_COLUMNS)
        patients = store.read("stg_patients", schemas.PATIENT)
        source = materialize(M.enrich_claims(MG.touched_by(store.read("stg_claims", schemas.CLAIM), landed), patients), "mart-source")
        reached, kept = MG.upsert_parts(mart, source, "claim_id", "updated_at", M.MART_COLUMNS)
        store.replace("fct_claims", reached, partition_by=MART_PARTITION, sort_within=MART_CLUSTER, settled=kept)

        step = A.RECONCILIATION
        R.batch_reconciliation(landed.withColumn("batch_file", F.lit(batch_file))).collect()

        step = A.DATA_QUALITY_CHECKS
        stg_now = store.read("stg_claims", schemas.CLAIM)
        mart_now = store.read("fct_claims", schemas.MART)
        results = Q.dq_check_rows(Q.dq_suite(stg_now, mart_now), run_id, clock())
        store.append_control("data_quality_results", results, "check_time", list(Q.DQ_COLUMNS[:-1]))
        stored = store.read_control("data_quality_results", schemas.DQ_RESULT)
        gate = Q.dq_gate(stored.filter(F.col("run_id") == run_id)).collect()
        if gate and not gate[0]["passed"]:
            raise DataQualityError(f"{gate[0]['failed_checks']} data quality check(s) failed for run {run_id}")

        step = A.AUDIT_SUCCESS
        counts = R.batch_audit_counts(landed.withColumn("batch_file", F.lit(batch_file))).collect()
        row = counts[0].asDict() if counts else {}
        result = {
            "raw_record_count": row.get("raw_record_count", 0),
            "valid_record_count": row.get("valid_record_count", 0),
            "rejected_record_count": row.get("rejected_record_count", 0),
            "mart_record_count": mart_now.count(),
        }
        store.append_control(
            "pipeline_audit",
            A.audit_row(spark, run_id, batch_file, started, A.SUCCESS, clock(), result),
            "start_time",
            AUDIT_REQUIRED,
        )
        return {"run_id": run_id, "batch_file": batch_file, "run_status": A.SUCCESS, **result}
    except Exception as exc:
        failed = A.audit_row(spark, run_id, batch_file, started, A.FAILED, clock(), error_step=step, error_message=str(exc))
        try:
            store.append_control("pipeline_audit", failed, "start_time", AUDIT_REQUIRED)
        except Exception as audit_exc:
            # The first error is the one to report; the audit write is only logged.
            log.error("could not record the failure of run %s at %s: %s", run_id, step, audit_exc)
        raise BatchRunError(step, exc) from exc


def audit_log(store: TableStore) -> DataFrame:
    return store.read_control("pipeline_audit", schemas.AUDIT_LOG)


def monitored_runs(store: TableStore) -> DataFrame:
    """The store's own runs, one row each in their current state, with duration
    and valid share; feeds ``run_alerts`` and ``run_health_summary``."""
    return run_monitoring(A.current_runs(audit_log(store)))


# --- jobs ---------------------------------------------------------------------------


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the five full-build tables in a fresh folder of the shared work
    area and return the reconciliation counts."""
    store = TableStore(spark, new_run_dir(spark, "full-refresh"))
    counts = refresh_tables(
        store, read_table(spark, tables_dir, "raw_claims"), read_table(spark, tables_dir, "raw_patients")
    )
    return spark.createDataFrame(
        [(counts["raw_count"], counts["valid_count"], counts["rejected_count"])],
        "raw_count BIGINT, valid_count BIGINT, rejected_count BIGINT",
    )


def apply_first_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh, then the first landed batch applied under audit; returns
    the run's audit outcome."""
    store = TableStore(spark, new_run_dir(spark, "first-batch"))
    refresh_tables(store, read_table(spark, tables_dir, "raw_claims"), read_table(spark, tables_dir, "raw_patients"))
    batch = first_batch(incoming(spark, tables_dir))
    name = batch.select("batch_file").limit(1).collect()[0]["batch_file"]
    try:
        apply_batch(store, batch, name, run_id=f"first-{name}")
    except BatchRunError:
        pass
    return A.current_runs(audit_log(store)).select(
        "batch_file",
        "run_status",
        "error_step",
        "raw_record_count",
        "valid_record_count",
        "rejected_record_count",
        "mart_record_count",
    )


# --- many landed batches at once ------------------------------------------------------

BATCH_TABLES = ("stg_claims", "rejected_claims", "fct_claims")


def table_versions(store: TableStore) -> dict[str, int | None]:
    """Newest complete version of each table that landed batches change."""
    return {name: store.version(name) for name in BATCH_TABLES}
