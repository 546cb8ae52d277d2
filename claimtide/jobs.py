"""Every job by name, for the command line and for scheduling tools.

Each job takes the Spark session and the folder holding the input tables and
returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimtide.plans import batch_runs, batches, claims, export, history, landing, mart, monitoring, quality, replay, roster, runs

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    f.__name__: f
    for f in (
        claims.raw_row_count, claims.duplicate_claim_ids, claims.distinct_raw_statuses, claims.missing_amount_rows,
        claims.negative_amount_rows, claims.missing_patient_rows, claims.invalid_status_rows,
        claims.approx_distinct_claim_ids, claims.standardized_claims, claims.full_rule_valid_rows,
        claims.full_rule_rejects, claims.all_rule_reasons, claims.latest_claim_versions,
        claims.older_claim_versions, claims.staged_claims, claims.quarantined_claims, claims.full_reconciliation,
        claims.strict_valid_claims, claims.strict_rejected_claims, claims.strict_validation_counts,
        roster.valid_patients, roster.rejected_patients, roster.staged_patients, roster.patient_identity_conflicts,
        mart.claims_mart, mart.claims_mart_partitioned, mart.orphan_staged_claims, mart.mart_status_totals,
        quality.dq_duplicate_ids, quality.dq_invalid_status, quality.dq_null_required, quality.dq_negative_amount,
        quality.dq_missing_from_mart, quality.dq_suite, quality.dq_check_rows, quality.dq_gate,
        quality.latest_dq_results, quality.dq_daily_failures, monitoring.run_monitoring, monitoring.run_alerts,
        monitoring.run_health_summary, batches.incremental_rule_valid_rows, batches.incremental_rule_rejects,
        batches.batch_reconciliation, batches.batch_audit_counts, batches.batch_touched_claims,
        batches.merge_first_batch_staging, batches.merge_first_batch_rejects, batches.merge_first_batch_mart,
        batches.retry_first_batch_rejects, landing.select_batch_files, landing.landing_file_status,
        landing.landing_typed_rows, landing.landing_lenient_rows, landing.landing_coerced_rows,
        landing.landing_file_runs, landing.strict_landing_validation, replay.replay_staging, replay.replay_rejects,
        replay.rebuild_replay_differences, replay.replay_mart, replay.replay_run_audit,
        replay.staging_merge_conflicts, replay.mart_merge_conflicts, replay.mart_replay_differences, runs.full_refresh, runs.apply_first_batch, export.export_validation_csv,
        replay.open_rejects, replay.failed_check_rows, replay.staging_change_log, replay.reconcile_landed_batches,
        history.claim_history, history.month_end_claims,
        batch_runs.recover_failed_batches, batch_runs.apply_files_by_path, batch_runs.own_run_monitoring,
        batch_runs.purge_old_versions, batch_runs.repair_mart,
    )
}
