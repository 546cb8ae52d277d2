"""Replaying every landed batch, in landing order, on top of a full build.

``claimtide.operators.replay`` computes the result of applying all batches one
after another as a single set-based job; these jobs wire it to the input
tables and compare it with a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.operators import claims as C
from claimtide.operators import quality as Q
from claimtide.operators import replay as R
from claimtide.operators.bags import expand_counts
from claimtide.operators.mart import enrich_claims
from claimtide.operators.patients import stage_patients
from claimtide.operators.reconcile import batch_audit_counts
from claimtide.operators.replay import MartReplay, StagingReplay, merge_conflicts, replay_audit
from claimtide.operators.replay import replay_rejects as _replay_rejects
from claimtide.sources.tables import materialize, read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = read_table(spark, tables_dir, "raw_claims").select(*C.CLAIM_COLUMNS)
    batches = read_table(spark, tables_dir, "incoming_claims").select("batch_file", "landed_at", *C.CLAIM_COLUMNS)
    return raw, batches


def _staged(raw: DataFrame) -> DataFrame:
    """Full-build staging, written once: the replay reads it several times and
    it is an aggregation over the largest table."""
    return materialize(C.stage_claims(raw), "full-build-staging")


def staging_replay(spark: SparkSession, tables_dir: str) -> StagingReplay:
    raw, batches = _inputs(spark, tables_dir)
    return StagingReplay(_staged(raw), batches)


def replay_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging after every landed batch is applied in landing order."""
    return staging_replay(spark, tables_dir).final_staging()


def replay_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine after every landed batch is applied in landing order."""
    raw, _ = _inputs(spark, tables_dir)
    replay = staging_replay(spark, tables_dir)
    return _replay_rejects(C.quarantine_claims(raw), replay.ok_batches())


def open_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined claims that no newer valid version has corrected after all landed batches."""
    raw, _ = _inputs(spark, tables_dir)
    replay = staging_replay(spark, tables_dir)
    return R.open_rejects(_replay_rejects(C.quarantine_claims(raw), replay.ok_batches()), replay.final_staging())


def failed_check_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged claims behind each failing quality check once all landed batches are applied."""
    mart_replay = _mart_replay(spark, tables_dir, staging_too=True)
    return Q.failed_check_rows(mart_replay.staging.final_staging(), mart_replay.final_rows())


def staging_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change that landed batches made to staged claims, with the values before and after, in numbered batches."""
    replay = staging_replay(spark, tables_dir)
    places = replay.batches.select("_bo").distinct()
    numbers = R.running_totals(places.withColumn("batch_no", F.lit(1)), places, ["batch_no"])
    old = [F.col(f"_old.{c}").alias(f"old_{c}") for c in C.CLAIM_COLUMNS[1:]]
    changes = R.staging_changes(replay).join(numbers, "_bo")
    return changes.select("batch_no", F.col("_bo.batch_file").alias("batch_file"), "change_type", *C.CLAIM_COLUMNS, *old)


def reconcile_landed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every row of every landed batch, down to the mart, to confirm that none got lost."""
    mart_replay = _mart_replay(spark, tables_dir)
    _, batches = _inputs(spark, tables_dir)
    return R.reconcile_batches(mart_replay.staging, mart_replay, batch_audit_counts(batches))


def rebuild_replay_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims where the replayed staging disagrees with a full rebuild over
    raw and landed rows together."""
    raw, batches = _inputs(spark, tables_dir)
    replayed = StagingReplay(_staged(raw), batches).final_staging()
    rebuilt = C.stage_claims(raw.unionByName(batches.select(*C.CLAIM_COLUMNS)))
    rows = F.struct(*[F.col(c) for c in C.CLAIM_COLUMNS[1:]])
    rep = replayed.groupBy("claim_id").agg(F.count(F.lit(1)).alias("replay_rows"), F.max(rows).alias("_rep"))
    reb = rebuilt.select("claim_id", rows.alias("_reb"), F.lit(True).alias("in_rebuild"))
    both = rep.join(reb, "claim_id", "full")
    replay_rows = F.coalesce(F.col("replay_rows"), F.lit(0)).cast("long")
    in_rebuild = F.coalesce(F.col("in_rebuild"), F.lit(False))
    same = (replay_rows == 1) & in_rebuild & F.coalesce(F.col("_rep").eqNullSafe(F.col("_reb")), F.lit(False))
    out = both.select("claim_id", replay_rows.alias("replay_rows"), in_rebuild.alias("in_rebuild"), same.alias("same_values"))
    return out.filter(~((F.col("replay_rows") == 1) & F.col("in_rebuild") & F.col("same_values")))


def _mart_replay(spark: SparkSession, tables_dir: str, staging_too: bool = False) -> MartReplay:
    """The mart's replay; ``staging_too`` if final staging is asked for as well."""
    raw, batches = _inputs(spark, tables_dir)
    patients = stage_patients(read_table(spark, tables_dir, "raw_patients"))
    stg = _staged(raw)
    staging = StagingReplay(stg, batches, keep_final=staging_too)
    mart = materialize(enrich_claims(stg, patients), "full-build-mart")
    return MartReplay(mart, staging, patients)


def replay_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims mart after every landed batch is applied in landing order: each
    batch whose staging merge succeeds refreshes the mart for the claims it
    names, from staging right after that batch; an ambiguous mart merge
    leaves the mart unchanged for that batch."""
    return _mart_replay(spark, tables_dir).final_rows()


def replay_run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed batch, the audited run that applying the batches in landing
    order records: outcome, failing step, counts on success and the five
    quality-check counts for runs that reach the checks."""
    mart_replay = _mart_replay(spark, tables_dir)
    _, batches = _inputs(spark, tables_dir)
    return replay_audit(mart_replay.staging, mart_replay, batch_audit_counts(batches))


def staging_merge_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every landed batch whose staging merge fails when the batches are
    applied in landing order, the claim ids that make it ambiguous."""
    return merge_conflicts(staging_replay(spark, tables_dir))


def mart_merge_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every landed batch whose mart merge fails when the batches are
    applied in landing order, the claim ids with two or more newer mart
    source rows (usually a member held with two roster rows)."""
    return merge_conflicts(_mart_replay(spark, tables_dir))


def mart_replay_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims whose rows in the replayed mart differ from a mart rebuilt from
    the replayed staging and the staged roster: how stale the incrementally
    maintained mart is.  Per claim id, the rows only in one of the two."""
    mart_replay = _mart_replay(spark, tables_dir, staging_too=True)
    patients = stage_patients(read_table(spark, tables_dir, "raw_patients"))
    replayed = mart_replay.final_rows()
    rebuilt = enrich_claims(mart_replay.staging.final_staging(), patients)
    cols = replayed.columns
    # Both are compared in one pass; only what differs is kept and repeated as often as it occurs.
    signed = replayed.withColumn("_n", F.lit(1)).unionByName(rebuilt.select(*cols, F.lit(-1).alias("_n")))
    surplus = materialize(signed.groupBy(*cols).agg(F.sum("_n").alias("_n")).filter("_n <> 0"), "mart-surplus")
    side = F.when(F.col("_n") > 0, F.lit("replayed_only")).otherwise(F.lit("rebuilt_only")).alias("side")
    return expand_counts(surplus.select(side, *cols, F.abs("_n").alias("_n")), "_n")
