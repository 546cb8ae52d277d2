"""Run monitoring over the audit table: durations, alerts and health."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.functions.timeutil import utc_timestamp, whole_seconds_between

# Failed runs started within this window are alerted.
FAILED_LOOKBACK = "INTERVAL 24 HOURS"
# Runs still STARTED after this long are considered stuck.
STUCK_AFTER = "INTERVAL 15 MINUTES"

MONITORING_COLUMNS: tuple[str, ...] = (
    "run_id",
    "batch_file",
    "run_status",
    "start_time",
    "end_time",
    "duration_seconds",
    "raw_record_count",
    "valid_record_count",
    "rejected_record_count",
    "mart_record_count",
    "valid_percentage",
    "error_step",
    "error_message",
)

ALERT_COLUMNS: tuple[str, ...] = (
    "run_id",
    "batch_file",
    "run_status",
    "start_time",
    "end_time",
    "duration_seconds",
    "error_step",
    "error_message",
)


def run_monitoring(audit: DataFrame) -> DataFrame:
    """Each audit row plus whole-second duration and valid share (percent)."""
    return audit.select(
        "run_id",
        "batch_file",
        "run_status",
        "start_time",
        "end_time",
        whole_seconds_between("start_time", "end_time").cast("long").alias("duration_seconds"),
        "raw_record_count",
        "valid_record_count",
        "rejected_record_count",
        "mart_record_count",
        (F.try_divide(F.col("valid_record_count").cast("double"), F.col("raw_record_count").cast("double")) * 100)
        .alias("valid_percentage"),
        "error_step",
        "error_message",
    )


def needs_attention(now: Column) -> Column:
    """Whether a run failed in the last 24 hours before ``now`` or is stuck for over 15 minutes; both tests use the start time."""
    failed = (F.col("run_status") == "FAILED") & (F.col("start_time") >= now - F.expr(FAILED_LOOKBACK))
    stuck = (F.col("run_status") == "STARTED") & (F.col("start_time") < now - F.expr(STUCK_AFTER))
    return failed | stuck


def run_alerts(monitoring: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Runs that need attention at ``as_of``, newest start first."""
    alerted = monitoring.filter(needs_attention(utc_timestamp(as_of)))
    return alerted.select(*ALERT_COLUMNS).orderBy(F.col("start_time").desc())


def run_health_summary(monitoring: DataFrame) -> DataFrame:
    """Runs and mean duration (2 decimals, half up) per status, most runs first."""
    return (
        monitoring.groupBy("run_status")
        .agg(
            F.count(F.lit(1)).cast("long").alias("total_runs"),
            F.round(F.avg("duration_seconds"), 2).alias("avg_duration_seconds"),
        )
        .orderBy(F.col("total_runs").desc())
    )
