"""Jobs over the run audit: monitoring view, alerts and health summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimtide.operators import monitoring as MON
from claimtide.sources.tables import read_table

# Reporting cut-off used for alerts.
ALERT_AS_OF = "2027-01-01T00:00:00"


def run_monitoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each audit row with whole-second duration and valid percentage."""
    return MON.run_monitoring(read_table(spark, tables_dir, "run_audit"))


def run_alerts(spark: SparkSession, tables_dir: str, as_of: str = ALERT_AS_OF) -> DataFrame:
    """Recent failures and stuck runs at the cut-off, newest first."""
    return MON.run_alerts(run_monitoring(spark, tables_dir), as_of)


def run_health_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs and mean duration per status, most runs first."""
    return MON.run_health_summary(run_monitoring(spark, tables_dir))


RUN_MONITORING_SQL = """
SELECT run_id, batch_file, run_status, start_time, end_time,
  CAST(trunc((epoch_us(end_time) - epoch_us(start_time)) / 1000000.0) AS BIGINT) AS duration_seconds,
  raw_record_count, valid_record_count, rejected_record_count, mart_record_count,
  CAST(valid_record_count AS DOUBLE) / NULLIF(CAST(raw_record_count AS DOUBLE), 0) * 100 AS valid_percentage,
  error_step, error_message
FROM run_audit
"""

RUN_ALERTS_SQL = f"""
SELECT run_id, batch_file, run_status, start_time, end_time, duration_seconds, error_step, error_message
FROM ({RUN_MONITORING_SQL})
WHERE (run_status = 'FAILED' AND start_time >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 24 HOURS)
   OR (run_status = 'STARTED' AND start_time < TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 15 MINUTES)
ORDER BY start_time DESC
"""

RUN_HEALTH_SUMMARY_SQL = f"""
SELECT run_status, CAST(count(*) AS BIGINT) AS total_runs, round(avg(duration_seconds), 2) AS avg_duration_seconds
FROM ({RUN_MONITORING_SQL}) GROUP BY run_status ORDER BY total_runs DESC
"""
