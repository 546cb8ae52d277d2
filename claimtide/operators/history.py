"""Claims over time: when each valid version was in force, and what stood in the books at month ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimtide.functions.timeutil import utc_date
from claimtide.operators.claims import CLAIM_COLUMNS, incremental_rule_valid_rows

HISTORY_COLUMNS: tuple[str, ...] = (*CLAIM_COLUMNS[:-1], "valid_from", "valid_to")


def claim_history(versions: DataFrame) -> DataFrame:
    """Each valid version of every claim with the period it was in force, ``valid_from`` up to but not including ``valid_to``.

    A version ends where the claim's next valid one begins; the last is open (NULL).  Of versions with one update
    time the greatest by member, amount, status and date counts.  Versions that break an incremental rule end nothing.
    Sorting a claim's versions settles both in one shuffle: a row counts if the next one is newer or missing.
    """
    valid = incremental_rule_valid_rows(versions.select(*CLAIM_COLUMNS))
    order = Window.partitionBy("claim_id").orderBy("updated_at", "patient_id", "claim_amount", "claim_status", "claim_date")
    ended = valid.withColumn("valid_to", F.lead("updated_at").over(order))
    counted = ended.filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("updated_at")))
    return counted.withColumnRenamed("updated_at", "valid_from").select(*HISTORY_COLUMNS)


def month_end_claims(history: DataFrame) -> DataFrame:
    """Per UTC month and status, the claims in force when the month ended and their total amount.

    A version enters the books in the month it begins and leaves them in the month it ends, so the positions are
    running sums of monthly changes, however long versions last.  The running sums see one row per month and status.
    """
    month = lambda c: F.trunc(utc_date(c), "month")
    amount = F.col("claim_amount").cast("decimal(38,0)")
    begun = history.select(month("valid_from").alias("month"), "claim_status", F.lit(1).alias("n"), amount.alias("amount"))
    ended = history.filter(F.col("valid_to").isNotNull()).select(month("valid_to").alias("month"), "claim_status", F.lit(-1).alias("n"), (-amount).cast("decimal(38,0)").alias("amount"))
    changes = begun.unionByName(ended).groupBy("month", "claim_status").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    # Every month from the first to the last change, for every status: months without changes have a position too.
    span = changes.agg(F.min("month").alias("first"), F.max("month").alias("last")).filter(F.col("first").isNotNull())
    months = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    grid = months.crossJoin(F.broadcast(changes.select("claim_status").distinct()))
    so_far = Window.partitionBy("claim_status").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    position = grid.join(changes, ["month", "claim_status"], "left").select(
        "month", "claim_status", F.sum("n").over(so_far).alias("claims"), F.sum("amount").over(so_far).cast("decimal(38,0)").alias("total_amount")
    )
    return position.filter(F.col("claims") > 0)
