"""Bag (multiset) operations that stay balanced when copies pile up.

``DataFrame.exceptAll`` re-expands counted rows with one generator per
distinct row, so a single row repeated a billion times would be emitted by a
single task.  ``expand_counts`` splits large counts into fixed-size chunks and
spreads the chunks over the cluster before expanding them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies of one row that a single task may emit before the row is split.
EXPAND_CHUNK = 100_000


def expand_counts(df: DataFrame, count_col: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Replace each row by ``count_col`` copies of itself (count dropped)."""
    n = F.col(count_col)
    cols = [c for c in df.columns if c != count_col]
    small = df.filter(n <= chunk).select(*cols, F.explode(F.sequence(F.lit(1), n)).alias("_copy"))
    large = (
        df.filter(n > chunk)
        .select(*cols, n.alias("_n"), F.explode(F.sequence(F.lit(0), ((n - 1) / chunk).cast("long"))).alias("_part"))
        .repartition(F.col("_part"))
        .select(
            *cols,
            F.explode(F.sequence(F.lit(1), F.least(F.lit(chunk), F.col("_n") - F.col("_part") * chunk))).alias("_copy"),
        )
    )
    return small.unionByName(large).drop("_copy")


def bag_subtract(left: DataFrame, right: DataFrame) -> DataFrame:
    """``left`` minus ``right`` as bags: each row of ``right`` cancels one equal
    row of ``left`` (NULLs compare equal).  Same result as ``exceptAll``.

    Rows are counted with a hash aggregate, so identical copies collapse in the
    map-side partial aggregation before any shuffle.
    """
    cols = left.columns
    counted = (
        left.select(*cols, F.lit(1).alias("_n"))
        .unionByName(right.select(*cols, F.lit(-1).alias("_n")))
        .groupBy(*cols)
        .agg(F.sum("_n").alias("_n"))
        .filter(F.col("_n") > 0)
    )
    return expand_counts(counted, "_n")
