"""Newest version per key.

The newest row of each key is picked with ``max(struct(...))`` in a grouped
aggregate instead of ``row_number`` over a window.  The aggregate is combined
map-side, so a hot key (for example the single group formed by all NULL
claim ids) is reduced on every mapper before the shuffle and never has to be
buffered in one task.  Struct comparison orders NULL below every value, which
is exactly "descending, NULLs last" for every ordering column.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimtide.functions.rules import OLDER_DUPLICATE_RECORD
from claimtide.operators.bags import bag_subtract

# Order of claim versions: update time, then the remaining columns as ties.
CLAIM_VERSION_ORDER: tuple[str, ...] = ("updated_at", "patient_id", "claim_amount", "claim_status", "claim_date")


def latest_per_key(df: DataFrame, key: str, order: Sequence[str], count_col: str | None = None) -> DataFrame:
    """One row per distinct ``key`` (NULL is one key): the row greatest by
    ``order`` compared column by column, NULL lowest.  Rows equal in ``key``
    and every ``order`` column are interchangeable; any column not in ``order``
    is used as a final tie-break so the result is deterministic.

    With ``count_col`` the key's number of rows is added under that name.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in (*order, *rest)])).alias("_top")
    aggs = [packed] + ([F.count(F.lit(1)).alias(count_col)] if count_col else [])
    out = df.groupBy(key).agg(*aggs)
    return out.select(
        *[F.col(key) if c == key else F.col(f"_top.{c}").alias(c) for c in df.columns],
        *([count_col] if count_col else []),
    )


def mark_older(df: DataFrame, keys: Sequence[str], order: Sequence[str], mark: str = "is_older") -> DataFrame:
    """``df`` with a column ``mark``: false for one newest row of each key, as in ``latest_per_key``, else true.

    The versions of a key are few, so ranking them costs one shuffle of the rows.  Rows with a NULL in ``keys`` can
    be very many and would meet in one task; their newest is found by a combined aggregate and subtracted.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    newest_first = [F.col(c).desc_nulls_last() for c in (*order, *rest)]
    missing = reduce(lambda a, b: a | b, (F.col(k).isNull() for k in keys))
    ranked = df.filter(~missing).withColumn(mark, F.row_number().over(Window.partitionBy(*keys).orderBy(*newest_first)) > 1)
    loose = df.filter(missing)
    top = loose.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_top"))
    newest = top.select(*[F.col(c) if c in keys else F.col(f"_top.{c}").alias(c) for c in df.columns])
    older = bag_subtract(loose, newest)
    return ranked.unionByName(newest.withColumn(mark, F.lit(False))).unionByName(older.withColumn(mark, F.lit(True)))


def latest_claim_versions(raw: DataFrame) -> DataFrame:
    return latest_per_key(raw, "claim_id", CLAIM_VERSION_ORDER)


def older_claim_versions(raw: DataFrame) -> DataFrame:
    """All raw claim rows but each claim's newest, marked as older duplicates."""
    older = mark_older(raw, ["claim_id"], CLAIM_VERSION_ORDER).filter("is_older").drop("is_older")
    return older.withColumn("error_reason", F.lit(OLDER_DUPLICATE_RECORD))
