"""Equi-joins that stay balanced when one key holds a large share of the rows.

A hash join sends every row of a key to one task, so a key holding a third of
the claims (one member, say) would make one task do a third of the work.
``salted_join`` finds the hot keys of the large side with a map-side-combined
count, spreads each hot key's rows over sub-keys by a hash of other columns
(deterministic, so retried tasks produce the same split), and replicates the
small side's rows of those keys once per sub-key.  The number of sub-keys grows
with the key's rows, so that no sub-key holds many more than ``hot_rows``.  Cold keys
join as usual.

The hot-key list is broadcast: a key is hot when it has more than
``hot_rows`` rows, so the list holds at most ``rows / hot_rows`` keys - a
bound that follows from the definition, not from the data.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with more rows than this on the large side is split.
HOT_KEY_ROWS = 2_000_000
# Sub-keys a hot key is split into, at least.
HOT_KEY_SALTS = 64


def hot_keys(df: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Non-NULL keys of ``df`` with more than ``hot_rows`` rows, and ``_rows``, how many they have."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.filter(F.col("_rows") > hot_rows)


def salted_join(
    large: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
    hot_rows: int = HOT_KEY_ROWS,
    salts: int = HOT_KEY_SALTS,
) -> DataFrame:
    """``large.join(small, key, how)`` with hot keys of ``large`` split.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti`` (the forms
    where each large-side row meets the small side independently).
    ``spread_by`` are the large-side columns hashed to pick a sub-key
    (default: all of them).
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    parts = F.greatest(F.lit(salts), F.ceil(F.col("_rows") / hot_rows)).cast("int")
    hot = F.broadcast(hot_keys(large, key, hot_rows).select(key, parts.alias("_hot")))
    spread = F.xxhash64(*[F.col(c) for c in (spread_by if spread_by is not None else large.columns)])
    # NULL keys match nothing, so they are spread too instead of meeting in one task.
    salt: Column = F.when(F.col(key).isNull(), F.pmod(spread, F.lit(2**31 - 1))).otherwise(
        F.coalesce(F.pmod(spread, F.col("_hot")), F.lit(0))
    )
    big = large.join(hot, key, "left").withColumn("_salt", salt.cast("int")).drop("_hot")
    fan = F.when(F.col("_hot").isNotNull(), F.sequence(F.lit(0), F.col("_hot") - 1)).otherwise(F.array(F.lit(0)))
    little = small.join(hot, key, "left").withColumn("_salt", F.explode(fan)).drop("_hot")
    return big.join(little, [key, "_salt"], how).drop("_salt")
