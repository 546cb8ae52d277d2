"""Type-1 upserts and append-unless-present merges, expressed as joins.

Plain Parquet has no row-level MERGE, so each merge computes the table's next
state and the caller writes it as a new version.

Upsert rule (staging and mart): a stored row is replaced by the source row
with its key and a strictly newer version.  If two or more source rows are
newer than one stored row the merge is ambiguous and fails as a whole.
Source rows whose key is not stored at all are inserted, repeats included.
Nothing is deleted.

The source is first reduced to one row per key carrying the newest row, the
second-newest version (counting equal versions twice), the smallest version
and the row count.  "Two or more source rows newer than stored version u"
is then simply ``second > u``, so the stored table is joined to at most one
row per key and never fans out.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimtide.operators.keybits import KeyBits


class MergeConflictError(RuntimeError):
    """Two or more source rows would update the same stored row."""


def top_two(df: DataFrame, keys: Sequence[str], version: str, payload: Sequence[str]) -> DataFrame:
    """Per key: ``_top`` (struct of version and payload of the newest row),
    ``_second`` (second-newest version, equal versions counted twice; NULL
    when the key has one row), ``_min`` (smallest version) and ``_n`` (rows).

    ``row_number() <= 2`` is planned as a window group limit, which keeps only
    two rows per key on each mapper before the shuffle, so a hot key does not
    pile up in one task.  Count and minimum come from a combinable aggregate.
    """
    order = [F.col(version).desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in payload]]
    ranked = df.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    top = (
        ranked.filter(F.col("_rn") <= 2)
        .groupBy(*keys)
        .agg(
            F.max(F.when(F.col("_rn") == 1, F.struct(version, *payload))).alias("_top"),
            F.max(F.when(F.col("_rn") == 2, F.col(version))).alias("_second"),
        )
    )
    stats = df.groupBy(*keys).agg(F.min(version).alias("_min"), F.count(F.lit(1)).alias("_n"))
    return top.join(stats, list(keys))


def upsert_newer(
    target: DataFrame,
    source: DataFrame,
    key: str,
    version: str,
    columns: Sequence[str],
    check: bool = True,
) -> DataFrame:
    """Next state of ``target`` after upserting ``source`` (see module doc).

    With ``check`` the conflict test runs first (one Spark action) and raises
    :class:`MergeConflictError`; the returned frame is then safe to write.
    """
    reached, kept = upsert_parts(target, source, key, version, columns, check)
    return reached.unionByName(kept)


def upsert_parts(
    target: DataFrame, source: DataFrame, key: str, version: str, columns: Sequence[str], check: bool = True
) -> tuple[DataFrame, DataFrame]:
    """``upsert_newer`` in two parts: rows that ``source`` may have changed or added, and stored rows that stay as
    they are.  Only the first part is joined, so a small batch never shuffles the table."""
    payload = [c for c in columns if c not in (key, version)]
    src = source.filter(F.col(key).isNotNull()).select(*columns)
    best = top_two(src, [key], version, payload)
    stored, kept = KeyBits(src, key).split(target.select(*columns))
    # Stored rows for keys the source touches: one joined row per stored row.
    joined = stored.join(best.select(F.col(key).alias("_k"), "_top", "_second"), F.col(key) == F.col("_k"), "left")
    if check:
        # Only stored keys the source touches matter, and only two columns are read.
        probe = stored.select(key, version).join(
            best.select(F.col(key).alias("_k"), "_second"), F.col(key) == F.col("_k"), "inner"
        )
        conflicts = probe.filter(F.col("_second") > F.col(version)).limit(1).count()
        if conflicts:
            raise MergeConflictError(f"two or more source rows are newer than one stored row of {key}")
    newer = F.col("_top").isNotNull() & (F.col(f"_top.{version}") > F.col(version))
    updated = joined.select(
        *[
            F.when(newer, F.col(f"_top.{c}")).otherwise(F.col(c)).alias(c) if c != key else F.col(c)
            for c in columns
        ]
    )
    inserts = src.join(stored.select(key).distinct(), key, "left_anti")
    return updated.unionByName(inserts.select(*columns)), kept


def append_unless_stored(
    stored: DataFrame, new_rows: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """``stored`` plus each new row whose ``keys`` are not already stored.

    With plain equality a NULL key part never matches, so such rows are added
    again on every rerun.  ``null_safe=True`` instead matches rows that have a
    NULL key part on all columns with NULL-safe equality, which makes
    re-applying the same rows idempotent.  New rows never suppress each other.
    """
    cols = stored.columns
    present = stored.select(*keys)
    for k in keys:
        present = present.filter(F.col(k).isNotNull())
    has_null = None
    for k in keys:
        has_null = F.col(k).isNull() if has_null is None else has_null | F.col(k).isNull()
    complete = new_rows.filter(~has_null)
    present = present.join(complete.select(*keys).distinct(), list(keys), "left_semi").distinct()
    complete = complete.join(present, list(keys), "left_anti")
    partial = new_rows.filter(has_null).select(*cols)
    if null_safe:
        partial = _anti_null_safe(partial, stored.filter(has_null).select(*cols), cols)
    return stored.unionByName(complete.select(*cols)).unionByName(partial)


def _anti_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols])
    cond = None
    for c in cols:
        e = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = e if cond is None else cond & e
    return left.join(r, cond, "left_anti")


def touched_by(stored: DataFrame, batch: DataFrame, key: str = "claim_id") -> DataFrame:
    """Stored rows whose key occurs anywhere in ``batch`` (NULL matches nothing)."""
    ids = batch.select(key).filter(F.col(key).isNotNull()).distinct()
    return stored.join(ids, key, "left_semi")
