"""Applying many landed batches, in landing order, as one set-based job.

Applying batches one at a time costs one rewrite of every table per batch.
Here the whole sequence is computed at once.

**Upserts per key.**  A batch's source rows for one key are reduced to an
*event*: newest row, second-newest version, smallest version
(``claimtide.operators.merge.top_two``).  A key's stored rows only ever move
forward in version: a stored row is replaced by a later event's newest row
exactly when that event's newest version is greater than the stored version.
So the value of a stored row after any batch is "the first update event, so
far, attaining the largest newest-version, if that exceeds the row's own
version".  A key first seen when it is not stored yet gets all of that
batch's source rows inserted (its *creation* event).

**Failing batches.**  A batch fails, and changes nothing, when two of its
source rows are newer than one stored row - when its second-newest version
exceeds the smallest current version stored for that key.  Whether a batch
fails depends on earlier batches and their failures across all keys, so it is
settled by a fixpoint over the set of failed batches: assume a set, flag the
batches that would fail under it, repeat with the flags.  Every round
confirms at least the batches up to the first disagreement, so it terminates;
in practice two or three rounds do, because failures only interact through
the keys they share.

Everything is grouped aggregates and windows partitioned by key over one
event per (key, batch): a key repeated many times inside one batch is reduced
map-side before it is shuffled, and no step needs all batches in one task.
Failures are searched among the few keys that a batch repeats.  Then stored
rows and events are put in order together, in one shuffle by key, and each row
gets its final value there, so that no result joins the table again.  Stored
rows whose key no batch has (``claimtide.operators.keybits``) take no part.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimtide.functions.rules import INCREMENTAL_RULES, OLDER_DUPLICATE_RECORD, fails_any, first_reason, passes_all
from claimtide.functions.text import ACCEPTED_STATUSES
from claimtide.operators import audit as A
from claimtide.operators.claims import CLAIM_COLUMNS, REJECT_COLUMNS, incremental_rule_valid_rows
from claimtide.operators.dedup import CLAIM_VERSION_ORDER
from claimtide.operators.joins import salted_join
from claimtide.operators.keybits import KeyBits
from claimtide.operators.mart import MART_COLUMNS
from claimtide.operators.merge import top_two
from claimtide.operators.quality import dq_missing_from_mart
from claimtide.sources.tables import materialize

KEY = "claim_id"
VERSION = "updated_at"


def landing_order(df: DataFrame) -> DataFrame:
    """Add ``_bo``, the batch's position in landing order (landed_at, batch_file)."""
    return df.withColumn("_bo", F.struct("landed_at", "batch_file"))


class KeyedReplay:
    """Upserts of a sequence of batches into a stored table, computed at once.

    ``stored``: the table before the first batch (any number of rows per key).
    ``source``: rows to upsert, with ``_bo`` telling their batch.
    ``named``: further keys that batches name without upserting them (key and ``_bo``), for ``rows_after_each``.
    ``keep_final``: write the final rows beside the events; worth it if both are asked for.
    """

    def __init__(
        self,
        stored: DataFrame,
        source: DataFrame,
        columns: Sequence[str],
        key: str = KEY,
        version: str = VERSION,
        max_rounds: int | None = None,
        named: DataFrame | None = None,
        keep_final: bool = False,
    ):
        self.columns = list(columns)
        self.key, self.version = key, version
        self.payload = [c for c in self.columns if c not in (key, version)]
        self.stored = stored.select(*self.columns)
        self.source = source.select("_bo", *self.columns)
        self.named, self.keep_final = named, keep_final
        self.max_rounds = max_rounds
        # Most keys occur once in any batch.  Those that don't are found from two columns and kept apart: only they
        # need reducing to events, and only at them can a merge fail.
        counted = self.source.filter(F.col(key).isNotNull()).groupBy(key, "_bo").agg(F.count(F.lit(1)).alias("_n"))
        self._repeated = materialize(counted.filter("_n > 1").select(key).distinct(), "replay-repeated-keys")
        self._repeated_rows = materialize(self.source.join(self._repeated, key, "left_semi"), "replay-repeated-rows")
        self._failed: DataFrame | None = None
        self._ordered: DataFrame | None = None
        self._split: tuple[DataFrame, DataFrame] | None = None
        self.rounds = 0

    def _repeated_events(self) -> DataFrame:
        top = top_two(self._repeated_rows, [self.key, "_bo"], self.version, self.payload)
        return top.select(self.key, "_bo", F.col(f"_top.{self.version}").alias("_m1"), "_second", "_min", "_top", "_n")

    def _single_rows(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with ``_bo``) in the shape of events; versions follow from ``_top``."""
        return rows.select(self.key, "_bo", F.struct(self.version, *self.payload).alias("_top"), F.lit(1).cast("long").alias("_n"))

    def _with_stored(self, events: DataFrame, stored: DataFrame) -> DataFrame:
        """``events`` with ``_stored``, whether their key is stored before the first batch, and its smallest version."""
        begun = stored.groupBy(self.key).agg(F.min(self.version).alias("_stored_min"), F.lit(True).alias("_stored"))
        return events.join(begun, self.key, "left").withColumn("_stored", F.coalesce("_stored", F.lit(False)))

    @staticmethod
    def _judged(rows: DataFrame, failed: DataFrame) -> DataFrame:
        """``rows`` with ``_ok``: false for those of ``failed`` batches."""
        return rows.join(failed.select("_bo", F.lit(False).alias("_ok")), "_bo", "left").withColumn("_ok", F.coalesce("_ok", F.lit(True)))

    # -- fixpoint ---------------------------------------------------------------

    def _scan(self, ev: DataFrame, order: Sequence[str] = ("_bo",)) -> DataFrame:
        """Events (all of some keys) annotated under the assumption that those without ``_ok`` fail.

        Rows whose ``_ok`` is NULL are no events and change nothing.
        """
        by_key = Window.partitionBy(self.key).orderBy(*order)
        before = by_key.rowsBetween(Window.unboundedPreceding, -1)
        upto = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ev = ev.withColumn("_known", F.col("_stored") | F.coalesce(F.max("_ok").over(before), F.lit(False)))
        ev = ev.withColumn("_is_creation", F.col("_ok") & ~F.col("_known")).withColumn("_is_update", F.col("_ok") & F.col("_known"))
        ev = ev.withColumn(
            "_base_min", F.coalesce("_stored_min", F.max(F.when(F.col("_is_creation"), F.col("_min"))).over(upto))
        ).withColumn("_rm_prev", F.max(F.when(F.col("_is_update"), F.col("_m1"))).over(before))
        # Stored rows without a version never match, so never change.
        frozen = F.col("_stored") & F.col("_stored_min").isNull()
        fail = F.col("_known") & ~frozen & F.coalesce(F.col("_second") > F.greatest("_base_min", "_rm_prev"), F.lit(False))
        # Only an update newer than all before it can change a row.
        record = F.col("_is_update") & F.col("_m1").isNotNull() & (F.col("_rm_prev").isNull() | (F.col("_m1") > F.col("_rm_prev")))
        return ev.withColumn("_fail_here", fail).withColumn("_is_record", record)

    def failed_batches(self) -> DataFrame:
        """Batches whose merge fails, as ``_bo`` values."""
        if self._failed is not None:
            return self._failed
        spark = self.source.sparkSession
        assumed = spark.createDataFrame([], self.source.select("_bo").schema)
        stored = self.stored.join(self._repeated, self.key, "left_semi")
        # Reused by every round: cut the lineage once.
        events = materialize(self._with_stored(self._repeated_events(), stored), "replay-repeated-events")
        while True:
            flagged = materialize(self._scan(self._judged(events, assumed)).filter("_fail_here").select("_bo").distinct(), "replay-failed")
            both = flagged.withColumn("_new", F.lit(True)).join(assumed.withColumn("_old", F.lit(True)), "_bo", "full")
            differ = both.filter(F.col("_new").isNull() | F.col("_old").isNull()).limit(1).count()
            assumed = flagged
            self.rounds += 1
            if not differ:
                break
            if self.max_rounds is not None and self.rounds >= self.max_rounds:
                raise RuntimeError(f"batch failures did not settle within {self.rounds} rounds")
        self._failed = assumed
        return assumed

    def stored_parts(self) -> tuple[DataFrame, DataFrame]:
        """Stored rows that batches may reach, and those that stay as they are."""
        if self._split is None:
            keys = self.source.select(self.key)
            if self.named is not None:
                keys = keys.unionByName(self.named.select(self.key))
            self._split = KeyBits(keys, self.key).split(self.stored)
        return self._split

    def _in_order(self, final: bool) -> DataFrame:
        """Stored rows that batches may reach, events and named keys in one order per key, each with what it leads to.

        ``_kind`` is 0 for stored rows, 1 for events, 2 for named keys, 3 for the single rows of repeated keys.
        ``_is_base``: a row that its key starts from, ``_new``: what replaces it in the end, if anything does.
        ``_held``: the key's rows at that point.  ``_after``: the value of a single such row right after the batch,
        where it is not ``_top``; for several rows the newest update so far.  Without ``final`` stored rows may lack
        all but key and version.
        """
        k, v = self.key, self.version
        failed, present = self.failed_batches(), F.col(k).isNotNull()
        batch = F.lit(None).cast(self.source.schema["_bo"].dataType).alias("_bo")
        stored = self.stored_parts()[0].select("*", batch)
        if not final and self.named is None:
            stored = stored.withColumns({c: F.lit(None).cast(self.stored.schema[c].dataType) for c in self.payload})
        stored = self._single_rows(stored).withColumn("_kind", F.lit(0))
        single = self._single_rows(self.source.filter(present).join(self._repeated, k, "left_anti"))
        events = single.unionByName(self._repeated_events().drop("_m1"), allowMissingColumns=True).withColumn("_kind", F.lit(1))
        if self.named is not None:
            events = events.unionByName(self.named.filter(present).select(k, "_bo", F.lit(2).alias("_kind")), allowMissingColumns=True)
        events = events.unionByName(self._single_rows(self._repeated_rows).withColumn("_kind", F.lit(3)), allowMissingColumns=True)
        # Dealt out before the versions are repeated beside ``_top``: all that follows stays where it is.
        rows = stored.unionByName(self._judged(events, failed), allowMissingColumns=True).repartition(k)

        order = ("_bo", "_kind")
        by_key = Window.partitionBy(k).orderBy(*order)
        upto = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        whole = by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        version, is_stored = F.col(f"_top.{v}"), F.col("_kind") == 0
        rows = rows.withColumns({"_m1": version, "_min": F.coalesce("_min", version), "_batch_ok": F.col("_ok"), "_ok": F.when(F.col("_kind") == 1, F.col("_ok"))})
        rows = rows.withColumns(
            {
                "_stored": F.max(is_stored).over(whole),
                "_stored_min": F.min(F.when(is_stored, version)).over(whole),
                "_is_end": ~F.lead("_bo").over(by_key).eqNullSafe(F.col("_bo")) & F.col("_batch_ok"),
            }
        )
        scan = self._scan(rows, order)
        creates = F.coalesce("_is_creation", F.lit(False))
        together = F.first(F.when(creates & (F.col("_n") > 1), F.col("_bo")), ignorenulls=True).over(whole)
        scan = scan.withColumn("_is_base", is_stored | (creates & (F.col("_n") == 1)) | ((F.col("_kind") == 3) & F.col("_bo").eqNullSafe(together)))
        adds = F.when(is_stored | creates, F.col("_n")).otherwise(0)
        record = F.when(F.col("_is_record"), F.col("_top"))
        scan = scan.withColumns(
            {
                "_last": F.last(record, ignorenulls=True).over(whole),
                "_win": F.last(record, ignorenulls=True).over(upto),
                "_base": F.first(F.when(F.col("_is_base"), F.col("_top")), ignorenulls=True).over(upto),
                "_held": F.when(is_stored, F.sum(adds).over(whole)).otherwise(F.sum(adds).over(upto)),
            }
        )
        now = F.when(F.col(f"_win.{v}") > F.col(f"_base.{v}"), F.col("_win")).otherwise(F.col("_base"))
        after = F.when(F.col("_held") > 1, F.col("_win")).when(~now.eqNullSafe(F.col("_top")), now)
        new = F.when(F.col("_is_base") & (F.col(f"_last.{v}") > version), F.col("_last"))
        flags = [F.coalesce(c, F.lit(False)).alias(c) for c in ("_is_creation", "_is_update", "_is_record", "_fail_here", "_is_end", "_is_base")]
        at_failure = [F.when(F.col("_fail_here"), F.col(c)).alias(c) for c in ("_second", "_base_min", "_rm_prev")]
        return scan.select(k, "_bo", "_kind", "_top", "_n", "_held", *at_failure, *flags, new.alias("_new"), F.when(F.col("_is_end"), after).alias("_after"))

    def _timeline(self) -> DataFrame:
        """``_in_order``, written once; without ``keep_final`` only what concerns the batches."""
        if self._ordered is None:
            rows = self._in_order(self.keep_final)
            self._ordered = materialize(rows if self.keep_final else rows.filter("_kind > 0 OR _held > 1").drop("_new"), "replay-timeline")
        return self._ordered

    def scanned(self) -> DataFrame:
        """Events, one per key and batch, annotated with the settled failures."""
        return self._timeline().filter("_kind = 1").withColumn("_m1", F.col(f"_top.{self.version}"))

    # -- results ----------------------------------------------------------------

    def base_rows(self) -> DataFrame:
        """Rows each key starts from, with ``_from``: NULL for stored rows, the
        creation batch for inserted ones."""
        created = self._timeline().filter("_is_base AND _kind > 0").select(self.key, "_top.*", F.col("_bo").alias("_from"))
        stored = self.stored.withColumn("_from", F.lit(None).cast(self.source.schema["_bo"].dataType))
        return stored.select(*self.columns, "_from").unionByName(created.select(*self.columns, "_from"))

    def _apply_winner(self, winner: str) -> list:
        take = F.col(winner).isNotNull() & (F.col(f"{winner}.{self.version}") > F.col(self.version))
        return [
            F.col(c) if c == self.key else F.when(take, F.col(f"{winner}.{c}")).otherwise(F.col(c)).alias(c)
            for c in self.columns
        ]

    def final_rows(self) -> DataFrame:
        """The table after every batch."""
        return self.reached_rows().unionByName(self.stored_parts()[1])

    def reached_rows(self) -> DataFrame:
        """``final_rows`` without the stored rows that no batch can have reached."""
        k = self.key
        rows = self._timeline() if self.keep_final else self._in_order(final=True)
        final = rows.filter("_is_base").select(k, F.coalesce("_new", "_top").alias("_row")).select(k, "_row.*")
        return final.select(*self.columns)

    def rows_after_each(self) -> DataFrame:
        """For every key that a successful batch upserts or names, its stored rows right after that batch, with ``_bo``."""
        k, ends = self.key, self._timeline().filter("_is_end")
        single = ends.filter("_held = 1").select(k, "_bo", F.coalesce("_after", "_top").alias("_row")).select(k, "_bo", "_row.*")
        at = ends.filter("_held > 1").select(F.col(k).alias("_k"), F.col("_bo").alias("_at"), F.col("_after").alias("_win"))
        base = self._timeline().filter("_is_base AND _held > 1").select(k, "_top.*", F.col("_bo").alias("_from"))
        several = base.join(at, (F.col(k) == F.col("_k")) & (F.col("_from").isNull() | (F.col("_from") <= F.col("_at"))))
        return single.select(*self.columns, "_bo").unionByName(several.select(*self._apply_winner("_win"), F.col("_at").alias("_bo")))

    def rows_after(self, points: DataFrame) -> DataFrame:
        """The stored rows of each (key, ``_bo``) in ``points`` right after that
        batch, with ``_bo``; keys not stored by then give no rows."""
        k = self.key
        upd = self.scanned().filter("_is_record").select(k, "_bo", "_top", F.lit(0).alias("_kind"))
        pts = points.select(k, "_bo").distinct().select(k, "_bo", F.lit(None).cast(upd.schema["_top"].dataType).alias("_top"), F.lit(1).alias("_kind"))
        so_far = Window.partitionBy(k).orderBy("_bo", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        at = upd.unionByName(pts).withColumn("_win", F.last("_top", ignorenulls=True).over(so_far)).filter("_kind = 1").select(
            F.col(k).alias("_k"), F.col("_bo").alias("_at"), "_win"
        )
        base = self.base_rows()
        joined = base.join(
            at, (F.col(k) == F.col("_k")) & (F.col("_from").isNull() | (F.col("_from") <= F.col("_at")))
        )
        return joined.select(*self._apply_winner("_win"), F.col("_at").alias("_bo"))


class StagingReplay(KeyedReplay):
    """Staging after every landed batch: valid rows upserted, newer wins.

    ``batches`` holds the landed rows with ``batch_file`` and ``landed_at``.
    With ``newest_only`` a batch that repeats a claim id counts with the newest
    of its valid rows alone, so that no merge is ambiguous.
    """

    def __init__(self, stored: DataFrame, batches: DataFrame, max_rounds: int | None = None, newest_only: bool = False, keep_final: bool = False):
        self.batches = landing_order(batches)
        valid = incremental_rule_valid_rows(self.batches).select("_bo", *CLAIM_COLUMNS)
        if newest_only:
            newest = valid.groupBy("_bo", KEY).agg(F.max(F.struct(*CLAIM_VERSION_ORDER)).alias("_row"))
            valid = newest.select("_bo", KEY, "_row.*")
        named = self.batches.filter(~F.coalesce(passes_all(INCREMENTAL_RULES), F.lit(False))).select("_bo", KEY)
        super().__init__(stored, valid, CLAIM_COLUMNS, max_rounds=max_rounds, named=named, keep_final=keep_final)

    def final_staging(self) -> DataFrame:
        return self.final_rows()

    def ok_batches(self) -> DataFrame:
        """Landed rows of the batches whose staging merge succeeds."""
        return self.batches.join(self.failed_batches(), "_bo", "left_anti")


def replay_rejects(stored: DataFrame, ok_batches: DataFrame, null_safe: bool = False) -> DataFrame:
    """Quarantine after appending each successful batch's failing rows; see ``added_rejects``."""
    return stored.select(*REJECT_COLUMNS).unionByName(added_rejects(stored, ok_batches, null_safe).drop("_bo"))


def added_rejects(stored: DataFrame, ok_batches: DataFrame, null_safe: bool = False) -> DataFrame:
    """The failing rows that each successful batch adds to the quarantine, with
    ``_bo``, in landing order and without rows whose (claim_id, updated_at) is already
    stored.  With plain equality NULL parts never match, so such rows are
    always added; ``null_safe=True`` instead skips a row with a NULL part when
    an identical row is already stored, which makes re-applying idempotent.
    Rows of one batch never skip each other, so among batches sharing a key
    only the earliest one's rows are added."""
    rej = ok_batches.filter(fails_any(INCREMENTAL_RULES)).withColumn("error_reason", first_reason(INCREMENTAL_RULES))
    has_null = F.col(KEY).isNull() | F.col(VERSION).isNull()
    partial = rej.filter(has_null).select("_bo", *REJECT_COLUMNS)
    if null_safe:
        # A row with a NULL part is skipped when an identical row is stored -
        # by the table before the batches or by an earlier batch - so only
        # the earliest batch's copies of such a row are added.
        first_copy = partial.groupBy(*REJECT_COLUMNS).agg(F.min("_bo").alias("_first"))
        partial = _null_safe_join(partial, first_copy, REJECT_COLUMNS, "left_semi", also=("_bo", "_first"))
        partial = _null_safe_join(partial, stored.filter(has_null), REJECT_COLUMNS, "left_anti")
    complete = rej.filter(~has_null)
    first = complete.groupBy(KEY, VERSION).agg(F.min("_bo").alias("_bo"))
    earliest = complete.join(first, [KEY, VERSION, "_bo"], "left_semi")
    present = KeyBits(complete, KEY).split(stored.select(KEY, VERSION).filter(F.col(VERSION).isNotNull()))[0]
    return earliest.join(present, [KEY, VERSION], "left_anti").select("_bo", *REJECT_COLUMNS).unionByName(partial)


def open_rejects(rejects: DataFrame, staging: DataFrame) -> DataFrame:
    """Quarantined rows that no strictly newer staged version of their claim has corrected; superseded versions are left out.

    A claim's newest staged time answers the question for all its rejects.  Rows without an id or a
    time can't be corrected, so they are not joined, and many of them don't meet in one task.
    """
    failed = rejects.filter(~F.col("error_reason").eqNullSafe(F.lit(OLDER_DUPLICATE_RECORD)))
    complete = F.col(KEY).isNotNull() & F.col(VERSION).isNotNull()
    newest = staging.filter(complete).groupBy(F.col(KEY).alias("_k")).agg(F.max(VERSION).alias("_newest"))
    still = failed.filter(complete).join(newest, (F.col(KEY) == F.col("_k")) & (F.col("_newest") > F.col(VERSION)), "left_anti")
    return still.unionByName(failed.filter(~complete)).select(*REJECT_COLUMNS)


def _null_safe_join(
    left: DataFrame, right: DataFrame, cols: Sequence[str], how: str, also: tuple[str, str] | None = None
) -> DataFrame:
    """Join on NULL-safe equality of ``cols``; ``also`` = (left column, right
    column) adds one plain equality."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in right.columns])
    cond = None
    for c in cols:
        e = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = e if cond is None else cond & e
    if also is not None:
        cond = cond & (F.col(also[0]) == F.col(f"_r_{also[1]}"))
    return left.join(r, cond, how)


def mart_source(staging: StagingReplay, patients: DataFrame) -> DataFrame:
    """Per successful batch, the mart merge's source: staging rows right after
    the batch for every claim id the batch names (valid or not), joined to the
    staged roster on the exact member id; with ``_bo``."""
    members = patients.select("patient_id", "patient_name", "state")
    # Read several times, to find repeated claims: cut once.
    return materialize(salted_join(staging.rows_after_each(), members, "patient_id", "inner").select("_bo", *MART_COLUMNS), "replay-mart-source")


class MartReplay(KeyedReplay):
    """The claims mart after every landed batch whose staging merge succeeded.

    A batch whose mart merge is ambiguous (one mart row would take two source
    rows, e.g. a member with two roster versions) leaves the mart unchanged.
    """

    def __init__(self, mart: DataFrame, staging: StagingReplay, patients: DataFrame, max_rounds: int | None = None, keep_final: bool = False):
        self.staging = staging
        super().__init__(mart, mart_source(staging, patients), MART_COLUMNS, max_rounds=max_rounds, keep_final=keep_final)


# --- audit of a replay ------------------------------------------------------------

AUDIT_REPLAY_COLUMNS: tuple[str, ...] = (
    "batch_file",
    "landed_at",
    "run_status",
    "error_step",
    "raw_record_count",
    "valid_record_count",
    "rejected_record_count",
    "mart_record_count",
    "duplicate_claim_ids",
    "invalid_claim_status",
    "null_required_fields",
    "negative_claim_amount",
    "staging_claim_missing_from_mart",
)

_ROW_CHECKS = ("invalid_claim_status", "null_required_fields", "negative_claim_amount")
_ALL_CHECKS = ("duplicate_claim_ids", *_ROW_CHECKS, "staging_claim_missing_from_mart")


def running_totals(deltas: DataFrame, batches: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """For every batch (``_bo`` with ``landed_at``), the sum of ``value_cols``
    over all deltas of batches up to and including it.

    Two-level prefix sum: within each landing day, then across days, so no
    window ever holds all batches in one task.
    """
    per_batch = deltas.groupBy("_bo").agg(*[F.sum(c).alias(c) for c in value_cols])
    day = F.to_date(F.col("_bo.landed_at"))
    full = batches.select("_bo").distinct().join(per_batch, "_bo", "left").withColumn("_day", day)
    full = full.fillna(0, subset=list(value_cols))
    in_day = Window.partitionBy("_day").orderBy("_bo").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = full.select("_bo", "_day", *[F.sum(c).over(in_day).alias(c) for c in value_cols])
    day_totals = full.groupBy("_day").agg(*[F.sum(c).alias(c) for c in value_cols])
    before_day = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = day_totals.select(
        "_day", *[F.coalesce(F.sum(c).over(before_day), F.lit(0)).alias(f"_carry_{c}") for c in value_cols]
    )
    return within.join(carried, "_day").select(
        "_bo", *[(F.col(c) + F.col(f"_carry_{c}")).cast("long").alias(c) for c in value_cols]
    )


def replay_audit(
    staging: StagingReplay, mart: MartReplay, audit_counts: DataFrame, batch_list: DataFrame | None = None
) -> DataFrame:
    """One audited run per landed batch, as applying the batches in landing
    order would record it: status, failing step, batch counts and mart size on
    success, and the five quality-check counts for runs that reach the checks.

    ``audit_counts`` is ``batch_audit_counts`` of the landed rows;
    ``batch_list`` (``batch_file``, ``landed_at``) adds batches without rows,
    such as header-only files.  Every check count is its value after the full
    build plus a running sum of per-batch changes: new claim ids, stored rows
    superseded, claims entering the mart.
    """
    k, v = KEY, VERSION
    batches = staging.batches.select("_bo", "batch_file", "landed_at")
    if batch_list is not None:
        batches = batches.unionByName(landing_order(batch_list.select("batch_file", "landed_at")))
    batches = batches.distinct()
    s_ev = staging.scanned()
    m_ev = mart.scanned()
    s_create = s_ev.filter("_is_creation").select(k, "_bo", "_n")
    m_create = m_ev.filter("_is_creation").select(k, F.col("_bo").alias("_mbo"), F.col("_n").alias("_mn"))

    # Stored rows breaking a row-level check stop counting once superseded.
    stored = staging.stored
    flags = {
        "invalid_claim_status": ~F.coalesce(F.col("claim_status").isin(*ACCEPTED_STATUSES), F.lit(False)),
        "null_required_fields": F.col("claim_id").isNull()
        | F.col("patient_id").isNull()
        | F.col("claim_amount").isNull()
        | F.col("claim_date").isNull()
        | F.col(v).isNull(),
        "negative_claim_amount": F.coalesce(F.col("claim_amount") < 0, F.lit(False)),
    }
    bad = stored.select(*CLAIM_COLUMNS, *[e.cast("int").alias(c) for c, e in flags.items()])
    bad = bad.filter(" + ".join(_ROW_CHECKS) + " > 0").groupBy(*bad.columns).agg(F.count(F.lit(1)).alias("_mult"))
    upd = s_ev.filter("_is_update").select(F.col(k).alias("_k"), F.col("_bo").alias("_ubo"), "_m1")
    superseded = (
        bad.join(upd, (F.col(k) == F.col("_k")) & (F.col("_m1") > F.col(v)))
        .groupBy(*bad.columns)
        .agg(F.min("_ubo").alias("_bo"))
        .select("_bo", *[(-F.col(c) * F.col("_mult")).alias(c) for c in _ROW_CHECKS])
    )
    zero = {c: F.lit(0).cast("long") for c in _ALL_CHECKS + ("mart_rows",)}

    def delta(df: DataFrame, **vals) -> DataFrame:
        cols = {**zero, **vals}
        return df.select("_bo", *[cols[c].cast("long").alias(c) for c in (*_ALL_CHECKS, "mart_rows")])

    # Only claims that a batch may bring into the mart matter here.
    in_mart0 = mart.stored_parts()[0].select(k).distinct()
    s0_counts = staging.stored_parts()[0].groupBy(k).agg(F.count(F.lit(1)).alias("_n0")).join(in_mart0, k, "left_anti")
    deltas = (
        delta(s_create, duplicate_claim_ids=(F.col("_n") >= 2).cast("long"), staging_claim_missing_from_mart=F.col("_n"))
        .unionByName(delta(superseded, **{c: F.col(c) for c in _ROW_CHECKS}))
        .unionByName(
            delta(
                s_create.join(m_create, k).select(F.col("_mbo").alias("_bo"), "_n"),
                staging_claim_missing_from_mart=-F.col("_n"),
            )
        )
        .unionByName(
            delta(
                s0_counts.join(m_create, k).select(F.col("_mbo").alias("_bo"), "_n0"),
                staging_claim_missing_from_mart=-F.col("_n0"),
            )
        )
        .unionByName(delta(m_create.select(F.col("_mbo").alias("_bo"), "_mn"), mart_rows=F.col("_mn")))
    )
    totals = running_totals(deltas, batches, (*_ALL_CHECKS, "mart_rows"))

    # Values right after the full build: four scalars.
    per_key = stored.groupBy(k).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(e).alias(c) for c, e in flags.items()]
    )
    first = per_key.agg(
        F.count_if(F.col("_rows") > 1).cast("long").alias("duplicate_claim_ids"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in _ROW_CHECKS],
    ).first()
    base = {c: first[c] for c in ("duplicate_claim_ids", *_ROW_CHECKS)}
    base["staging_claim_missing_from_mart"] = dq_missing_from_mart(stored, mart.stored).first()[0]
    base["mart_rows"] = mart.stored.count()

    failed_stg = staging.failed_batches().select("_bo", F.lit(True).alias("_fs"))
    failed_mart = mart.failed_batches().select("_bo", F.lit(True).alias("_fm"))
    runs = (
        batches.join(totals, "_bo", "left")
        .join(failed_stg, "_bo", "left")
        .join(failed_mart, "_bo", "left")
        .join(audit_counts, "batch_file", "left")
    )
    reached = ~F.coalesce(F.col("_fs"), F.lit(False)) & ~F.coalesce(F.col("_fm"), F.lit(False))
    checks = {c: F.when(reached, F.lit(base[c]) + F.coalesce(F.col(c), F.lit(0))) for c in _ALL_CHECKS}
    any_fail = None
    for e in checks.values():
        any_fail = (e > 0) if any_fail is None else any_fail | (e > 0)
    step = (
        F.when(F.coalesce(F.col("_fs"), F.lit(False)), F.lit(A.VALID_CLAIMS_MERGE))
        .when(F.coalesce(F.col("_fm"), F.lit(False)), F.lit(A.MART_MERGE))
        .when(any_fail, F.lit(A.DATA_QUALITY_CHECKS))
    )
    ok = step.isNull()
    return runs.select(
        "batch_file",
        "landed_at",
        F.when(ok, F.lit(A.SUCCESS)).otherwise(F.lit(A.FAILED)).alias("run_status"),
        step.alias("error_step"),
        *[
            F.when(ok, F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c)
            for c in ("raw_record_count", "valid_record_count", "rejected_record_count")
        ],
        F.when(ok, F.lit(base["mart_rows"]) + F.coalesce(F.col("mart_rows"), F.lit(0))).cast("long").alias(
            "mart_record_count"
        ),
        *[checks[c].cast("long").alias(c) for c in _ALL_CHECKS],
    )


def table_sizes(staging: StagingReplay, mart: MartReplay, rejected: DataFrame, added: DataFrame, batches: DataFrame) -> DataFrame:
    """Rows of staging, quarantine and mart right after each of ``batches`` (``_bo``), as running sums of the rows added.

    ``rejected`` is the quarantine before the first batch, ``added`` the result of ``added_rejects``.
    """
    names = ("staged_rows", "quarantined_rows", "mart_rows")
    grown = (staging.scanned().filter("_is_creation").select("_bo", "_n"), added.select("_bo", F.lit(1).alias("_n")), mart.scanned().filter("_is_creation").select("_bo", "_n"))
    before = (staging.stored.count(), rejected.count(), mart.stored.count())
    parts = [df.select("_bo", *[(F.col("_n") if c == name else F.lit(0)).cast("long").alias(c) for c in names]) for name, df in zip(names, grown)]
    totals = running_totals(parts[0].unionByName(parts[1]).unionByName(parts[2]), batches, names)
    return totals.select("_bo", *[(F.col(c) + F.lit(n)).alias(c) for c, n in zip(names, before)])


def staging_changes(staging: StagingReplay) -> DataFrame:
    """Every staged row that a batch inserted or updated: ``_bo``, ``change_type``, the row after the change and ``_old``,
    a struct of its columns before it (NULL for inserts).

    A batch changes a claim's rows only if its newest version exceeds those of all batches before.  The rows that
    an earlier such batch had reached then hold its values, the others still those they began with.
    """
    by_key = Window.partitionBy(KEY).orderBy("_bo")
    records = staging.scanned().filter("_is_record")
    records = records.select(F.col(KEY).alias("_k"), "_bo", "_m1", "_top", F.lag("_top").over(by_key).alias("_before"))
    rows = staging.base_rows()
    payload = CLAIM_COLUMNS[1:]
    begun = F.struct(*[F.col(c) for c in payload])
    reached = F.coalesce(F.col(f"_before.{VERSION}") > F.col(VERSION), F.lit(False))
    old = F.when(reached, F.struct(*[F.col(f"_before.{c}") for c in payload])).otherwise(begun)
    updates = rows.join(records, (F.col(KEY) == F.col("_k")) & (F.col("_m1") > F.col(VERSION))).select(
        "_bo", F.lit("UPDATE").alias("change_type"), KEY, *[F.col(f"_top.{c}").alias(c) for c in payload], old.alias("_old")
    )
    inserts = rows.filter("_from IS NOT NULL").select(
        F.col("_from").alias("_bo"), F.lit("INSERT").alias("change_type"), *CLAIM_COLUMNS, F.lit(None).cast(updates.schema["_old"].dataType).alias("_old")
    )
    return inserts.unionByName(updates)


def reconcile_batches(staging: StagingReplay, mart: MartReplay, audit_counts: DataFrame) -> DataFrame:
    """Per batch, what became of each of its rows, and how many loaded ones the mart lacked right after it.

    ``audit_counts`` is ``batch_audit_counts`` of the landed rows.  An updating row counts once, however many
    staged rows took its values.
    """
    loaded = staging_changes(staging).select("_bo", "change_type", KEY, VERSION)
    updated = loaded.filter("change_type = 'UPDATE'").distinct()
    loaded = materialize(loaded.filter("change_type = 'INSERT'").unionByName(updated), "loaded-rows")
    in_mart = mart.rows_after(loaded.select(KEY, "_bo")).select("_bo", KEY, VERSION).distinct().withColumn("_there", F.lit(True))
    count = lambda kind: F.count_if(F.col("change_type") == kind)
    per_batch = loaded.join(in_mart, ["_bo", KEY, VERSION], "left").groupBy("_bo").agg(
        count("INSERT").alias("_ins"), count("UPDATE").alias("_upd"), F.count_if(F.col("_there").isNull()).alias("_missing")
    )
    refused = staging.failed_batches().select("_bo", F.lit(True).alias("_refused"))
    batches = staging.batches.select("_bo", "batch_file").distinct().join(per_batch, "_bo", "left").join(refused, "_bo", "left").join(audit_counts, "batch_file")
    raw, valid, rejected = (F.col(f"{c}_record_count") for c in ("raw", "valid", "rejected"))
    ins, upd = F.coalesce("_ins", F.lit(0)), F.coalesce("_upd", F.lit(0))
    parts = {"inserted_rows": ins, "updated_rows": upd, "stale_rows": valid - ins - upd, "rejected_rows": rejected, "unclassified_rows": raw - valid - rejected}
    return batches.select(
        "batch_file",
        raw.alias("raw_rows"),
        *[F.when(F.col("_refused"), 0).otherwise(n).cast("long").alias(c) for c, n in parts.items()],
        F.when(F.col("_refused"), raw).otherwise(0).cast("long").alias("refused_rows"),
        F.coalesce("_missing", F.lit(0)).cast("long").alias("missing_from_mart"),
    )


def merge_conflicts(replay: KeyedReplay) -> DataFrame:
    """Per failing batch, the keys whose stored row two or more of the batch's
    rows were newer than: key, the smallest stored version at that point, and
    the batch's two newest versions."""
    ev = replay.scanned().filter("_fail_here")
    cur = F.greatest(F.col("_base_min"), F.col("_rm_prev"))
    return ev.select(
        F.col("_bo.batch_file").alias("batch_file"),
        F.col("_bo.landed_at").alias("landed_at"),
        replay.key,
        cur.alias("stored_version"),
        F.col("_m1").alias("newest_version"),
        F.col("_second").alias("second_version"),
        F.col("_n").cast("long").alias("batch_rows"),
    )
