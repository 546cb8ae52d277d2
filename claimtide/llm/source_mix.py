"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a target in words.  As many whole passes over the source as
fit into it are taken first; the rest is a sample after Efraimidis and Spirakis:
each document draws an exponential key divided by its quality weight, and the
documents with the smallest keys are taken while their sizes fit into the rest.
A few documents are then added or dropped, each time the one that brings the source
nearest to its target, so that small sources meet theirs too.  Keys are hashes of ids, so reruns agree.

A source is sorted in slices of the key range, whose sizes are summed first, so
that a source that holds much of the corpus is sorted by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtide.sources.tables import materialize

#: Signs that running text seldom has.
DEBRIS = "#$%&*|<>{}[]=~^\\_@"

#: Documents sorted together, on average.
SLICE_ROWS = 10_000

#: Documents added to or dropped from a source's sample to meet its target, at most.
CORRECTIONS = 3


def text_weight() -> Column:
    """Quality weight of ``text`` from 0.05 to 1: the share of characters other than debris, squared."""
    clean = F.length(F.translate("text", DEBRIS, "")) / F.greatest(F.length("text"), F.lit(1))
    return F.greatest(F.coalesce(clean * clean, F.lit(1.0)), F.lit(0.05))


def word_count() -> Column:
    """Runs of characters other than space and the controls 0x09-0x0D in ``text``; null counts as empty."""
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Targets for ``sizes`` (source, source_size: one row per source).

    Sources take ``weights`` in turn, by code point with null last, and split
    ``share`` times all sizes by them.  None gets over ``most`` times its size;
    what that frees is shared among the others by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int")))
    # Sources reach their limit in the order of limit / weight: those before the first that does not, get the limit.
    limit = F.col("source_size") * most
    after = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = after.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(Window.partitionBy()) * share
    level = (total - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))) / F.sum("weight").over(after.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    leveled = weighed.withColumn("level", level).withColumn("free", F.col("level") * F.col("weight") < limit)
    # Later levels are lower, as they count limits that are not reached.
    shared = F.max(F.when(F.col("free"), F.col("level"))).over(Window.partitionBy())
    return leveled.select("source", "source_size", F.least(limit, F.coalesce(shared * F.col("weight"), limit)).alias("target"))


def _corrections(placed: DataFrame) -> DataFrame:
    """Per source (as ``of``), the ``names`` of documents to add to or drop from its sample, picked one by one."""
    free = F.max("target") - F.sum(F.col("size") * F.col("times"))
    picked = placed.groupBy(F.col("source").alias("of")).agg(free.alias("free"), F.array().cast("array<bigint>").alias("names"))
    change = F.when(F.col("sampled"), -F.col("size")).otherwise(F.col("size"))
    for _ in range(CORRECTIONS):
        picked = materialize(picked, "mix-corrections")
        left = placed.join(picked, F.col("source").eqNullSafe(F.col("of"))).where(~F.array_contains("names", F.col("name")))
        off = F.abs(F.col("free") - change)
        best = left.where(off < F.abs("free")).groupBy(F.col("of").alias("best_of")).agg(F.min(F.struct(off.alias("off"), "key", "name", change.alias("change"))).alias("best"))
        picked = picked.join(best, F.col("of").eqNullSafe(F.col("best_of")), "left")
        names = F.when(F.col("best").isNull(), F.col("names")).otherwise(F.array_append("names", F.col("best.name")))
        picked = picked.select("of", (F.col("free") - F.coalesce("best.change", F.lit(0))).alias("free"), names.alias("names"))
    return picked.select("of", "names")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 0, quality: Column | None = None
) -> DataFrame:
    """Decide how often the mix takes each document of ``docs`` (doc_id, text, source; other columns are ignored).

    ``quality`` weighs documents, for example by a learned score in a column of ``docs``; values that are
    null, not a number or below 0.05 count as 0.05.  By default it is ``text_weight``.

    One row per row of ``docs``: ``doc_id``, ``text_id`` (a hash of the text), ``source``, ``size`` in words,
    ``source_size``, ``target`` (words, of its source), ``times`` the document is taken and
    ``taken`` = size * times.  Null sources are one source.
    Documents without words are taken in whole passes and samples alike and count for nothing.
    """
    weight = text_weight() if quality is None else F.greatest(F.coalesce(F.nanvl(quality.cast("double"), F.lit(0.05)), F.lit(0.05)), F.lit(0.05))
    sized = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "source", word_count().alias("size"), weight.alias("quality"))
    sized = materialize(sized, "mix-sizes")
    targets = materialize(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most), "mix-targets")
    slices = max(64, sized.count() // SLICE_ROWS)

    even = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    drawn = sized.withColumn("key", -F.log(even) / F.col("quality"))
    drawn = drawn.withColumn("slice", F.floor((1 - F.exp(-F.col("key"))) * slices).cast("long"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = drawn.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    sums = sums.select("source", "slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("earlier"))
    sums = materialize(sums.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of"), "mix-slices")

    inside = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size", "text_id").rowsBetween(Window.unboundedPreceding, -1)
    drawn = drawn.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    sums = sums.withColumnsRenamed({"source": "of", "slice": "part"})
    placed = drawn.join(sums, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part")))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    rest = F.col("target") - passes * F.col("source_size")
    sampled = (F.col("earlier") + F.col("inside") + F.col("size") <= rest) & (rest > 0)
    placed = placed.select("doc_id", "text_id", "source", "size", "source_size", "target", "key", F.xxhash64("doc_id", "text_id").alias("name"), sampled.alias("sampled"), (passes + sampled.cast("int")).cast("int").alias("times"))
    placed = materialize(placed, "mix-samples")

    corrected = placed.join(materialize(_corrections(placed), "mix-corrections"), F.col("source").eqNullSafe(F.col("of")))
    correction = F.when(~F.array_contains("names", F.col("name")), 0).when(F.col("sampled"), -1).otherwise(1)
    times = F.col("times") + correction
    return corrected.select("doc_id", "text_id", "source", "size", "source_size", "target", times.alias("times"), (F.col("size") * times).cast("long").alias("taken"))
