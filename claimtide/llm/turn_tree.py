"""Prefix tree of conversations, built over the whole cluster by van Emde Boas recursion.

A node of the tree is a sequence of first turns that conversations share.  It is
named by its depth and the smallest conv_id that begins with it.

* Down: conversations are cut at half of the greatest depth and the beginnings so cut are
  named.  The tree above the cut and the trees hanging from it are problems of half
  the depth, cut and named in turn, all of one size in one job, down to single turns.
* Up: once the trees of one size have their totals, those below each cut are grafted
  onto the node they hang from, which adds them to its ancestors above the cut.

With greatest depth d there are log2(d) jobs each way, and each handles at most one
row per turn.  Blocks of turns are compared by digests, so no job carries texts, and a
beginning that very many conversations share is a group that is added up before it is dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimtide.sources.tables import materialize

NO_IDS = hashlib.sha256(b"").hexdigest()


def _blocks(turns: DataFrame) -> list[DataFrame]:
    """Digests (conv_id, block, digest) of all whole blocks of 1, 2, 4, ... turns, until none is left."""
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    role, text = F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    turns = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role, text)
    digest = F.md5(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text").cast("binary"))
    block = (F.row_number().over(order) - 1).cast("long")
    levels = [materialize(turns.select("conv_id", block.alias("block"), digest.alias("digest"), F.octet_length("text").alias("n_bytes")), "tree-turns")]
    while not levels[-1].isEmpty():
        half = lambda side: F.max(F.when(F.col("block") % 2 == side, F.col("digest")))
        pairs = levels[-1].groupBy("conv_id", F.floor(F.col("block") / 2).alias("block")).agg(half(0).alias("a"), half(1).alias("b"))
        levels.append(materialize(pairs.where("b is not null").select("conv_id", "block", F.md5(F.concat("a", "b").cast("binary")).alias("digest")), "tree-blocks"))
    return levels[:-1]


def name_prefixes(turns: DataFrame, turnless: DataFrame | None = None) -> DataFrame:
    """Every prefix of every conversation: ``conv_id``, ``depth`` (from 0), ``node`` (smallest conv_id that begins so),
    ``n_bytes`` (of the last text) and ``whole`` (it is the whole conversation).

    ``turns`` has conv_id, turn, role and text; other columns are ignored, and so are rows without conv_id.
    Turns go by ``turn``, nulls first, equal ones by role and text; null roles and texts are empty.
    ``turnless`` (conv_id) names conversations that may have no turns.
    """
    levels = _blocks(turns)
    ids = turns.select("conv_id") if turnless is None else turns.select("conv_id").union(turnless.select("conv_id"))
    ids = ids.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    first = ids.agg(F.min("conv_id").alias("node"))
    named = [materialize(ids.crossJoin(F.broadcast(first)).select("conv_id", F.lit(0).cast("long").alias("depth"), "node"), "tree-root")]
    for k in reversed(range(len(levels))):
        size = 1 << k
        upper = levels[k].where("block % 2 = 0").select("conv_id", (F.col("block") * size).alias("depth"), "digest")
        known = named[0]
        for more in named[1:]:
            known = known.union(more)
        cut = materialize(upper.join(known, ["conv_id", "depth"]), "tree-cut")
        same = ["depth", "node", "digest"]
        # Written first, as a join that reads both sides from plain shuffles can split a beginning that very many share.
        names = materialize(cut.groupBy(*same).agg(F.min("conv_id").alias("name")), "tree-shared")
        named.append(materialize(cut.join(names, same).select("conv_id", (F.col("depth") + size).alias("depth"), F.col("name").alias("node")), "tree-names"))
    known = named[0]
    for more in named[1:]:
        known = known.union(more)
    if not levels:
        return known.select("*", F.lit(0).alias("n_bytes"), F.lit(True).alias("whole"))
    sizes = levels[0].select("conv_id", (F.col("block") + 1).alias("depth"), "n_bytes")
    lengths = levels[0].groupBy("conv_id").agg(F.count(F.lit(1)).alias("n_turns"))
    known = known.join(sizes, ["conv_id", "depth"], "left").join(lengths, "conv_id", "left")
    whole = F.col("depth") == F.coalesce("n_turns", F.lit(0))
    return materialize(known.select("conv_id", "depth", "node", F.coalesce("n_bytes", F.lit(0)).alias("n_bytes"), whole.alias("whole")), "tree-prefixes")


def prefix_tree(prefixes: DataFrame) -> DataFrame:
    """One row per node of the tree that ``name_prefixes`` describes.

    ``conv_id`` and ``depth`` name it, ``parent_conv_id`` its parent (null for the root).  ``n_convs`` conversations
    begin with it, ``n_children`` nodes continue it, ``n_leaves`` nodes in its subtree have no child, and
    ``saved_tokens`` counts the bytes that its subtree would save if each shared text were stored once.
    No conversations give no nodes.
    """
    own = prefixes.where("conv_id = node")
    counts = prefixes.groupBy(F.col("node").alias("conv_id"), "depth").agg(F.count(F.lit(1)).alias("n_convs"))
    above = prefixes.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent_conv_id"))
    nodes = own.select("conv_id", "depth", "n_bytes").join(counts, ["conv_id", "depth"]).join(above, ["conv_id", "depth"], "left")
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, ["conv_id", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    nodes = materialize(nodes, "tree-nodes")

    saved, leaf = (F.col("n_convs") - 1) * F.col("n_bytes"), (F.col("n_children") == 0).cast("long")
    totals = nodes.select("conv_id", "depth", "parent_conv_id", leaf.alias("n_leaves"), saved.alias("saved_tokens"))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    sums = [F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")]
    below = lambda t: t.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(*sums)
    size = 1
    while size < deepest:
        part = F.floor((F.col("depth") - 1) / size).alias("part")
        grafts = below(totals.where((F.col("depth") - 1) % (2 * size) == size)).select("conv_id", part, "n_leaves", "saved_tokens")
        ancestors = prefixes.where("depth > 0").select("conv_id", part, F.col("node"), "depth").join(grafts, ["conv_id", "part"])
        added = ancestors.select(F.col("node").alias("conv_id"), "depth", F.lit(None).cast("long").alias("parent_conv_id"), "n_leaves", "saved_tokens")
        grown = totals.union(added).groupBy("conv_id", "depth").agg(F.max("parent_conv_id").alias("parent_conv_id"), *sums)
        totals = materialize(grown, "tree-totals")
        size *= 2
    root = totals.where("depth = 0").union(below(totals.where("depth = 1")).select("conv_id", "depth", F.lit(None).cast("long"), "n_leaves", "saved_tokens"))
    totals = totals.where("depth > 0").select("conv_id", "depth", "n_leaves", "saved_tokens").union(root.groupBy("conv_id", "depth").agg(*sums))
    return nodes.drop("n_bytes").join(totals, ["conv_id", "depth"])


def ends_digests(prefixes: DataFrame) -> DataFrame:
    """For each node at which conversations end (conv_id, depth), ``ends_sha256``: the digest of their ids, ascending, joined by commas.

    The ids are read in order as a stream, so a node at which very many end needs no more memory than others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        done: list[tuple] = []
        for batch in batches:
            for conv_id, depth, member in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (conv_id, depth) == node:
                    digest.update(b",%d" % member)
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv_id, depth), hashlib.sha256(b"%d" % member)
            yield _rows(done)
            done = []
        if node:
            yield _rows([(*node, digest.hexdigest())])

    ends = prefixes.where("whole").select(F.col("node").alias("conv_id"), "depth", F.col("conv_id").alias("member"))
    ends = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "member")
    return ends.mapInArrow(run, "conv_id long, depth long, ends_sha256 string")


def _rows(done: list[tuple]) -> pa.RecordBatch:
    types = {"conv_id": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate(types.values())], list(types))
