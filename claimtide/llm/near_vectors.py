"""Near-duplicate vectors: all pairs above a cosine, by dual traversal of cover trees.

On unit vectors a cosine threshold is a distance threshold.  The top of the tree, nets of
halving radii over a bounded sample, deals the vectors to cells; cells are cut
into blocks, and two blocks meet in a task only if their covering radii let any
pair come near enough.  A task continues the tree below each block, again with
halving radii, and descends both trees at once, dropping pairs of nodes by the same bound.
Leaves that remain are compared exactly, so no pair is missed.

The bound prunes what is clustered.  Vectors without structure, all about equally far
from each other, leave it nothing to prune: every two blocks meet, and the work
grows with the square of their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.llm.components import connected_components
from claimtide.sources.tables import materialize

#: Vectors that the top of the tree is built on, and its cells, at most.
SAMPLE, CELLS = 2048, 256

#: Vectors of a block, and of a leaf that isn't split further.
SMALL_BLOCK, LARGE_BLOCK, LEAF = 1024, 8192, 256


@dataclass
class Node:
    """A ball around a point that covers the points ``rows``."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def net(points: np.ndarray, radius: float, most: int) -> list[np.ndarray] | None:
    """Centres farther than ``radius`` apart, each first in the points it covers; None if there are over ``most``."""
    left, out = np.arange(len(points)), []
    while len(left):
        if len(out) == most:
            return None
        near = distances(points[left], points[left[:1]])[:, 0] <= radius
        near[0] = True
        out.append(left[near])
        left = left[~near]
    return out


def grow(points: np.ndarray, rows: np.ndarray, level: float) -> Node:
    """The cover tree over ``rows``; a node whose halved net would hardly gather points stays a leaf."""
    centre = points[rows[0]]
    node = Node(centre, float(distances(points[rows], centre[None])[:, 0].max()), rows)
    while len(rows) > LEAF and level > 1e-3:
        level /= 2
        parts = net(points[rows], level, len(rows) // 16)
        if parts is None:
            break
        if len(parts) > 1:
            node.children = [grow(points, rows[p], level) for p in parts]
            break
    return node


def near_pairs(points: np.ndarray, a: Node, b: Node, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``a`` and ``b`` whose cosine is at least ``cosine``; below one node, each pair once."""
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-6
    todo = [(a, b)]
    while todo:
        a, b = todo.pop()
        if a is not b and distances(a.centre[None], b.centre[None])[0, 0] > a.radius + b.radius + reach:
            continue
        if a is b and a.children:
            todo += [(x, y) for i, x in enumerate(a.children) for y in a.children[i:]]
        elif a.children and (a.radius >= b.radius or not b.children):
            todo += [(x, b) for x in a.children]
        elif b.children:
            todo += [(a, x) for x in b.children]
        else:
            for at in range(0, len(a.rows), 1024):
                i, j = np.nonzero(points[a.rows[at : at + 1024]] @ points[b.rows].T >= cosine)
                i = i + at
                if a is b:
                    i, j = i[i < j], j[i < j]
                if len(i):
                    yield a.rows[i], b.rows[j]


def _unit(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of the usable rows of a list column, and which rows these are."""
    lists = [np.array(x, float) if x is not None else np.zeros(0) for x in column.to_pylist()]
    width = max(map(len, lists), default=0)
    good = np.array([len(x) == width > 0 and bool(np.isfinite(x).all()) and bool(x.any()) for x in lists], bool)
    points = np.array([x for x, g in zip(lists, good, strict=True) if g]).reshape(int(good.sum()), width)
    if len(points):
        points = points / np.abs(points).max(axis=1, keepdims=True)
        points /= np.linalg.norm(points, axis=1, keepdims=True)
    return points, good


def _block_links(cosine: float):
    def run(block: pa.Table) -> pa.Table:
        ids, side = block.column("vec_id").to_numpy(), block.column("side").to_numpy()
        points = np.frombuffer(b"".join(block.column("unit").to_pylist()), float).reshape(len(ids), -1)
        trees = [grow(points, np.flatnonzero(side == s), 2.0) for s in np.unique(side)]
        pairs = list(near_pairs(points, trees[0], trees[-1], cosine)) if len(trees) == 2 or block.column("alone")[0].as_py() else []
        i, j = (np.concatenate([p[k] for p in pairs] or [np.zeros(0, int)]) for k in (0, 1))
        links = np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
        root, before = np.arange(len(ids)), None
        while before is None or (root != before).any():
            before, low = root.copy(), np.minimum(root[i], root[j])
            np.minimum.at(root, i, low)
            np.minimum.at(root, j, low)
            root = root[root]
        found = np.flatnonzero(links)
        return pa.table({"vec_id": ids[found], "links": links[found], "root": ids[root[found]]})

    return run


def _links(usable: DataFrame, cosine: float) -> DataFrame:
    """Links found between vectors of one length, added up by block: ``vec_id``, ``links`` and ``root``, a linked vec_id."""
    sample, _ = _unit(pa.array([r.embedding for r in usable.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).collect()], pa.list_(pa.float64())))
    level, centres = 2.0, sample[:1]
    while len(sample) and level > 0.5 and (parts := net(sample, level / 2, CELLS)) is not None:
        level, centres = level / 2, sample[[p[0] for p in parts]]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, good = _unit(batch.column("embedding"))
            if len(points):
                away = distances(points, centres)
                cell = away.argmin(axis=1)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id").filter(pa.array(good)), pa.array(cell), pa.array(away[np.arange(len(cell)), cell]), pa.array([p.tobytes() for p in points], pa.binary())], ["vec_id", "cell", "away", "unit"])

    dealt = materialize(usable.mapInArrow(deal, "vec_id long, cell long, away double, unit binary"), "vector-cells")
    cells = {r.cell: r for r in dealt.groupBy("cell").agg(F.max("away").alias("radius"), F.count("*").alias("size")).collect()}
    block = min(max(SMALL_BLOCK, sum(c["size"] for c in cells.values()) // 16), LARGE_BLOCK)
    blocks = {k: -(-c["size"] // block) for k, c in cells.items()}
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-6
    apart = distances(centres, centres) if cells else np.zeros((0, 0))
    meets = [(k, blocks[k], [(j, blocks[j]) for j in cells if apart[k, j] <= cells[k].radius + cells[j].radius + reach]) for k in cells]
    plan = dealt.sparkSession.createDataFrame(meets, "cell long, blocks int, partners array<struct<cell:long,blocks:int>>")

    own = dealt.join(F.broadcast(plan), "cell").withColumn("own", F.struct("cell", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int").alias("block")))
    other = F.flatten(F.transform("partners", lambda p: F.transform(F.sequence(F.lit(0), p["blocks"] - 1), lambda b: F.struct(p["cell"].alias("cell"), b.alias("block")))))
    met = own.select("vec_id", "unit", "own", F.explode(other).alias("other"))
    met = met.select("vec_id", "unit", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), (F.col("own") > F.col("other")).cast("int").alias("side"), (F.col("own") == F.col("other")).alias("alone"))
    return materialize(met.groupBy("low", "high").applyInArrow(_block_links(cosine), "vec_id long, links long, root long"), "vector-links")


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link the rows of ``vectors`` (vec_id, embedding; other columns are ignored) with a cosine of at least ``cosine``.

    One row per row: ``vec_id``, ``n_links`` (others linked directly), ``component_id``
    (smallest vec_id reachable) and ``kept`` (the row stands for its component).
    Vectors are compared with those of their length.  Null, empty, zero and not finite ones
    link with nothing.  Rows that repeat a vec_id are vectors of their own in
    ``n_links``; rows without a vec_id come back alone.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    # One search for each length, that is for each model that vectors come from.
    lengths = vectors.where("vec_id is not null").groupBy(F.size("embedding").alias("n")).count().where("n > 0 and count > 1").orderBy("n").collect()
    found = vectors.sparkSession.createDataFrame([], "vec_id long, links long, root long")
    for length in lengths:
        found = found.union(_links(vectors.where((F.size("embedding") == length.n) & F.col("vec_id").isNotNull()), cosine))

    named = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "vec_id")
    counted = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    out = vectors.select("vec_id").join(counted, "vec_id", "left").join(named, "vec_id", "left")
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
