"""Connected components of a graph held as a DataFrame of edges, by repeated contraction.

In each round every node points to the neighbour (or itself) that comes first in
a fresh random order, and the edges are rewritten between the nodes pointed to.
A constant share of the nodes goes in each round, hubs included, so the rounds
grow with the logarithm of the longest chain.  Nothing is collected; each
round's tables are written once to shared storage, which also cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.sources.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b: long, undirected; nulls and loops are ignored) -> one row
    per node on an edge: ``id`` and ``component_id``, the smallest id reachable."""
    edges = materialize(edges.select("a", "b").where("a <> b").distinct(), "graph-edges")
    moves: list[DataFrame] = []
    while not edges.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.lit(len(moves)), c).alias("rank"), F.col(c).alias("id"))
        ends = F.array(F.struct(F.col("a").alias("id"), F.least(order("a"), order("b")).alias("to")), F.struct(F.col("b").alias("id"), F.least(order("a"), order("b")).alias("to")))
        move = materialize(edges.select(F.inline(ends)).groupBy("id").agg(F.min("to").alias("to")).select("id", F.col("to.id").alias("to")), "graph-moves")
        moves.append(move)
        edges = (
            edges.join(move.select(F.col("id").alias("a"), F.col("to").alias("a2")), "a")
            .join(move.select(F.col("id").alias("b"), F.col("to").alias("b2")), "b")
            .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
            .where("a <> b")
        )
        edges = materialize(edges.distinct(), "graph-edges")
    if not moves:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    found = moves[-1]
    for move in reversed(moves[:-1]):
        later = found.select(F.col("id").alias("to"), F.col("to").alias("later"))
        found = move.join(later, "to", "left").select("id", F.coalesce("later", "to").alias("to"))
    found = materialize(found, "graph-roots")
    smallest = materialize(found.groupBy("to").agg(F.min("id").alias("component_id")), "graph-names")
    return found.join(smallest, "to").select("id", "component_id")
