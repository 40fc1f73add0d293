"""Connected components of an undirected graph held as an edge DataFrame.

Contracts the graph in rounds, after Bögeholz, Brand and Todor, "In-database
connected component analysis" (ICDE 2020).  In every round each node picks the
neighbour (or itself) with the smallest random rank, and all nodes that picked
the same one become one node of the next, smaller graph.  The expected number
of rounds grows with the logarithm of the graph, not with its diameter.

A hub with very many edges stays harmless: its pick is a combining minimum, and
the joins that relabel edges have a plain exchange on both sides, the shape
whose oversized partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators.lineage import save


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _picks(edges: DataFrame, round_no: int) -> DataFrame:
    """``node, pick``: the member of each node's closed neighbourhood with the smallest rank."""

    def ranked(column: str) -> F.Column:
        return F.struct(F.xxhash64(F.lit(round_no), F.col(column)).alias("rank"), F.col(column).alias("id"))

    best = _both_ways(edges).groupBy("src").agg(F.min(ranked("dst")).alias("best"))
    return best.select(F.col("src").alias("node"), F.least("best", ranked("src"))["id"].alias("pick"))


def _contract(edges: DataFrame, picks: DataFrame) -> DataFrame:
    """The edges between picks, without loops and repeats."""
    left = picks.select(F.col("node").alias("src"), F.col("pick").alias("_a"))
    right = picks.select(F.col("node").alias("dst"), F.col("pick").alias("_b"))
    return (
        edges.join(left, "src").join(right, "dst").where(F.col("_a") != F.col("_b"))
        .select(F.least("_a", "_b").alias("src"), F.greatest("_a", "_b").alias("dst")).distinct()
    )


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``node, component`` for every node of ``edges(src, dst)``.

    ``component`` is the smallest node of the node's connected component.
    Node values must be comparable (strings or integers).  A node that only
    has an edge to itself is its own component; edges with a null end are
    ignored.
    """
    given = save(edges.select("src", "dst").where("src is not null and dst is not null").distinct())
    current, rounds = given.where("src != dst"), []
    while not current.isEmpty():
        if len(rounds) == max_rounds:
            raise RuntimeError("connected components did not converge")
        rounds.append(save(_picks(current, len(rounds))))
        current = save(_contract(current, rounds[-1]))
    loops = given.where("src = dst").select(F.col("src").alias("node"))
    if not rounds:
        return loops.select("node", F.col("node").alias("component"))
    labels = rounds.pop()
    while rounds:
        later = labels.select(F.col("node").alias("pick"), F.col("pick").alias("_last"))
        labels = save(
            rounds.pop().join(later, "pick", "left")
            .select("node", F.coalesce("_last", "pick").alias("pick"))
        )
    smallest = labels.groupBy("pick").agg(F.min("node").alias("component"))
    found = labels.join(save(smallest), "pick").select("node", "component")
    alone = loops.join(labels, "node", "left_anti").select("node", F.col("node").alias("component"))
    return found.unionByName(alone)
