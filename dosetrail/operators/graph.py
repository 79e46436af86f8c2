"""Connected components of an undirected graph given as an edge DataFrame.

Alternating large-star and small-star steps: each step points a node's neighbours at the
smallest node known in its neighbourhood, which shortens long chains by about half a time, so the
number of rounds grows with the logarithm of the longest chain. Every step is an aggregation and
a join on the node; no neighbourhood is ever gathered into one row. Each round is written to the
shared checkpoint folder, so lineage stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetrail.plans.storage import materialize


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) where component is the smallest node id of the node's component.

    Runs until nothing changes, however long the chains are. An edge from a node to itself keeps
    a lone node in the result; edges with a null end are ignored.
    """
    given = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a is not null and b is not null")
    given = materialize(given.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    stars, before = given.where("a != b"), None
    while True:
        mark = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark[0] == 0 or mark == before:
            break
        before = mark
        stars = materialize(_small_star(_large_star(stars)), "stars")
    roots = given.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return roots.join(stars.toDF("node", "root"), "node", "left").select(
        "node", F.coalesce("root", "node").alias("component")
    )


def _large_star(stars: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node of its neighbourhood."""
    both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = stars.groupBy("a").agg(F.min("b").alias("m"))
    moved = stars.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.toDF("a", "b")).distinct()
