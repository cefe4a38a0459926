"""Connected components of a link table, in alternating star steps.

Each round points every node at the smallest node it can see, first across
its larger neighbours and then across its smaller ones, which halves the
depth of every component. Rounds go on until no link changes. Links live in
staged tables; neither links nor components pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstats.llm.staging import read_staged, remove_staged, write_staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the link table ``a, b``.

    The component is the smallest node reachable. Links with a null end or
    from a node to itself are ignored; repeated links change nothing.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    like = edges.where("u > v").distinct()
    path = write_staged(like, "links")
    edges, mark = read_staged(like, path), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == mark:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        mark, previous = state, path
        path = write_staged(_small_star(_large_star(edges)), "links")
        edges = read_staged(like, path)
        remove_staged(spark, previous)


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = both.where("v > u").join(least, "u")
    return joined.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    lower = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return lower.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
