"""Connected components of a graph held in DataFrames.

Edges are rewired towards ever smaller nodes until every component is a star
around its smallest node: neighbours above a node are linked to the node's
smallest neighbour, then those below it. The number of rounds grows with the
logarithm of the component size; edges never leave the executors. Every round
is written to the shared folder, so a lost executor only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback.plans.storage import checkpointed


def _relink(pairs: DataFrame) -> DataFrame:
    """For rows (u, v): the smallest of u and its v, linked to each v and u."""
    lowest = pairs.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    return pairs.join(lowest, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    linked = _relink(both.toDF("u", "v")).where("v > u")
    return linked.select(F.col("v").alias("u"), F.col("low").alias("v")).where("u > v").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    linked = _relink(edges)
    ends = F.explode(F.array("u", "v"))
    return linked.select(ends.alias("u"), F.col("low").alias("v")).where("u > v").distinct()


def smallest_reachable(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that an edge (``a``, ``b``) touches:
    the smallest node reachable from it. Repeated edges and loops are allowed;
    nodes that only have loops are left out; no edges give an empty result."""
    current = checkpointed(
        spark,
        edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(),
        "components",
    )
    before = None
    while True:
        # A star is stable: its edges and their sum no longer change.
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        current = checkpointed(spark, _small_star(_large_star(current)), "components")
    members = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.union(current.select("v", "v").distinct())
