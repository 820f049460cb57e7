"""Connected components of an undirected graph held as an edge DataFrame.

The alternating large-star / small-star method (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) converges in a logarithmic
number of rounds.  Every round is a grouped minimum and a join, so a node with
a very large neighbourhood is pre-aggregated on each map task.  Each round's
edges are checkpointed to the shared checkpoint folder, which keeps the plan
short and lets a lost executor recompute only the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.config import checkpoint_root


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    nbrs = _both_ways(edges)
    low = nbrs.groupBy("src").agg(F.min("dst").alias("_m"))
    low = low.select("src", F.least(F.col("src"), F.col("_m")).alias("_m"))
    out = nbrs.join(low, on="src").where(F.col("dst") > F.col("src"))
    return out.select(F.col("dst").alias("src"), F.col("_m").alias("dst")).where(F.col("src") != F.col("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    nbrs = _both_ways(edges).where(F.col("dst") <= F.col("src"))
    low = nbrs.groupBy("src").agg(F.min("dst").alias("_m"))
    out = nbrs.join(low, on="src")
    moved = out.select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    own = low.select("src", F.col("_m").alias("dst"))
    both = moved.unionByName(own)
    return both.where(F.col("src") != F.col("dst")).distinct()


def connected_components(spark: SparkSession, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node on an edge; the component is its smallest node.

    ``edges`` has string or numeric columns ``src`` and ``dst``.  Self loops and
    repeated edges are allowed.
    """
    checkpoint_root(spark)
    current = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).distinct()
    current = current.checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint()
        changed = nxt.join(current, on=["src", "dst"], how="left_anti").limit(1).count() > 0
        changed = changed or current.join(nxt, on=["src", "dst"], how="left_anti").limit(1).count() > 0
        current = nxt
        if not changed:
            break
    else:
        raise RuntimeError("connected components did not converge")
    nodes = _both_ways(current)
    return nodes.groupBy(F.col("src").alias("node")).agg(F.least(F.min("dst"), F.first("src")).alias("component"))
