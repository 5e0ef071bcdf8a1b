"""Connected components of an edge table by alternating large-star and small-star rounds.

The rounds (Kiveris et al., 2014) relabel every node to the smallest node of
its component in a logarithmic number of rounds, so long chains do not take
one round per hop.  Each round is a few joins and aggregates; the edge table is
rewritten to the checkpoint folder after every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import cut


def _large_star(e: DataFrame, g: list[str]) -> DataFrame:
    both = e.select(*g, "u", "v").unionByName(e.select(*g, F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy(*g, "u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return both.join(m, on=g + ["u"]).where(F.col("v") > F.col("u")).select(
        *g, F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(e: DataFrame, g: list[str]) -> DataFrame:
    oriented = e.select(*g, F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    m = oriented.groupBy(*g, "u").agg(F.min("v").alias("m"))
    moved = oriented.join(m, on=g + ["u"]).select(*g, F.col("v").alias("u"), F.col("m").alias("v")).where(
        F.col("u") != F.col("v"))
    own = m.select(*g, "u", F.col("m").alias("v"))
    return moved.unionByName(own).distinct()


def _is_star_forest(e: DataFrame, g: list[str]) -> bool:
    children = e.select(*g, F.col("u").alias("v"))
    parent_is_child = e.join(children, on=g + ["v"], how="left_semi").limit(1).count()
    if parent_is_child:
        return False
    two_parents = e.groupBy(*g, "u").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).limit(1).count()
    return two_parents == 0


def connected_components(nodes: DataFrame, edges: DataFrame, group_cols: list[str], node_col: str = "node") -> DataFrame:
    """Label each node with the smallest node of its component.

    ``nodes`` has ``group_cols + [node_col]``; ``edges`` has ``group_cols + [src, dst]``
    (undirected, self loops ignored).  Returns ``group_cols, node_col, component``.
    """
    g = group_cols
    e = cut(edges.where(F.col("src") != F.col("dst")).select(
        *g, F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct())
    while not _is_star_forest(e, g):
        e = cut(_small_star(_large_star(e, g), g))
    parent = e.select(*g, F.col("u").alias(node_col), F.col("v").alias("component"))
    return nodes.select(*g, node_col).join(parent, on=g + [node_col], how="left").select(
        *g, node_col, F.coalesce(F.col("component"), F.col(node_col)).alias("component"))
