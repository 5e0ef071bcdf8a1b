"""DBSCAN per group, independent of row order and partitioning."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators.components import connected_components
from cairn.operators.neighbors import radius_pairs
from cairn.operators.whole_groups import WHOLE_ROWS, deal, split_by_size

# Points whose distances to all others of their group are worked out together.
_STEP_ROWS = 256


def density_clusters(x: np.ndarray, ids: np.ndarray, eps: float, min_pts: int, inclusive: bool, first_cluster: int) -> np.ndarray:
    """The clusters of one group's points; ``x`` has a row for each coordinate and is in the order of ``ids``."""
    n = x.shape[1]
    near = np.empty((n, n), bool)
    for at in range(0, n, _STEP_ROWS):
        distances = np.sqrt(sum((c[at:at + _STEP_ROWS, None] - c) ** 2 for c in x))
        near[at:at + _STEP_ROWS] = distances <= eps if inclusive else distances < eps
    _, place = np.unique(ids, return_inverse=True)
    core = np.bincount(place, near.sum(axis=1))[place] >= min_pts
    cluster, found = np.full(n, -1, np.int32), np.zeros(n, bool)
    number = first_cluster
    for i in np.flatnonzero(core):
        if found[i]:
            continue
        # Clusters are found by their lowest core, so the first to reach a border point is the smallest.
        reached = np.array([i])
        while len(reached):
            new = near[reached].any(axis=0) & ~found
            found |= new
            cluster[new] = number
            reached = np.flatnonzero(new & core)
        number += 1
    return cluster


def dbscan(points: DataFrame, group_cols: list[str], id_col: str, coords: list[str], eps: float, min_pts: int,
           inclusive: bool = True, first_cluster: int = 1, whole_rows: int = WHOLE_ROWS) -> DataFrame:
    """Density clusters; adds ``cluster`` to every point.

    A point's neighbours are the points within ``eps`` (``<=`` when
    ``inclusive``, else ``<``), itself included; it is a core point with at least
    ``min_pts`` neighbours.  Cores that are neighbours share a cluster,
    transitively.  Clusters are numbered from ``first_cluster`` within each
    group in order of their lowest core id.  A non-core point with a core
    neighbour takes the smallest such cluster number; the rest are noise, -1.
    Each group of up to ``whole_rows`` points is clustered in one task; the near
    pairs of larger ones are a table.
    """
    def label(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(id_col)
        return frame.assign(cluster=density_clusters(frame[coords].to_numpy(dtype=float).T, frame[id_col].to_numpy(), eps, min_pts, inclusive, first_cluster))

    small, large = split_by_size(points, group_cols, whole_rows)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in points.schema.fields)
    labelled = deal(small, group_cols).groupBy(*group_cols).applyInPandas(label, f"{fields}, cluster int")
    if large is None:
        return labelled
    return labelled.unionByName(_spread_dbscan(large, group_cols, id_col, coords, eps, min_pts, inclusive, first_cluster))


def _spread_dbscan(points: DataFrame, g: list[str], id_col: str, coords: list[str], eps: float, min_pts: int,
                   inclusive: bool, first_cluster: int) -> DataFrame:
    """The same clusters from a table of near pairs, for groups of any size."""
    pairs = radius_pairs(points, g, id_col, coords, eps, inclusive).persist()
    degree = pairs.groupBy(*g, "src").agg(F.count(F.lit(1)).alias("_deg"))
    cores = degree.where(F.col("_deg") >= min_pts).select(*g, F.col("src").alias("node")).persist()
    core_edges = pairs.join(cores.withColumnRenamed("node", "src"), on=g + ["src"], how="left_semi").join(
        cores.withColumnRenamed("node", "dst"), on=g + ["dst"], how="left_semi").select(*g, "src", "dst")
    comp = connected_components(cores, core_edges, g)
    numbers = comp.select(*g, "component").distinct().withColumn(
        "_num", (F.dense_rank().over(Window.partitionBy(*g).orderBy("component")) + (first_cluster - 1)).cast("int"))
    core_label = comp.join(numbers, on=g + ["component"]).select(*g, F.col("node").alias("src"), "_num")
    border = pairs.join(cores.withColumnRenamed("node", "src"), on=g + ["src"], how="left_anti").join(
        core_label.withColumnRenamed("src", "dst"), on=g + ["dst"]).groupBy(*g, "src").agg(F.min("_num").alias("_b"))
    labels = core_label.join(border, on=g + ["src"], how="full").select(
        *g, F.col("src").alias(id_col), F.coalesce("_num", "_b").alias("_lab"))
    return points.join(labels, on=g + [id_col], how="left").withColumn(
        "cluster", F.coalesce(F.col("_lab"), F.lit(-1)).cast("int")).drop("_lab")
