"""k-means per group (for example per point file).

A group of up to ``WHOLE_ROWS`` points takes all its steps inside one task.
Larger groups are iterated as DataFrames, with the same starts and steps, and
their points never leave their partitions: each step joins the group's centroids
(k rows per group, pivoted to one wide row) to the points, picks the nearest
centroid with unrolled built-in expressions, and aggregates member sums with a
map-side partial aggregate.  Only the centroid table, a few numbers per group,
is rewritten each step, in the checkpoint folder, so lineage stays short.
"""

from __future__ import annotations

from functools import reduce
from hashlib import md5

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.whole_groups import WHOLE_ROWS, deal, split_by_size
from cairn.session import BROADCAST_ROW_LIMIT, cut, join_model, uniform

# Relative difference between two sums of the same numbers, added in different orders.
SUM_ROUNDING = 1e-12


def _pivot_centroids(centroids: DataFrame, group_cols: list[str], coords: list[str], k: int) -> DataFrame:
    aggs = [F.max(F.when(F.col("cluster") == i, F.col(c))).alias(f"_c{i}_{c}")
            for i in range(k) for c in coords]
    return centroids.groupBy(*group_cols).agg(*aggs)


def _distance(coords: list[str], i: int) -> Column:
    return F.sqrt(reduce(lambda a, b: a + b, [(F.col(c) - F.col(f"_c{i}_{c}")) * (F.col(c) - F.col(f"_c{i}_{c}"))
                                              for c in coords]))


class CentroidJoiner:
    """Attaches a group's centroids to its points; the broadcast choice is made once per run."""

    def __init__(self, points: DataFrame, group_cols: list[str], row_limit: int = BROADCAST_ROW_LIMIT):
        self.points = points
        self.group_cols = group_cols
        self.n_groups = points.select(*group_cols).distinct().count()
        self.broadcast = self.n_groups <= row_limit

    def attach(self, wide: DataFrame) -> DataFrame:
        side = F.broadcast(wide) if self.broadcast else wide
        return self.points.join(side, on=self.group_cols, how="inner")


def assign_nearest(joined: DataFrame, coords: list[str], k: int) -> DataFrame:
    """Add ``cluster`` (nearest centroid, lowest index on ties) and ``dist`` to points joined to wide centroids.

    Missing centroids (null) never win.
    """
    dcols = [f"_d{i}" for i in range(k)]
    with_d = joined.select("*", *[_distance(coords, i).alias(dcols[i]) for i in range(k)])
    best = F.least(*[F.col(d) for d in dcols]) if k > 1 else F.col(dcols[0])
    with_m = with_d.withColumn("dist", best)
    idx = F.when(F.col(dcols[0]) == F.col("dist"), F.lit(0))
    for i in range(1, k):
        idx = idx.when(F.col(dcols[i]) == F.col("dist"), F.lit(i))
    drop = dcols + [f"_c{i}_{c}" for i in range(k) for c in coords]
    return with_m.withColumn("cluster", idx.cast("int")).drop(*drop)


def lloyd_update(assigned: DataFrame, centroids: DataFrame, group_cols: list[str], coords: list[str]) -> DataFrame:
    """Move each centroid to its members' mean; an empty cluster keeps its centroid."""
    sums = assigned.groupBy(*group_cols, "cluster").agg(
        F.count(F.lit(1)).alias("size"), *[F.avg(c).alias(f"_m_{c}") for c in coords])
    return centroids.select(*group_cols, "cluster", *coords).join(
        sums, on=group_cols + ["cluster"], how="left").select(
        *group_cols, "cluster", F.coalesce("size", F.lit(0)).alias("size"),
        *[F.coalesce(F.col(f"_m_{c}"), F.col(c)).alias(c) for c in coords])


def _moved(new: Column, old: Column) -> Column:
    """Whether a mean changed by more than adding the same numbers in another order can change it."""
    return F.abs(new - old) > SUM_ROUNDING * F.greatest(F.abs(new), F.abs(old))


def run_lloyd(points: DataFrame, centroids: DataFrame, group_cols: list[str], coords: list[str], k: int,
              max_iter: int, until_stable: bool) -> DataFrame:
    """Lloyd iterations from ``centroids`` (group_cols, cluster, coords); returns the final centroids.

    With ``until_stable`` the loop ends once no label changes, which shows in
    centroids that move by no more than the rounding of their sums.
    """
    joiner = CentroidJoiner(points, group_cols)
    cents = cut(centroids.select(*group_cols, "cluster", *coords))
    for _ in range(max_iter):
        assigned = assign_nearest(joiner.attach(_pivot_centroids(cents, group_cols, coords, k)), coords, k)
        new = cut(lloyd_update(assigned, cents, group_cols, coords).select(*group_cols, "cluster", *coords))
        if until_stable:
            moved = new.alias("n").join(cents.alias("o"), on=group_cols + ["cluster"]).where(
                reduce(lambda a, b: a | b, [_moved(F.col(f"n.{c}"), F.col(f"o.{c}")) for c in coords])
            ).limit(1).count()
            cents = new
            if moved == 0:
                break
        else:
            cents = new
    return cents


def label_points(points: DataFrame, centroids: DataFrame, group_cols: list[str], coords: list[str], k: int) -> DataFrame:
    """Label each point with its nearest centroid; adds ``cluster`` and ``dist``."""
    joiner = CentroidJoiner(points, group_cols)
    return assign_nearest(joiner.attach(_pivot_centroids(centroids, group_cols, coords, k)), coords, k)


# ----------------------------------------------------------------------------- starts

def box_start(points: DataFrame, group_cols: list[str], coords: list[str], k: int, seed: int) -> DataFrame:
    """k centroids drawn uniformly inside each group's bounding box (seeded, value-determined)."""
    box = points.groupBy(*group_cols).agg(
        *[a for c in coords for a in (F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"))])
    ks = box.withColumn("cluster", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    return ks.select(*group_cols, "cluster", *[
        (F.col(f"_lo_{c}") + uniform(seed, *group_cols, "cluster", F.lit(c)) * (F.col(f"_hi_{c}") - F.col(f"_lo_{c}"))).alias(c)
        for c in coords])


def distinct_sample_start(points: DataFrame, group_cols: list[str], coords: list[str], k: int, seed: int) -> DataFrame:
    """k points with distinct coordinates per group, chosen by a seeded hash of their coordinates.

    The per-group top-k runs as a partial limit before the shuffle, so a hot
    group sends at most k rows per map partition.
    """
    from pyspark.sql import Window
    distinct = points.select(*group_cols, *coords).distinct()
    w = Window.partitionBy(*group_cols).orderBy(uniform(seed, *group_cols, *coords), *coords)
    return distinct.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).select(
        *group_cols, (F.col("_r") - 1).cast("int").alias("cluster"), *coords)


def plus_plus_start(points: DataFrame, group_cols: list[str], id_col: str, coords: list[str], k: int,
                    seed: int) -> DataFrame:
    """k-means++ seeding: the first centroid uniform, each next one with probability proportional to D^2.

    Each draw is one aggregate per group: the point minimising ``-ln(u) / D^2``
    (exponential race), with ``u`` a seeded hash of the point's id and the draw
    number.  Points already at a centroid (D = 0) are never drawn.
    """
    joiner = CentroidJoiner(points, group_cols)
    first = points.groupBy(*group_cols).agg(
        F.min_by(F.struct(*coords), uniform(seed, *group_cols, id_col, F.lit(0))).alias("_p"))
    chosen = cut(first.select(*group_cols, F.lit(0).alias("cluster"), *[F.col(f"_p.{c}").alias(c) for c in coords]))
    for s in range(1, k):
        wide = _pivot_centroids(chosen, group_cols, coords, s)
        joined = joiner.attach(wide)
        d2s = [reduce(lambda a, b: a + b, [(F.col(c) - F.col(f"_c{i}_{c}")) * (F.col(c) - F.col(f"_c{i}_{c}"))
                                            for c in coords]) for i in range(s)]
        d2 = F.least(*d2s) if s > 1 else d2s[0]
        key = F.when(d2 > 0, -F.log(uniform(seed, *group_cols, id_col, F.lit(s))) / d2)
        nxt = joined.groupBy(*group_cols).agg(F.min_by(F.struct(*coords), key).alias("_p")).where(
            F.col("_p").isNotNull())
        chosen = cut(chosen.unionByName(nxt.select(*group_cols, F.lit(s).alias("cluster"),
                                                   *[F.col(f"_p.{c}").alias(c) for c in coords])))
    return chosen


def within_sse(labelled: DataFrame, group_cols: list[str], coords: list[str]) -> DataFrame:
    """Sum over each group of squared distances from points to their own cluster's mean."""
    means = labelled.groupBy(*group_cols, "cluster").agg(*[F.avg(c).alias(f"_m_{c}") for c in coords])
    j = labelled.join(means, on=group_cols + ["cluster"])
    sq = reduce(lambda a, b: a + b, [(F.col(c) - F.col(f"_m_{c}")) * (F.col(c) - F.col(f"_m_{c}")) for c in coords])
    return j.groupBy(*group_cols).agg(F.sum(sq).alias("sse"))


# ----------------------------------------------------------------------------- groups held by one task

def _draws(*parts: object, ids: list[str] | None = None, last: object = None) -> np.ndarray:
    """What :func:`cairn.session.uniform` draws from ``parts``, each id and ``last``."""
    head = "|".join(map(str, parts))
    texts = [head] if ids is None else [f"{head}|{i}|{last}" for i in ids]
    # The first 13 hexadecimal digits of the digest.
    return (np.array([int.from_bytes(md5(t.encode()).digest()[:7], "big") >> 4 for t in texts], dtype=float) + 0.5) / 2.0 ** 52


def _squares(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, one row for each centroid; ``x`` has a row for each coordinate."""
    return reduce(np.add, [(c - m[:, None]) ** 2 for c, m in zip(x, centroids.T)])


def _plus_plus(x: np.ndarray, ids: list[str], name: tuple, k: int) -> np.ndarray:
    """The start of :func:`plus_plus_start` for one group."""
    chosen = x[:, [np.argmin(_draws(*name, ids=ids, last=0))]].T
    nearest = _squares(x, chosen)[0]
    for s in range(1, k):
        away = nearest > 0
        if not away.any():
            break
        race = np.full(len(away), np.inf)
        race[away] = -np.log(_draws(*name, ids=ids, last=s)[away]) / nearest[away]
        added = x[:, [np.argmin(race)]].T
        chosen = np.concatenate([chosen, added])
        nearest = np.minimum(nearest, _squares(x, added)[0])
    return chosen


def _means(x: np.ndarray, cluster: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Each cluster's mean; an empty cluster keeps its centroid."""
    sizes = np.bincount(cluster, minlength=len(centroids))
    sums = np.stack([np.bincount(cluster, c, len(centroids)) for c in x], axis=1)
    return np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)


def _lloyd(x: np.ndarray, centroids: np.ndarray, max_iter: int, until_stable: bool) -> tuple[np.ndarray, np.ndarray]:
    """The steps of :func:`run_lloyd` for one group; returns each point's cluster and its distance."""
    for _ in range(max_iter):
        new = _means(x, np.sqrt(_squares(x, centroids)).argmin(axis=0), centroids)
        moved = np.abs(new - centroids) > SUM_ROUNDING * np.maximum(np.abs(new), np.abs(centroids))
        centroids = new
        if until_stable and not moved.any():
            break
    distances = np.sqrt(_squares(x, centroids))
    return distances.argmin(axis=0).astype(np.int32), distances.min(axis=0)


def _in_tasks(points: DataFrame, group_cols: list[str], id_col: str, added: dict[str, Column], work, columns: str) -> DataFrame:
    """Apply ``work`` to each whole group; it also gets the group's name and the ids as text, as ``uniform`` writes them."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    dealt = deal(points, group_cols).select("*", F.concat_ws("|", *[text(c) for c in group_cols]).alias("_name"), text(id_col).alias("_id"),
                                            *[c.alias(n) for n, c in added.items()])

    extra = ["_name", "_id", *added]

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        return work(frame).drop(columns=extra)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in points.schema.fields)
    return dealt.groupBy(*group_cols).applyInPandas(run, f"{fields}, {columns}")


# ----------------------------------------------------------------------------- whole runs

def kmeans(points: DataFrame, group_cols: list[str], id_col: str, coords: list[str], k: int, start: str,
           seed: int = 42, max_iter: int = 100, until_stable: bool = True, whole_rows: int = WHOLE_ROWS) -> DataFrame:
    """k-means per group; returns the points with ``cluster`` (0..k-1) and ``dist``.

    ``start`` is ``box`` (uniform in the bounding box), ``sample`` (k distinct
    points) or ``plus_plus`` (k-means++ seeding).  Groups of more than
    ``whole_rows`` points are spread over tasks.
    """
    if start not in ("box", "sample", "plus_plus"):
        raise ValueError(f"unknown k-means start {start!r}")

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        x, name = frame[coords].to_numpy(dtype=float).T, frame["_name"].iloc[0]
        if start == "box":
            low, high = x.min(axis=1), x.max(axis=1)
            share = np.array([[_draws(seed, name, cluster, c)[0] for c in coords] for cluster in range(k)])
            first = low + share * (high - low)
        elif start == "sample":
            first = frame.drop_duplicates(coords).sort_values(["_draw", *coords])[coords].to_numpy(dtype=float)[:k]
        else:
            first = _plus_plus(x, frame["_id"].tolist(), (seed, name), k)
        cluster, dist = _lloyd(x, first, max_iter, until_stable)
        return frame.assign(cluster=cluster, dist=dist)

    small, large = split_by_size(points, group_cols, whole_rows)
    # Equal coordinates need equal texts, and a zero may have a sign.
    added = {"_draw": uniform(seed, *group_cols, *[F.col(c) + F.lit(0.0) for c in coords])} if start == "sample" else {}
    labelled = _in_tasks(small, group_cols, id_col, added, fit, "cluster int, dist double")
    if large is None:
        return labelled
    pts = large.persist()
    if start == "box":
        init = box_start(pts, group_cols, coords, k, seed)
    elif start == "sample":
        init = distinct_sample_start(pts, group_cols, coords, k, seed)
    else:
        init = plus_plus_start(pts, group_cols, id_col, coords, k, seed)
    final = run_lloyd(pts, init, group_cols, coords, k, max_iter, until_stable)
    return labelled.unionByName(label_points(pts, final, group_cols, coords, k))


def kmeans_restarts(points: DataFrame, group_cols: list[str], id_col: str, coords: list[str], k: int,
                    n_init: int = 10, seed: int = 42, max_iter: int = 300, whole_rows: int = WHOLE_ROWS) -> DataFrame:
    """``n_init`` k-means++ runs per group; keep the run with the least within-cluster SSE.

    Returns the points with ``cluster``, ``dist`` and the winning ``sse``.  Groups
    of more than ``whole_rows`` points are spread over tasks; all their runs iterate
    together (a ``run`` column joins the group key), so the restarts cost one pass
    per step, not one per run.
    """
    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        x, name, ids = frame[coords].to_numpy(dtype=float).T, frame["_name"].iloc[0], frame["_id"].tolist()
        best = None
        for run in range(n_init):
            cluster, dist = _lloyd(x, _plus_plus(x, ids, (seed, name, run), k), max_iter, True)
            means = _means(x, cluster, np.zeros((k, len(x))))
            sse = float(((x - means[cluster].T) ** 2).sum())
            if best is None or sse < best[0]:
                best = sse, cluster, dist
        return frame.assign(cluster=best[1], dist=best[2], sse=best[0])

    small, large = split_by_size(points, group_cols, whole_rows)
    kept = _in_tasks(small, group_cols, id_col, {}, fit, "cluster int, dist double, sse double")
    if large is None:
        return kept
    runs = large.withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(n_init - 1)))).persist()
    g = group_cols + ["run"]
    init = plus_plus_start(runs, g, id_col, coords, k, seed)
    final = run_lloyd(runs, init, g, coords, k, max_iter, until_stable=True)
    labelled = label_points(runs, final, g, coords, k).persist()
    sse = within_sse(labelled, g, coords)
    best = sse.groupBy(*group_cols).agg(F.min_by(F.struct("run", "sse"), F.struct("sse", "run")).alias("_b")).select(
        *group_cols, F.col("_b.run").alias("run"), F.col("_b.sse").alias("sse"))
    return kept.unionByName(join_model(labelled, best, on=g).drop("run"))
