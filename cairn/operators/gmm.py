"""Full-covariance Gaussian mixtures in two dimensions, one for each group of points, fitted by EM.

The points are packed once into chunks of some thousand.  A group that fits into
one chunk goes through all its rounds in the task that holds it.  For the others, a
round joins each group's mixture to its chunks; a task weighs a whole chunk at a time
and hands on six sums for each component, which are added up for each group.  So a round
moves a few numbers for each chunk, a large group is spread over many tasks, and a group
that has settled takes no further part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators.whole_groups import deal
from cairn.session import BROADCAST_ROW_LIMIT, scratch_path, uniform

RIDGE = 1e-6
CHUNK_POINTS = 8192
# Rounds in one plan, after which the mixtures are written and those that have settled leave.
_ROUNDS_A_WRITE = 10
# Weight, mean and covariance of a component.
_PARTS = ("weight", "mean_x", "mean_y", "cov_xx", "cov_xy", "cov_yy")


def _written(rows: DataFrame, name: str) -> DataFrame:
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def pack_points(points: DataFrame, group: str, id_column: str) -> DataFrame:
    """``group``, its number of ``chunks``, and the arrays ``id``, ``x`` and ``y`` of at most about ``CHUNK_POINTS`` of its points in each row."""
    sizes = points.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / CHUNK_POINTS).alias("_chunks"))
    chunk = F.pmod(F.xxhash64(id_column), F.col("_chunks"))
    packed = points.join(sizes, group).groupBy(group, F.col("_chunks").alias("chunks"), chunk.alias("_chunk")).agg(
        F.collect_list(F.struct(F.col(id_column).alias("id"), "x", "y")).alias("p"))
    return packed.select(group, "chunks", "p.id", "p.x", "p.y")


def start_mixtures(points: DataFrame, group: str, k: int, order: list[Column]) -> DataFrame:
    """``group`` and ``mixture``: equal weights, the first ``k`` distinct points by ``order`` as means, the sample covariance.

    ``order`` may use ``x``, ``y`` and ``id``, the least id of a point.  A group with fewer distinct points has no mixture.
    """
    spread = points.groupBy(group).agg(*[F.coalesce(c, F.lit(0.0)).alias(n) for n, c in (
        ("xx", F.var_samp("x")), ("xy", F.covar_samp("x", "y")), ("yy", F.var_samp("y")))])
    distinct = points.groupBy(group, "x", "y").agg(F.min("id").alias("id"))
    ranked = distinct.withColumn("place", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col("place") <= k)
    means = ranked.groupBy(group).agg(F.array_sort(F.collect_list(F.struct("place", "x", "y"))).alias("means")).where(F.size("means") == k)
    component = lambda m: F.array(F.lit(1.0 / k), m["x"], m["y"], F.col("xx") + RIDGE, F.col("xy"), F.col("yy") + RIDGE)
    return means.join(spread, group).select(group, F.flatten(F.transform("means", component)).alias("mixture"))


def log_densities(x: np.ndarray, y: np.ndarray, mixture: np.ndarray) -> np.ndarray:
    """The logarithm of each component's weight times its density, one row for each component."""
    weight, mx, my, xx, xy, yy = mixture.T[:, :, None]
    det = xx * yy - xy * xy
    dx, dy = x - mx, y - my
    with np.errstate(divide="ignore"):
        return np.log(weight) - np.log(2 * np.pi) - 0.5 * np.log(det) - 0.5 * (dx * dx * yy - 2 * dx * dy * xy + dy * dy * xx) / det


def weigh_points(x: np.ndarray, y: np.ndarray, mixture: np.ndarray) -> tuple[np.ndarray, float]:
    """Each component's share of the points and its weighted first and second moments about its mean; the log-likelihood."""
    logs = log_densities(x, y, mixture)
    top = logs.max(axis=0)
    shares = np.exp(logs - top)
    total = shares.sum(axis=0)
    shares /= total
    dx, dy = x - mixture[:, 1:2], y - mixture[:, 2:3]
    sx, sy = shares * dx, shares * dy
    return np.stack([m.sum(axis=1) for m in (shares, sx, sy, sx * dx, sx * dy, sy * dy)], axis=1), float((top + np.log(total)).sum())


def move_mixture(mixture: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The mixture that fits the sums best; a component without any point stays where it is."""
    n = sums[:, 0]
    weight = n / n.sum()
    _, x, y, xx, xy, yy = (sums / np.maximum(n, 1e-300)[:, None]).T
    moved = np.stack([weight, mixture[:, 1] + x, mixture[:, 2] + y, xx - x * x + RIDGE, xy - x * y, yy - y * y + RIDGE], axis=1)
    return np.where(n[:, None] > 1e-290, moved, np.concatenate([weight[:, None], mixture[:, 1:]], axis=1))


def settle(x: np.ndarray, y: np.ndarray, mixture: np.ndarray, most_rounds: int, tolerance: float) -> tuple[np.ndarray, int, float]:
    """All rounds of EM over one chunk; returns the mixture, the number of rounds and the log-likelihood."""
    rounds, before = 0, np.nan
    while True:
        sums, now = weigh_points(x, y, mixture)
        if abs(now - before) < tolerance or rounds >= most_rounds:
            return mixture, rounds, now
        mixture, before, rounds = move_mixture(mixture, sums), now, rounds + 1


def fit_mixtures(chunks: DataFrame, group: str, start: DataFrame, k: int, most_rounds: int = 100, tolerance: float = 1e-4) -> DataFrame:
    """Run EM from ``start``; returns ``group``, ``mixture``, ``rounds`` and ``log_likelihood``.

    A group stops once its log-likelihood changes by less than ``tolerance`` from
    one round to the next.  ``chunks`` comes from :func:`pack_points` and ``start``
    from :func:`start_mixtures`.
    """
    spark, done = chunks.sparkSession, scratch_path(chunks.sparkSession, "mixtures")
    name = chunks.schema[group].dataType.simpleString()
    state = f"`{group}` {name}, mixture array<double>, before double, rounds int, settled boolean"
    starts = _written(start.select(group, "mixture"), "mixture-start")

    def settle_whole(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [settle(x, y, m.reshape(k, 6), most_rounds, tolerance) for x, y, m in zip(frame["x"], frame["y"], frame["mixture"])]
            yield pd.DataFrame({group: frame[group], "mixture": [m.ravel() for m, _, _ in rows], "rounds": [r for _, r, _ in rows], "log_likelihood": [ll for _, _, ll in rows]})

    deal(chunks.where("chunks = 1").select(group, "x", "y").join(starts, group), [group]).mapInPandas(
        settle_whole, f"`{group}` {name}, mixture array<double>, rounds int, log_likelihood double").write.parquet(f"{done}/ended=-1")
    spread = starts.join(chunks.where("chunks > 1").select(group).distinct(), group)
    active = _written(spread.select(group, "mixture", F.lit(None).cast("double").alias("before"), F.lit(0).alias("rounds"), F.lit(False).alias("settled")), "mixture-spread")
    if not active.limit(1).count():
        return spark.read.parquet(done).drop("ended")
    side = F.broadcast if active.count() <= BROADCAST_ROW_LIMIT // 10 else lambda table: table

    def weigh(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [weigh_points(x, y, m.reshape(k, 6)) for x, y, m in zip(frame["x"], frame["y"], frame["mixture"])]
            yield frame.drop(columns=["x", "y"]).assign(sums=[s.ravel() for s, _ in rows], now=[ll for _, ll in rows])

    def move(parts: pd.DataFrame) -> pd.DataFrame:
        one, now = parts.iloc[0], parts["now"].sum()
        settled = one["settled"] or abs(now - one["before"]) < tolerance or one["rounds"] >= most_rounds
        mixture = one["mixture"] if settled else move_mixture(one["mixture"].reshape(k, 6), np.sum(parts["sums"].tolist(), axis=0).reshape(k, 6)).ravel()
        return pd.DataFrame({group: [one[group]], "mixture": [mixture], "before": [now], "rounds": [one["rounds"] + (not settled)], "settled": [settled]})

    for n in range(most_rounds + 1):
        parts = chunks.select(group, "x", "y").join(side(active), group).mapInPandas(weigh, f"{state}, sums array<double>, now double")
        active = parts.groupBy(group).applyInPandas(move, state)
        if n % _ROUNDS_A_WRITE and n < most_rounds:
            continue
        judged = _written(active, "mixture-round")
        judged.where("settled").select(group, "mixture", "rounds", F.col("before").alias("log_likelihood")).write.parquet(f"{done}/ended={n}")
        active = judged.where("not settled")
        if not active.limit(1).count():
            break
    return spark.read.parquet(done).drop("ended")


def components(mixtures: DataFrame, group: str, k: int) -> DataFrame:
    """One row for each component, with its weight, mean and covariance in columns of their own."""
    parts = F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda c: F.struct(
        c.alias("component"), *[F.col("mixture")[c * 6 + i].alias(n) for i, n in enumerate(_PARTS)]))
    return mixtures.select(group, F.explode(parts).alias("c"), "rounds", "log_likelihood").select(group, "c.*", "rounds", "log_likelihood")


def label_points(chunks: DataFrame, group: str, mixtures: DataFrame, k: int) -> DataFrame:
    """``group``, ``id`` and ``cluster``: the component most responsible for each point, the first on ties."""

    def label(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for own, ids, x, y, mixture in zip(frame[group], frame["id"], frame["x"], frame["y"], frame["mixture"]):
                yield pd.DataFrame({group: own, "id": ids, "cluster": log_densities(x, y, mixture.reshape(k, 6)).argmax(axis=0)})

    name, id_name = chunks.schema[group].dataType.simpleString(), chunks.schema["id"].dataType.elementType.simpleString()
    return chunks.join(mixtures.select(group, "mixture"), group).mapInPandas(label, f"`{group}` {name}, id {id_name}, cluster int")


def gaussian_mixture(points: DataFrame, group: str, id_column: str, k: int = 6, seed: int = 42) -> DataFrame:
    """Label each point (``x``, ``y``) with its component of a mixture that starts at ``k`` points drawn by their values.

    A group with fewer than ``k`` distinct points has no labels.
    """
    chunks = _written(pack_points(points, group, id_column), "point-chunks")
    start = start_mixtures(points.withColumn("id", F.col(id_column)), group, k, [uniform(seed, group, "x", "y"), F.col("x"), F.col("y")])
    return label_points(chunks, group, fit_mixtures(chunks, group, start, k), k).withColumnRenamed("id", id_column)
