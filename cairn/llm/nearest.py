"""Exact top-k search by inner product with pivot-table elimination.

Distances from every vector to a set of pivots are computed once.  For a query
and a candidate, the largest difference between their distances to one pivot is
a lower bound of their distance, and so gives an upper bound of their inner
product.  Candidates are evaluated in the order of that bound, and the search
stops exactly when no bound left can reach the k-th best score.

Queries and candidates are dealt into tiles of bounded size, each query group
meeting each candidate group once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.tables import read_table

PIVOTS = 24
# Pivots are chosen among this many vectors, those whose ids have the smallest hashes.
PIVOT_CANDIDATES = 512
TILE_ROWS = 4096
# Candidates that are evaluated first; each later step is twice as large.
_STEP = 64


def usable_vectors(rows: DataFrame, vec_id: str, vector: str, scale: float) -> DataFrame:
    """``vec_id``, ``v`` with components floor(scale * x), and ``copies``, how often the same row occurs.

    Vectors that are null or hold a null, infinite or NaN component are left out.
    """
    x = F.col(vector).cast("array<double>")
    fine = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (rows.where(x.isNotNull() & fine)
            .select(F.col(vec_id).alias("vec_id"), F.transform(x, lambda c: F.floor(c * scale).cast("double")).alias("v"))
            .groupBy("vec_id", "v").agg(F.count(F.lit(1)).alias("copies")))


def choose_pivots(vectors: DataFrame, pivots: int = PIVOTS) -> dict[int, np.ndarray]:
    """For each vector length in the sample, vectors that lie far from each other."""
    sample = (vectors.select("v", F.xxhash64("vec_id").alias("h")).orderBy("h", "v").limit(PIVOT_CANDIDATES)).collect()
    found = {}
    for length in {len(r["v"]) for r in sample}:
        points = np.array([r["v"] for r in sample if len(r["v"]) == length]).reshape(-1, length)
        chosen, nearest = [0], _distances(points, points[:1])[:, 0]
        while len(chosen) < min(pivots, len(points)):
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, _distances(points, points[chosen[-1]][None])[:, 0])
        found[length] = points[chosen]
    return found


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (points ** 2).sum(1)[:, None] + (pivots ** 2).sum(1)[None] - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _scores(query: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact integer inner products; values beyond 64 bits become the nearest 64-bit value."""
    if np.abs(points).max(initial=0) * np.abs(query).max(initial=0) * max(1, len(query)) < 2 ** 53:
        return (points @ query).astype(np.int64)
    exact = [sum(int(a) * int(b) for a, b in zip(row, query)) for row in points]
    return np.array([max(-2 ** 63, min(2 ** 63 - 1, s)) for s in exact], dtype=np.int64)


def search_tile(queries: pd.DataFrame, rows: pd.DataFrame, pivots: dict[int, np.ndarray], k: int) -> pd.DataFrame:
    """The k best rows of one tile for each of its queries, a query's own row aside."""
    out = []
    lengths = rows["v"].map(len)
    for length, asked in queries.groupby(queries["v"].map(len)):
        own = rows[lengths == length]
        if own.empty:
            continue
        table = pivots.get(length, np.zeros((1, length)))
        points, ids, copies = np.array(own["v"].tolist()).reshape(-1, length), own["vec_id"].to_numpy(), own["copies"].to_numpy()
        wanted = np.array(asked["v"].tolist()).reshape(-1, length)
        near, far = _distances(wanted, table), _distances(points, table)
        squares = (points ** 2).sum(1)
        for query_id, row, query, to_pivots in zip(asked["vec_id"], asked["row"], wanted, near):
            apart = np.abs(far - to_pivots).max(axis=1)
            # A little room for rounding keeps the bound a bound.
            bound = (squares + query @ query - apart ** 2) / 2
            bound += 1e-9 * (squares + query @ query) + 1e-3
            order = np.argsort(-bound, kind="stable")
            best: list[tuple[int, int]] = []
            at, size = 0, _STEP
            while at < len(order) and not (len(best) >= k and bound[order[at]] < best[-1][0]):
                step = order[at:at + size]
                score = _scores(query, points[step])
                if len(best) >= k:
                    step, score = step[score >= best[-1][0]], score[score >= best[-1][0]]
                left = copies[step] - ((ids[step] == query_id) & (points[step] == query).all(axis=1))
                step, score, left = step[left > 0], score[left > 0], left[left > 0]
                first = np.lexsort((ids[step], -score))[:k]
                found = [(s, i) for s, i, n in zip(score[first].tolist(), ids[step][first].tolist(), left[first].tolist())
                         for _ in range(min(n, k))]
                best = sorted([*best, *found], key=lambda x: (-x[0], x[1]))[:k]
                at, size = at + size, 2 * size
            out += [(query_id, row, vec_id, score) for score, vec_id in best]
    return pd.DataFrame(out, columns=["query_id", "row", "vec_id", "score"])


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's k best rows, ties to the smaller id.

    ``vectors`` comes from :func:`usable_vectors`.  Vectors meet those of their
    own length.  A query has fewer than k results only if there are fewer rows.
    Rows that repeat are candidates as often as they occur, but ask only once.
    """
    spark = vectors.sparkSession
    pivots = choose_pivots(vectors)
    sizes = vectors.agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_query).alias("queries")).first()
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = max(-(-sizes["rows"] // TILE_ROWS), min(least, -(-sizes["rows"] // 256)), 1)
    query_groups = max(-(-sizes["queries"] // TILE_ROWS), 1)
    dealt = F.xxhash64("vec_id", "v")
    # A tile is a pair of groups: every row goes to all tiles of its group, every query to all of its own.
    column = F.pmod(dealt, F.lit(groups))
    candidates = vectors.withColumn("tile", F.explode(F.sequence(column, column + (query_groups - 1) * groups, F.lit(groups))))
    first = F.pmod(dealt, F.lit(query_groups)) * groups
    queries = (vectors.where(is_query).withColumn("row", dealt)
               .withColumn("tile", F.explode(F.sequence(first, first + groups - 1))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return search_tile(left, right, pivots, k)

    found = queries.groupBy("tile").cogroup(candidates.groupBy("tile")).applyInPandas(
        search, "query_id long, row long, vec_id long, score long")
    best = Window.partitionBy("query_id", "row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product for every 50th embedding, in units of 1/256."""
    vectors = usable_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", 256.0)
    return top_k(vectors, F.col("vec_id") % 50 == 0)
