"""Centroid clustering of integer vectors by scalar lookup tables.

Components are small integers, so each dimension holds few different values.  In
every round a task tabulates, for each dimension, the squared difference between
each value that occurs and each centroid.  A distance is then a sum of table
entries, gathered for whole blocks of vectors at a time.  All arithmetic is exact,
so results do not depend on how rows are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.session import scratch_path
from cairn.tables import read_table

CLUSTERS = 40
ROUNDS = 5
# Components beyond this count as this, so that squared distances fit in 64 bits.
LARGEST_COMPONENT = 1 << 27
_BLOCK_ROWS = 4096
_MOST_LONG = 2 ** 63 - 1


def integer_vectors(rows: DataFrame, vector: str, length: int, scale: float) -> DataFrame:
    """``rows`` whose vector has ``length`` finite components, with them as ``v``, each floor(scale * x)."""
    x = F.col(vector).cast("array<double>")
    fine = (F.size(x) == length) & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    most = F.lit(LARGEST_COMPONENT)
    scaled = F.transform(x, lambda c: F.greatest(F.least(F.floor(c * scale), most), -most).cast("int"))
    return rows.where(F.coalesce(fine, F.lit(False))).withColumn("v", scaled)


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point, the first on ties, and its squared distance."""
    total = np.zeros((len(points), len(centroids)), dtype=np.int64)
    for column, own in zip(points.T, centroids.T):
        values, places = np.unique(column, return_inverse=True)
        table = (values.astype(np.int64)[:, None] - own[None]) ** 2
        total += table[places]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(points)), cluster]


def _blocks(batch: pa.RecordBatch, length: int) -> Iterator[tuple[int, np.ndarray]]:
    column = batch.column("v")
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
    for at in range(0, len(values), _BLOCK_ROWS):
        yield at, values[at:at + _BLOCK_ROWS]


def _cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """For each cluster with a member, the number of its vectors and their exact sum."""
    k, length = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, length), dtype=np.int64), np.zeros(k, dtype=np.int64)
        for batch in batches:
            for _, points in _blocks(batch, length):
                cluster, _ = nearest_centroids(points, centroids)
                order = np.argsort(cluster, kind="stable")
                found, firsts = np.unique(cluster[order], return_index=True)
                if len(found):
                    sums[found] += np.add.reduceat(points[order].astype(np.int64), firsts, axis=0)
                    counts += np.bincount(cluster, minlength=k)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(counts[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))],
            ["cluster", "n", "sums"])

    parts = vectors.select("v").mapInArrow(add, "cluster int, n long, sums array<long>")
    whole = parts.groupBy("cluster").agg(F.sum("n").alias("n"), *[
        F.sum(F.col("sums")[i].cast("decimal(20,0)")).alias(f"s{i}") for i in range(length)])
    return {r["cluster"]: (r["n"], [int(s) for s in r[2:]]) for r in whole.collect()}


def cluster_vectors(vectors: DataFrame, id_column: str, start_order: Column, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids after ``rounds`` rounds of moving them to floored means.

    ``vectors`` comes from :func:`integer_vectors`.  The centroids start as the
    vectors that are first by ``start_order``, then by their components; there are
    fewer if there are fewer rows.  Repeated rows count as often as they occur, and
    an empty table gives an empty result.  Returns the id, ``cluster``,
    ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed
    over the cluster and over all) and ``centroid_sha256``.  Sums beyond 64 bits
    become the largest 64-bit value.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "vectors")
    vectors.select(F.col(id_column), "v", start_order.alias("_order")).write.parquet(path)
    kept = spark.read.parquet(path)
    start = kept.orderBy("_order", "v").select("v").limit(clusters).collect()
    length = len(start[0]["v"]) if start else 1
    centroids = np.array([r["v"] for r in start], dtype=np.int64).reshape(-1, length)
    for _ in range(rounds if start else 0):
        for cluster, (n, sums) in _cluster_sums(kept, centroids).items():
            centroids[cluster] = [s // n for s in sums]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, points in _blocks(batch, length):
                cluster, distance = nearest_centroids(points, centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(points)), pa.array(cluster, pa.int32()), pa.array(distance)],
                    [id_column, "cluster", "distance"])

    id_type = kept.schema[id_column].dataType.simpleString()
    path = scratch_path(spark, "clusters")
    (kept.select(id_column, "v").mapInArrow(assign, f"`{id_column}` {id_type}, cluster int, distance long").write.parquet(path))
    labelled = spark.read.parquet(path)
    sums = {r["cluster"]: int(r["s"]) for r in labelled.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(20,0)")).alias("s")).collect()}
    facts = [(c, min(s, _MOST_LONG), min(sum(sums.values()), _MOST_LONG),
              hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()) for c, s in sums.items()]
    # One row for each centroid.
    about = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return labelled.join(F.broadcast(about), "cluster").select(
        id_column, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty clusters of all embeddings of 64 components, in units of 1/256, started from vectors drawn by their ids."""
    rows = integer_vectors(read_table(spark, tables_dir, "embeddings"), "embedding", 64, 256.0)
    return cluster_vectors(rows, "vec_id", F.sha2(F.concat(F.lit("2:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256))
