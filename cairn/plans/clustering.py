"""Point-file clustering jobs: each landed point file is its own point set.

Every function takes the Spark session and the folder holding the input tables
and returns a DataFrame keyed by ``(file_name, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.operators import gmm
from cairn.operators import kmeans as km
from cairn.operators.agreement import pair_agreement
from cairn.operators.dbscan import dbscan as dbscan_labels
from cairn.operators.neighbors import radius_pairs
from cairn.operators.scaling import normalize
from cairn.session import cut, scratch_path
from cairn.sources.points import parse_point_lines, write_point_csv
from cairn.tables import read_table

FILE = ["file_name"]
XY = ["x", "y"]
K = 6
SEED = 42


def points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed points ``(file_name, line_no, x, y)`` parsed from the landed point lines."""
    return parse_point_lines(read_table(spark, tables_dir, "point_lines"))


def scan_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return points(spark, tables_dir)


def normalize_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min-max scale x and y within each file."""
    return normalize(points(spark, tables_dir), FILE, XY, "range")


def normalize_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardise x and y within each file (population standard deviation)."""
    return normalize(points(spark, tables_dir), FILE, XY, "zscore")


def radius_neighbors(spark: SparkSession, tables_dir: str, eps: float = 15.0) -> DataFrame:
    """Ordered pairs of points of one file within distance ``eps`` (inclusive), self pairs included."""
    pairs = radius_pairs(points(spark, tables_dir), FILE, "line_no", XY, eps, inclusive=True)
    return pairs.select("file_name", F.col("src").alias("src_line"), F.col("dst").alias("dst_line"), "dist")


def first_points_as_centroids(pts: DataFrame, k: int = K) -> DataFrame:
    """Each file's first ``k`` points by line_no, indexed 0..k-1 (a partial top-k per file)."""
    w = Window.partitionBy("file_name").orderBy("line_no")
    return pts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).select(
        "file_name", (F.col("_r") - 1).cast("int").alias("cluster"), "x", "y")


def nearest_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest of each file's first six points, lowest index on ties, with its distance."""
    pts = points(spark, tables_dir)
    lab = km.label_points(pts, first_points_as_centroids(pts), FILE, XY, K)
    return lab.select("file_name", "line_no", "cluster", "dist")


def lloyd_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One assignment-and-update step from each file's first six points: size and mean per cluster."""
    pts = points(spark, tables_dir)
    start = first_points_as_centroids(pts)
    assigned = km.label_points(pts, start, FILE, XY, K)
    upd = km.lloyd_update(assigned, start, FILE, XY)
    return upd.select("file_name", "cluster", F.col("size").cast("long").alias("size"),
                      F.col("x").alias("cx"), F.col("y").alias("cy"))


def kmeans_box_init(spark: SparkSession, tables_dir: str, steps: int = 10) -> DataFrame:
    """k-means, k=6, started uniformly in each file's bounding box, exactly ``steps`` Lloyd steps."""
    lab = km.kmeans(points(spark, tables_dir), FILE, "line_no", XY, K, "box", SEED, steps, until_stable=False)
    return lab.select("file_name", "line_no", "cluster")


def kmeans_sample_init(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means, k=6, from six distinct points (seed 42), until no centroid moves (at most 100 rounds)."""
    lab = km.kmeans(points(spark, tables_dir), FILE, "line_no", XY, K, "sample", SEED, 100, until_stable=True)
    return lab.select("file_name", "line_no", "cluster")


def kmeans_plus_plus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means, k=6, k-means++ seeding, at most 50 rounds, stopping when stable."""
    lab = km.kmeans(points(spark, tables_dir), FILE, "line_no", XY, K, "plus_plus", SEED, 50, until_stable=True)
    return lab.select("file_name", "line_no", "cluster")


def kmeans_restarts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best of ten k-means++ runs per file by within-cluster SSE, with that SSE on every row."""
    lab = km.kmeans_restarts(points(spark, tables_dir), FILE, "line_no", XY, K, n_init=10, seed=SEED)
    return lab.select("file_name", "line_no", "cluster", "sse")


def dbscan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DBSCAN with radius 15 (inclusive) and at least 4 neighbours, clusters numbered 1.. per file."""
    lab = dbscan_labels(points(spark, tables_dir), FILE, "line_no", XY, 15.0, 4, inclusive=True)
    return lab.select("file_name", "line_no", "cluster")


def dbscan_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DBSCAN with a strict radius of 22 and at least 6 points."""
    lab = dbscan_labels(points(spark, tables_dir), FILE, "line_no", XY, 22.0, 6, inclusive=False)
    return lab.select("file_name", "line_no", "cluster")


def cluster_points_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole export job: strict DBSCAN (eps 8, minpts 20) and 10-step box-started k-means per file.

    Writes ``<out>/dbscan/file_name=<file>/`` and ``<out>/kmeans/...`` as CSV
    with header ``X,Y,Cluster`` and returns both labelings side by side.
    """
    out_dir = out_dir or scratch_path(spark, "cluster-export")
    pts = points(spark, tables_dir).persist()
    db = dbscan_labels(pts, FILE, "line_no", XY, 8.0, 20, inclusive=False).select(
        "file_name", "line_no", F.col("cluster").alias("dbscan_cluster"))
    kml = km.kmeans(pts, FILE, "line_no", XY, K, "box", SEED, 10, until_stable=False).select(
        "file_name", "line_no", F.col("cluster").alias("kmeans_cluster"))
    both = pts.join(db, on=["file_name", "line_no"]).join(kml, on=["file_name", "line_no"]).persist()
    write_point_csv(both, f"{out_dir}/dbscan", "dbscan_cluster")
    write_point_csv(both, f"{out_dir}/kmeans", "kmeans_cluster")
    return both.select("file_name", "line_no", "x", "y", "dbscan_cluster", "kmeans_cluster")


def cluster_points_crosscheck(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hand-style and library-style k-means and DBSCAN side by side for each point, also written as CSV."""
    pts = points(spark, tables_dir).persist()
    own = km.kmeans(pts, FILE, "line_no", XY, K, "sample", SEED, 100, until_stable=True).select(
        "file_name", "line_no", F.col("cluster").alias("kmeans_own"))
    lib = km.kmeans_restarts(pts, FILE, "line_no", XY, K, n_init=10, seed=SEED).select(
        "file_name", "line_no", F.col("cluster").alias("kmeans_library"))
    db = dbscan_labels(pts, FILE, "line_no", XY, 15.0, 4, inclusive=True).select(
        "file_name", "line_no", F.col("cluster").alias("dbscan_own"))
    out = pts.join(own, ["file_name", "line_no"]).join(lib, ["file_name", "line_no"]).join(db, ["file_name", "line_no"])
    labels = cut(out.select("file_name", "line_no", "x", "y", "kmeans_own", "kmeans_library", "dbscan_own",
                            F.when(F.col("dbscan_own") > 0, F.col("dbscan_own") - 1).otherwise(F.lit(-1)).cast("int")
                            .alias("dbscan_library")))
    labels.write.mode("overwrite").option("header", True).csv(out_dir or scratch_path(spark, "cluster-crosscheck"))
    return labels


def gaussian_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-component full-covariance mixture per file by EM; each point labelled by its most responsible component."""
    return gmm.gaussian_mixture(points(spark, tables_dir), "file_name", "line_no", K, SEED).select("file_name", "line_no", "cluster")


def gaussian_mixture_fixed_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-component mixture per file by EM from the file's first six distinct points; returns the fitted parameters."""
    pts = points(spark, tables_dir).persist()
    chunks = gmm.pack_points(pts, "file_name", "line_no").persist()
    start = gmm.start_mixtures(pts.withColumnRenamed("line_no", "id"), "file_name", K, [F.col("id")])
    return gmm.components(gmm.fit_mixtures(chunks, "file_name", start, K), "file_name", K)


def _agglomerate(spark: SparkSession, tables_dir: str, linkages: list[str]) -> DataFrame:
    from cairn.operators.agglomerative import agglomerative
    return agglomerative(points(spark, tables_dir), FILE, "line_no", XY, K, linkages)


def agglomerative_single(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-linkage agglomeration of each file to six clusters, numbered by lowest line_no."""
    return _agglomerate(spark, tables_dir, ["single"]).select("file_name", "line_no", "cluster")


def agglomerative_linkage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete- and average-linkage agglomeration of each file to six clusters."""
    return _agglomerate(spark, tables_dir, ["complete", "average"]).select("file_name", "line_no", "linkage", "cluster")


def agglomerative_ward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ward agglomeration (least increase in within-cluster squared error) of each file to six clusters."""
    return _agglomerate(spark, tables_dir, ["ward"]).select("file_name", "line_no", "cluster")


def agglomerative_microcluster(spark: SparkSession, tables_dir: str, micro_clusters: int = 400) -> DataFrame:
    """Approximate Ward clustering of every file through at most ``micro_clusters`` grid micro-clusters.

    It needs far less work than the exact jobs on very large files.
    """
    from cairn.operators.agglomerative import micro_cluster_labels
    lab = micro_cluster_labels(points(spark, tables_dir), FILE, "line_no", XY, K, ["ward"], micro_clusters)
    return lab.select("file_name", "line_no", "cluster")


def clustering_comparison(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """k-means++, Gaussian mixture, best-of-ten k-means and Ward labels per point, side by side (long form).

    Writes the comparison as CSV partitioned by method.
    """
    from cairn.operators.agglomerative import agglomerative
    pts = points(spark, tables_dir).persist()
    parts = [
        km.kmeans(pts, FILE, "line_no", XY, K, "plus_plus", SEED, 50, True).select(
            "file_name", "line_no", F.lit("kmeans_plus_plus").alias("method"), "cluster"),
        gmm.gaussian_mixture(pts, "file_name", "line_no", K, SEED).select(
            "file_name", "line_no", F.lit("gaussian_mixture").alias("method"), "cluster"),
        km.kmeans_restarts(pts, FILE, "line_no", XY, K, 10, SEED).select(
            "file_name", "line_no", F.lit("kmeans_restarts").alias("method"), "cluster"),
        agglomerative(pts, FILE, "line_no", XY, K, ["ward"]).select(
            "file_name", "line_no", F.lit("ward").alias("method"), "cluster"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.persist()
    out.write.mode("overwrite").partitionBy("method").option("header", True).csv(
        out_dir or scratch_path(spark, "clustering-comparison"))
    return out


def clustering_agreement(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How far Ward, DBSCAN and k-means agree on each point file of six points or more; also written as CSV.

    DBSCAN's noise counts as one more group.  Scores are those of ``pair_agreement``.
    """
    from cairn.operators.agglomerative import agglomerative
    pts = points(spark, tables_dir).persist()
    key = ["file_name", "line_no"]
    labels = agglomerative(pts, FILE, "line_no", XY, K, ["ward"]).select(*key, F.col("cluster").alias("ward"))
    labels = labels.join(dbscan_labels(pts, FILE, "line_no", XY, 15.0, 4, inclusive=True).select(*key, F.col("cluster").alias("dbscan")), key)
    labels = cut(labels.join(km.kmeans_restarts(pts, FILE, "line_no", XY, K, n_init=10, seed=SEED).select(*key, F.col("cluster").alias("kmeans")), key))
    noise = F.col("dbscan") < 0
    out = labels.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_points"), F.count_distinct(F.when(~noise, F.col("dbscan"))).alias("dbscan_clusters"), F.count_if(noise).alias("dbscan_noise"))
    for first, second in (("ward", "dbscan"), ("kmeans", "ward"), ("kmeans", "dbscan")):
        out = out.join(pair_agreement(labels, "file_name", first, second).withColumnRenamed("score", f"{first}_{second}"), "file_name")
    out = cut(out.where(F.col("n_points") >= K))
    out.write.mode("overwrite").option("header", True).csv(out_dir or scratch_path(spark, "clustering-agreement"))
    return out
