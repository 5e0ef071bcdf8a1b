"""Lookup-table clustering against plain integer arithmetic, on vectors made up for the tests."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from cairn.llm.centroids import cluster_embeddings, cluster_vectors, integer_vectors


def plain_clusters(points, start, rounds):
    centroids = [list(p) for p in start]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(p)[1] for p in points]
        for i in set(own):
            members = [p for p, o in zip(points, own) if o == i]
            centroids[i] = [sum(column) // len(members) for column in zip(*members)]
    return [nearest(p) for p in points], centroids


def test_clusters_equal_plain_arithmetic(spark):
    draw = np.random.default_rng(11)
    vectors = [[float(x) for x in v] for v in draw.normal(size=(400, 3)).round(2)]
    vectors[20:60] = [vectors[0]] * 40
    odd = [(900, None), (901, [1.0, None, 2.0]), (902, [1.0, float("nan"), 0.0]), (903, [1.0, float("inf"), 0.0]), (904, [1.0]), (905, [])]
    rows = spark.createDataFrame([(i, v, 0) for i, v in [*enumerate(vectors), *odd]], "vec_id long, embedding array<double>, v int").repartition(5)
    found = {r["vec_id"]: r for r in cluster_vectors(integer_vectors(rows, "embedding", 3, 16.0), "vec_id", F.col("vec_id"), 7, 4).collect()}
    points = [[int(np.floor(16 * x)) for x in v] for v in vectors]
    labels, centroids = plain_clusters(points, points[:7], 4)
    assert {i: (r["distance"], r["cluster"]) for i, r in found.items()} == dict(enumerate(labels))
    for r in found.values():
        assert r["inertia"] == sum(d for d, _ in labels)
        assert r["cluster_inertia"] == sum(d for d, c in labels if c == r["cluster"])
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_huge_components_and_few_rows(spark):
    rows = spark.createDataFrame([(None, [1e300, -1e300]), (2, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, embedding array<double>")
    vectors = integer_vectors(rows, "embedding", 2, 2.0)
    found = cluster_vectors(vectors, "vec_id", F.col("vec_id"), 2, 3).collect()
    assert len(found) == 3 and all(r["distance"] >= 0 for r in found)
    assert cluster_vectors(vectors.where("false"), "vec_id", F.col("vec_id")).collect() == []


def test_every_embedding_gets_a_cluster(spark, sf0001):
    found = cluster_embeddings(spark, sf0001)
    assert found.dtypes == [("vec_id", "bigint"), ("cluster", "int"), ("distance", "bigint"), ("cluster_inertia", "bigint"), ("inertia", "bigint"), ("centroid_sha256", "string")]
    assert found.count() == spark.read.parquet(f"{sf0001}/embeddings.parquet").count()
