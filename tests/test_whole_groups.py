import numpy as np
import pytest

from cairn.operators import gmm
from cairn.operators.dbscan import dbscan
from cairn.operators.kmeans import kmeans, kmeans_restarts

ARGS = ["f"], "n", ["x", "y"]


@pytest.fixture(scope="module")
def points(spark):
    draw = np.random.default_rng(3)
    rows = [(f, n, float(x), float(y)) for f, size in (("a", 120), ("b", 75), ("c", 4)) for n, (x, y) in enumerate(
        np.concatenate([draw.normal(c, 3, (size // 4, 2)) for c in ((0, 0), (40, 5), (9, 60), (50, 50))]).round(1))]
    return spark.createDataFrame([*rows, ("a", 500, -0.0, 1.0), ("a", 501, 0.0, 1.0)], "f string, n int, x double, y double").cache()


def labels(rows):
    return sorted((r["f"], r["n"], r["cluster"]) for r in rows.collect())


@pytest.mark.parametrize("start", ["box", "sample", "plus_plus"])
def test_kmeans_labels_do_not_depend_on_where_a_group_is_held(points, start):
    run = lambda rows: labels(kmeans(points, *ARGS, 3, start, max_iter=3, whole_rows=rows))
    assert run(1000) == run(90)


def test_restarts_find_the_same_error_wherever_a_group_is_held(points):
    run = lambda rows: {r["f"]: r["sse"] for r in kmeans_restarts(points, *ARGS, 3, n_init=2, max_iter=3, whole_rows=rows).collect()}
    assert run(1000) == pytest.approx(run(90), rel=1e-9)


@pytest.mark.parametrize("inclusive", [True, False])
def test_dbscan_labels_do_not_depend_on_where_a_group_is_held(points, inclusive):
    run = lambda rows: labels(dbscan(points, *ARGS, 2.0, 4, inclusive, whole_rows=rows))
    assert run(1000) == run(90)


def test_small_groups_take_few_jobs_however_many_rounds(spark, points):
    def jobs(work) -> int:
        spark.sparkContext.setJobGroup(work.__name__, "")
        work()
        found = len(spark.sparkContext.statusTracker().getJobIdsForGroup(work.__name__))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return found

    def centroids():
        kmeans_restarts(points, *ARGS, 4).collect()

    def density():
        dbscan(points, *ARGS, 2.0, 4).collect()

    def mixtures():
        gmm.gaussian_mixture(points, "f", "n", 3).collect()

    assert jobs(centroids) < 10
    assert jobs(density) < 10
    assert jobs(mixtures) < 40
