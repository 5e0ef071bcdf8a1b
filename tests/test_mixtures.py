import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.operators import gmm


def plain_em(points, k):
    """EM on one machine from the first k distinct points."""
    means = np.array(list(dict.fromkeys(map(tuple, points)))[:k])
    cov = np.array([np.cov(points.T)] * k) + 1e-6 * np.eye(2)
    weight, before = np.full(k, 1 / k), None
    for rounds in range(1, 101):
        def density():
            d = points[:, None] - means
            return weight * np.exp(-0.5 * np.einsum("nki,kij,nkj->nk", d, np.linalg.inv(cov), d)) / (2 * np.pi * np.sqrt(np.linalg.det(cov)))
        share = density()
        share /= share.sum(axis=1, keepdims=True)
        n = share.sum(axis=0)
        weight, means = n / len(points), share.T @ points / n[:, None]
        d = points[:, None] - means
        cov = np.einsum("nk,nki,nkj->kij", share, d, d) / n[:, None, None] + 1e-6 * np.eye(2)
        now = np.log(density().sum(axis=1)).sum()
        if before is not None and abs(now - before) < 1e-4:
            break
        before = now
    return np.column_stack([weight, means, cov[:, 0, 0], cov[:, 0, 1], cov[:, 1, 1]]), rounds, now


def test_mixtures_equal_plain_em(spark, monkeypatch):
    monkeypatch.setattr(gmm, "CHUNK_POINTS", 100)
    draw = np.random.default_rng(5)
    groups = {name: np.concatenate([draw.normal(c, s, (n, 2)) for c, s, n in ((0, 1, 90), (8, 2, 120), ((3, 12), 1, 60))]).round(2) for name in ("a", "b")}
    for points in groups.values():
        draw.shuffle(points)
    groups["few"] = np.array([[1.0, 2.0], [1.0, 2.0], [3.0, 4.0]])
    rows = [(g, i, float(x), float(y)) for g, points in groups.items() for i, (x, y) in enumerate(points)]
    points = spark.createDataFrame(rows, "g string, id int, x double, y double")
    chunks = gmm.pack_points(points, "g", "id").persist()
    assert chunks.where("g = 'a'").count() > 1
    fitted = gmm.fit_mixtures(chunks, "g", gmm.start_mixtures(points, "g", 3, [F.col("id")]), 3)
    found = {r["g"]: r for r in fitted.collect()}
    assert set(found) == {"a", "b"}
    for g, row in found.items():
        mixture, rounds, likelihood = plain_em(groups[g], 3)
        assert row["rounds"] == rounds and row["log_likelihood"] == pytest.approx(likelihood, abs=1e-6)
        assert np.array(row["mixture"]).reshape(3, 6) == pytest.approx(mixture, rel=1e-6, abs=1e-9)
    labels = gmm.gaussian_mixture(points, "g", "id", 3).groupBy("g").agg(F.count_distinct("id"), F.min("cluster"), F.max("cluster")).collect()
    assert sorted(map(tuple, labels)) == [("a", 270, 0, 2), ("b", 270, 0, 2)]
