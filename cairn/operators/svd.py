"""Uncentred truncated SVD through the Gram matrix, fitted with one distributed pass.

For a row set X (n x d, not centred) the right singular vectors are the
eigenvectors of ``X^T X``.  One pass sums ``X^T X`` and the column sums over
partitions; the d x d eigenproblem is solved on the driver (d is the number
of columns, not rows).  Explained-variance ratios follow the usual uncentred
definition: ``var(X v_j) / sum of column variances``, so they need not descend.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.partials import stack_features, sum_partials


@dataclass
class UncentredSvd:
    components: np.ndarray   # d x d, column j is v_j (sign-fixed), by descending singular value
    ratios: np.ndarray       # explained-variance ratio per component
    singular_values: np.ndarray

    @property
    def cumulative(self) -> np.ndarray:
        return np.cumsum(self.ratios)

    def rank_for(self, target: float = 0.95) -> int:
        """Smallest rank whose cumulative ratio reaches ``target``; the largest rank if none does."""
        hit = np.nonzero(self.cumulative >= target)[0]
        return int(hit[0] + 1) if len(hit) else len(self.ratios)

    def project(self, df: DataFrame, rank: int, features_col: str = "features", out_col: str = "svd") -> DataFrame:
        """Add ``out_col``: the dot products of each row with ``v_1 .. v_rank`` (NumPy per Arrow batch)."""
        v = self.components[:, :rank]
        bv = df.sparkSession.sparkContext.broadcast(v)
        from pyspark.sql.types import ArrayType, DoubleType, StructType
        schema = StructType(list(df.schema.fields)).add(out_col, ArrayType(DoubleType()))

        def run(batches):
            for pdf in batches:
                if len(pdf):
                    pdf[out_col] = list(stack_features(pdf, features_col) @ bv.value)
                else:
                    pdf[out_col] = pd.Series([], dtype=object)
                yield pdf

        return df.mapInPandas(run, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Keep the fitted components (one row per component) to project new rows later."""
        rows = [(j + 1, self.components[:, j].tolist(), float(self.ratios[j]), float(self.singular_values[j]))
                for j in range(self.components.shape[1])]
        spark.createDataFrame(rows, "component int, vector array<double>, ratio double, singular_value double") \
            .coalesce(1).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "UncentredSvd":
        rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["component"])
        comps = np.array([r["vector"] for r in rows]).T
        return UncentredSvd(comps, np.array([r["ratio"] for r in rows]), np.array([r["singular_value"] for r in rows]))


def fit_uncentred_svd(df: DataFrame, dim: int, features_col: str = "features") -> UncentredSvd:
    """Fit all ``dim`` uncentred components of the rows' feature vectors."""
    data = df.select(F.col(features_col).alias("features"))

    def kernel(pdf):
        x = stack_features(pdf)
        return np.concatenate([[len(x)], x.sum(axis=0), (x.T @ x).ravel()])

    tot = sum_partials(data, kernel, 1 + dim + dim * dim)
    n = max(tot[0], 1.0)
    mean = tot[1:1 + dim] / n
    gram = tot[1 + dim:].reshape(dim, dim)
    evals, evecs = np.linalg.eigh(gram)
    order = np.argsort(evals)[::-1]
    evals, evecs = evals[order], evecs[:, order]
    for j in range(dim):
        i = int(np.argmax(np.abs(evecs[:, j])))
        if evecs[i, j] < 0:
            evecs[:, j] = -evecs[:, j]
    cov = gram / n - np.outer(mean, mean)
    total = float(np.trace(cov))
    var = np.einsum("ij,ik,kj->j", evecs, cov, evecs)
    ratios = var / total if total > 0 else np.zeros(dim)
    return UncentredSvd(evecs, ratios, np.sqrt(np.clip(evals, 0, None)))


def describe_components(spark: SparkSession, model: UncentredSvd) -> DataFrame:
    rows = [(j + 1, float(r), float(c)) for j, (r, c) in enumerate(zip(model.ratios, model.cumulative))]
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double")


def to_json(model: UncentredSvd) -> str:
    return json.dumps({"ratios": model.ratios.tolist()})
