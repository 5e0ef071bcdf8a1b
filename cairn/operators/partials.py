"""Sums of per-partition NumPy partials: the distributed reduction under model fitting.

A kernel maps one Arrow batch (as pandas) to a fixed-length float vector; the
vectors of every batch of a partition are added inside the task, and the
per-partition vectors are added by Spark's vector ``sum`` aggregate (partial
aggregation, then a final merge), so only one model-sized vector reaches the
driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_partials(df: DataFrame, kernel: Callable[[pd.DataFrame], np.ndarray], length: int) -> np.ndarray:
    """Sum ``kernel(batch)`` over every batch of ``df``; returns a vector of ``length``."""

    def run(batches):
        acc = np.zeros(length)
        seen = False
        for pdf in batches:
            if len(pdf):
                acc += kernel(pdf)
                seen = True
        if seen:
            yield pd.DataFrame({"part": [acc.tolist()]})

    parts = df.mapInPandas(run, "part array<double>")
    row = parts.select(Summarizer.sum(array_to_vector(F.col("part"))).alias("s")).collect()
    if not row or row[0]["s"] is None:
        return np.zeros(length)
    return np.asarray(row[0]["s"].toArray(), dtype=float)


def stack_features(pdf: pd.DataFrame, col: str = "features") -> np.ndarray:
    """The array column ``col`` of a pandas batch as a 2-D float matrix."""
    return np.vstack(pdf[col].to_numpy()).astype(float) if len(pdf) else np.zeros((0, 0))
