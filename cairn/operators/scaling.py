"""Per-group feature scaling: min-max range and z-score with population deviation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import join_model


def normalize(df: DataFrame, group_cols: list[str], coords: list[str], method: str) -> DataFrame:
    """Scale each coordinate within each group.

    ``range``: ``(v - min) / (max - min)``; ``zscore``: ``(v - mean) / sd`` with the
    population standard deviation; ``none``: unchanged.  A constant coordinate
    (including a single-point group) scales to 0.0.  Statistics come from one
    partially aggregated pass and are joined back by group.
    """
    if method == "none":
        return df
    if method == "range":
        aggs = [a for c in coords for a in (F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"))]
    elif method == "zscore":
        aggs = [a for c in coords for a in (F.avg(c).alias(f"_mu_{c}"), F.stddev_pop(c).alias(f"_sd_{c}"))]
    else:
        raise ValueError(f"unknown normalisation method {method!r}")
    stats = df.groupBy(*group_cols).agg(*aggs)
    joined = join_model(df, stats, on=group_cols)
    out = []
    for c in coords:
        if method == "range":
            lo, hi = F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
            out.append(F.when(hi > lo, (F.col(c) - lo) / (hi - lo)).otherwise(F.lit(0.0)).alias(c))
        else:
            mu, sd = F.col(f"_mu_{c}"), F.col(f"_sd_{c}")
            out.append(F.when(sd > 0, (F.col(c) - mu) / sd).otherwise(F.lit(0.0)).alias(c))
    keep = [c for c in df.columns if c not in coords]
    return joined.select(*keep, *out).select(*df.columns)
