"""How far two groupings of the same rows agree, from counts alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pairs(n: Column) -> Column:
    return n * (n - 1) / 2


def pair_agreement(rows: DataFrame, group: str, first: str, second: str) -> DataFrame:
    """``group`` and ``score``: the chance-corrected share of row pairs that both labelings keep together.

    It is 1 if both labelings group the rows alike, whatever the labels are called,
    and about 0 if they have nothing to do with each other.  Pairs are counted from
    the sizes of the groups that the labels form, never listed.
    """
    cells = rows.groupBy(group, first, second).agg(F.count(F.lit(1)).alias("n"))

    def together(*labels: str) -> DataFrame:
        sizes = cells.groupBy(group, *labels).agg(F.sum("n").alias("n"))
        return sizes.groupBy(group).agg(F.sum(_pairs(F.col("n"))).alias("_".join(labels) or "all"))

    counts = [together(), together(first), together(second), together(first, second)]
    joined = counts[0]
    for c in counts[1:]:
        joined = joined.join(c, group)
    a, b, both = F.col(first), F.col(second), F.col(f"{first}_{second}")
    by_chance = F.coalesce(F.try_divide(a * b, F.col("all")), F.lit(0.0))
    score = F.try_divide(both - by_chance, (a + b) / 2 - by_chance)
    return joined.select(group, F.coalesce(score, F.lit(1.0)).alias("score"))
