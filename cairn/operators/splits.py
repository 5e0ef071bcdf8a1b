"""Exact, seeded, partition-independent splits: temporal, random hold-out and stratified."""

from __future__ import annotations

from fractions import Fraction
from math import ceil, floor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators.ranking import global_rank
from cairn.session import uniform

# Each count of ranges tells apart about 2 to this power of them.
RANGE_BITS = 12


def value_at(df: DataFrame, column: str, position: int) -> tuple[int | None, int]:
    """The whole number in ``column`` at ``position`` (from 1, nulls first), and how many rows come before that number.

    Counts of ever narrower ranges lead to it, so nothing is sorted or shuffled but those counts.
    """
    low, high, below = df.agg(F.min(column), F.max(column), F.count_if(F.col(column).isNull())).first()
    if low is None or position <= below:
        return None, 0
    while low < high:
        bits = max((high - low).bit_length() - RANGE_BITS, 0)
        counts = df.where(F.col(column).between(low, high)).groupBy(
            F.shiftright(F.col(column).cast("long") - F.lit(low), bits).alias("range")).agg(F.count(F.lit(1)).alias("n"))
        for r in sorted(counts.collect()):
            if below + r["n"] >= position:
                low, high = low + (r["range"] << bits), min(high, low + (r["range"] + 1 << bits) - 1)
                break
            below += r["n"]
    return low, below


def temporal_split(df: DataFrame, order: list[str], fraction: Fraction = Fraction(4, 5),
                   first: str = "train", rest: str = "val") -> DataFrame:
    """The first ``floor(fraction * n)`` rows in ``order`` (nulls first) get ``first``, the others ``rest``.

    ``order`` begins with a time as a whole number.  Only rows at the very time of
    the cut are ranked; all others are told apart by their time alone.
    """
    size = floor(fraction * df.count())
    time, (cut_at, before) = F.col(order[0]), value_at(df, order[0], size)
    tied = time.eqNullSafe(F.lit(cut_at))
    ranked = global_rank(df.where(tied), [F.col(c).asc_nulls_first() for c in order[1:]], "_rank")
    early = F.lit(False) if cut_at is None else time.isNull() | (time < cut_at)
    name = lambda chosen: F.when(chosen, F.lit(first)).otherwise(F.lit(rest))
    return df.where(~tied).withColumn("split", name(early)).unionByName(
        ranked.withColumn("split", name(F.col("_rank") <= size - before)).drop("_rank"))


def random_holdout(df: DataFrame, key_cols: list[str], seed: int, test_fraction: Fraction = Fraction(1, 5)) -> DataFrame:
    """Exactly ``ceil(test_fraction * n)`` rows get ``test``; which ones depends only on the key and the seed."""
    n = df.count()
    n_test = ceil(test_fraction * n)
    h = uniform(seed, *key_cols)
    ranked = global_rank(df.withColumn("_h", h), [F.col("_h")] + [F.col(k) for k in key_cols], "_rank")
    return ranked.withColumn("split", F.when(F.col("_rank") <= n_test, F.lit("test")).otherwise(F.lit("train"))).drop(
        "_rank", "_h")


def _quotas(counts: dict, total: int) -> dict:
    """Split ``total`` across labels in proportion to ``counts`` (largest remainder; ties to the lower label)."""
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    shares = {k: Fraction(c * total, n) for k, c in counts.items()}
    base = {k: floor(s) for k, s in shares.items()}
    left = total - sum(base.values())
    order = sorted(counts, key=lambda k: (-(shares[k] - base[k]), k is None, k))
    for k in order[:left]:
        base[k] += 1
    return base


def stratified_split(df: DataFrame, key_cols: list[str], label_col: str, seed: int,
                     stages=(("test", Fraction(1, 10)), ("val", Fraction(11, 100))), rest: str = "train") -> DataFrame:
    """Successive stratified hold-outs, each an exact ``ceil(fraction * remaining)`` rows.

    Per label, rows are ranked by a seeded hash of their key; every stage takes
    the next quota of each label's ranking, with quotas in proportion to the
    label's remaining rows (largest remainder), so label shares are kept to
    within one row.
    """
    counts = {r[label_col]: r["n"] for r in df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).collect()}
    bounds = []
    remaining = dict(counts)
    lower = {k: 0 for k in counts}
    for name, frac in stages:
        m = sum(remaining.values())
        q = _quotas(remaining, ceil(frac * m))
        bounds.append((name, dict(lower), {k: lower[k] + q[k] for k in counts}))
        lower = {k: lower[k] + q[k] for k in counts}
        remaining = {k: remaining[k] - q[k] for k in counts}
    ranked = global_rank(df.withColumn("_h", uniform(seed, *key_cols)),
                         [F.col("_h")] + [F.col(k) for k in key_cols], "_rank", within=[label_col])
    split = None
    for name, lo, hi in bounds:
        for label in counts:
            cond = (F.col(label_col).eqNullSafe(F.lit(label)) & (F.col("_rank") > lo[label]) & (F.col("_rank") <= hi[label]))
            split = F.when(cond, F.lit(name)) if split is None else split.when(cond, F.lit(name))
    split = F.lit(rest) if split is None else split.otherwise(F.lit(rest))
    return ranked.withColumn("split", split).drop("_rank", "_h")
