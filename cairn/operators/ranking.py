"""Exact ranks over a whole table without a single-partition window.

A global ``row_number()`` runs in one task.  Here the table is range-partitioned
on the order keys and sorted inside each partition; each partition's size is
counted, and a running sum over those few counts gives every partition's offset.
The materialised, sorted copy is written once to the checkpoint folder so the
range bounds (found by sampling) cannot change between the counting and the
numbering pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.session import cut, join_model


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                within: list[str] | None = None) -> DataFrame:
    """Add ``rank_col`` = 1..n in the order ``order`` (ties in an arbitrary but fixed order).

    With ``within``, the rank restarts at 1 for each combination of those columns.
    """
    keys = [F.col(c) for c in (within or [])] + list(order)
    sorted_df = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id()))
    sorted_df = cut(sorted_df)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    ranked = sorted_df.join(F.broadcast(offsets), "_pid").withColumn(
        rank_col,
        (F.col("_off") + F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33) + 1).cast("long"),
    ).drop("_pid", "_mid", "_off")
    if within:
        starts = ranked.groupBy(*within).agg(F.min(rank_col).alias("_start"))
        ranked = join_model(ranked, starts, on=within).withColumn(
            rank_col, F.col(rank_col) - F.col("_start") + 1).drop("_start")
    return ranked
