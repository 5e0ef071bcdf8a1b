"""Distinct-value profiles of table columns, in order of first appearance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators.ranking import global_rank


def distinct_profile(df: DataFrame, order_col: str, columns: list[str]) -> DataFrame:
    """``column_name, position, value``: each column's distinct values (null is one value) numbered 1.. by first occurrence.

    Values are shown as text (integers in decimal, strings exactly as stored).
    The first occurrence is a partially aggregated ``min`` per (column, value),
    and positions come from an exact distributed rank.
    """
    cells = df.select(order_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("_c")
    ).select(order_col, "_c.column_name", "_c.value")
    first = cells.groupBy("column_name", "value").agg(F.min(order_col).alias("_first"))
    ranked = global_rank(first, [F.col("_first")], "position", within=["column_name"])
    return ranked.select("column_name", F.col("position").cast("int").alias("position"), "value")


def profile_wide(profile: DataFrame, columns: list[str]) -> DataFrame:
    """One column per profiled column, row k holding its k-th distinct value; shorter columns padded with nulls."""
    return profile.groupBy("position").pivot("column_name", columns).agg(F.first("value")).orderBy("position")


def write_profile(profile: DataFrame, columns: list[str], path: str) -> None:
    """Write the wide form as one CSV file with a header; values keep their outer blanks and padding is empty."""
    (profile_wide(profile, columns).repartition(1).sortWithinPartitions("position").drop("position")
     .write.mode("overwrite").options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path))
