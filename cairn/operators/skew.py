"""Joins on keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot if it holds more than one in this many rows, so there are fewer hot keys than this.
MOST_HOT_KEYS = 1024


def hot_keys(counted: DataFrame, on: list[str], count: str) -> DataFrame:
    """The keys of ``counted`` (one row for each key) that hold a large share of all rows by the column ``count``."""
    total = counted.agg(F.sum(count)).first()[0] or 0
    return counted.where(F.col(count) > total / MOST_HOT_KEYS).select(*on)


def join_facts(rows: DataFrame, facts: DataFrame, on: list[str], hot: DataFrame) -> DataFrame:
    """Join ``rows`` to ``facts``, which has one row for each key, without gathering a hot key's rows in one task.

    ``hot`` comes from :func:`hot_keys`.  Its keys' facts are broadcast, so their
    rows stay where they are; all other rows are joined by a shuffle.
    """
    hot = F.broadcast(hot)
    few = F.broadcast(facts.join(hot, on, "left_semi"))
    return rows.join(few, on).unionByName(rows.join(hot, on, "left_anti").join(facts, on))
