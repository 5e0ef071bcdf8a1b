"""Bringing decisions made on narrow tables back to whole documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import cut

# Rows of an id, a hash and a few numbers that are sent to every task at most; beyond that both sides are shuffled.
MOST_BROADCAST_ROWS = 1 << 20


def join_decisions(documents: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id`` and ``print``, the 64-bit hash of ``text``; nulls meet nulls.

    An id may repeat with another text, so the text takes part.
    """
    narrow = cut(decisions)
    side = narrow.select(F.col("doc_id").alias("_id"), F.col("print").alias("_print"),
                         *[c for c in narrow.columns if c not in ("doc_id", "print")])
    if narrow.count() <= MOST_BROADCAST_ROWS:
        side = F.broadcast(side)
    return documents.join(side, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_print")), how).drop("_id", "_print")
