"""Splitting documents into a learning part and a held-out part by their ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str | Column, folds: int = 3, fold: int = 1) -> Column:
    """Whether CRC-32 of the id as text leaves ``fold`` when divided by ``folds``; a null id counts as empty text."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % folds == fold


def highest_hash(rows: int, most: int) -> int:
    """The 64-bit hash, as a signed number, up to which about ``most`` of ``rows`` rows lie."""
    return min(most * 2 ** 64 // rows, 2 ** 64 - 1) - 2 ** 63


def bounded_sample(rows: DataFrame, key: list[str], most: int) -> DataFrame:
    """The rows with the lowest hashes of ``key``: about ``most``, never more, or all if there are fewer."""
    n = rows.count()
    if n <= most:
        return rows
    place = F.xxhash64(F.lit("sample"), *key)
    return rows.where(place <= highest_hash(n, most)).orderBy(place, *key).limit(most)
