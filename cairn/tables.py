"""Reading the input tables: one Parquet file (or folder) per table below a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.session import bound_batches


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (``<tables_dir>/<name>.parquet``)."""
    bound_batches(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
