"""Session-level helpers: shared scratch folders, lineage cuts and size-checked joins."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a per-group model table may have before it is joined
# by shuffle instead of broadcast.  Model tables hold a few numbers per row.
BROADCAST_ROW_LIMIT = 2_000_000
# Rows are handed to Python workers in batches of about this size.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Bound what Spark hands to a Python worker at once by its bytes, unless the session does so already.

    Spark counts rows by default, and ten thousand long texts need far more memory than as many numbers.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, str(BATCH_BYTES))


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Iterative operators cut lineage there and jobs write their outputs below it
    when the caller gives no output folder.  It must be on storage every
    executor can reach, so it is read from the session and never invented.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root and sc.master.startswith("local"):
        # A local-mode session runs every executor on this machine, so a local
        # folder is shared storage here; a cluster must name its own.
        root = tempfile.mkdtemp(prefix="cairn-checkpoint-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage"
        )
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def written_for_now(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """``rows`` written to a fresh scratch folder, which is removed at the end: read them only before."""
    spark, path = rows.sparkSession, scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and drop its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def join_model(big: DataFrame, model: DataFrame, on: list[str], how: str = "inner",
               row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a per-group model table to a large table.

    The model side is broadcast only after counting it: it grows with the number
    of groups, not rows, but a table with millions of groups is still joined by
    shuffle (where adaptive execution splits a skewed hot group).
    """
    n = model.count()
    if n <= row_limit:
        return big.join(F.broadcast(model), on=on, how=how)
    return big.join(model, on=on, how=how)


def uniform(seed, *parts) -> F.Column:
    """A deterministic draw in (0, 1) from the md5 of ``seed`` and ``parts``.

    It depends only on the values, never on partitioning or row order, so every
    engine that can compute md5 can reproduce it.
    """
    key = F.concat_ws("|", F.lit(str(seed)), *[F.coalesce(F.col(p).cast("string") if isinstance(p, str) else p.cast("string"), F.lit("")) for p in parts])
    h = F.conv(F.substring(F.md5(key), 1, 13), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(float(2 ** 52))
