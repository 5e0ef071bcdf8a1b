"""Assigning rows to shards by jump consistent hashing, with gapless slots inside each shard.

A key walks through ever larger shard numbers; each jump is drawn from the key
and the number of jumps so far, and the last shard number below the shard count
is the key's shard.  The walk does not depend on the shard count, so one more
shard takes rows only into itself, about ``1 / (shards + 1)`` of them, and no
ring table is kept anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.tables import read_table

SHARDS = 24
# A row of slot counts stands for this many slots at most, so no array grows with a group of equal rows.
SLOTS_PER_STEP = 100_000


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of ``key`` among ``shards`` shards, 0 to ``shards - 1``.

    The key's value alone decides; equal keys, nulls among them, share a shard.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    # A uniform draw in (0, 1] from the key and the number of the jump.
    draw = lambda jump: (F.shiftrightunsigned(F.xxhash64(key, jump), 11) + F.lit(1)) / F.lit(float(1 << 53))
    start = F.struct(F.lit(0.0).alias("at"), F.lit(0.0).alias("next"))
    walk = F.aggregate(
        F.sequence(F.lit(0), F.lit(shards)), start,
        lambda s, jump: F.when(s["next"] >= shards, s).otherwise(
            F.struct(s["next"].alias("at"), F.floor((s["next"] + 1) / draw(jump)).cast("double").alias("next"))))
    return walk["at"].cast("int")


def with_slots(rows: DataFrame, shard: str, slot: str = "slot", buckets: int = 1024) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in a way that only their values decide.

    Rows are spread over ``buckets`` by the hash of all their columns.  Equal
    rows are counted before the shuffle and get neighbouring numbers, so neither
    a large shard nor a row that repeats without end meets in one task.
    """
    columns = rows.columns
    counted = (rows.withColumn("_bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets)))
               .groupBy("_bucket", *columns).agg(F.count(F.lit(1)).alias("_n")))
    sizes = counted.groupBy(F.col(shard).alias("_shard"), "_bucket").agg(F.sum("_n").alias("_size"))
    before = Window.partitionBy("_shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_shard", "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    inside = (Window.partitionBy(shard, "_bucket").orderBy(*columns)
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (counted.withColumn("_before", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
              .join(starts.withColumnRenamed("_bucket", "_b"),
                    (F.col(shard) == F.col("_shard")) & (F.col("_bucket") == F.col("_b"))))
    first = F.col("_start") + F.col("_before")
    steps = placed.select(*columns, (first + F.col("_n")).alias("_end"),
                          F.explode(F.sequence(first, first + F.col("_n") - 1, F.lit(SLOTS_PER_STEP))).alias("_from"))
    return steps.select(*columns, F.explode(F.sequence(
        F.col("_from"), F.least(F.col("_from") + SLOTS_PER_STEP, F.col("_end")) - 1)).alias(slot))


def write_shards(rows: DataFrame, key: str, shards: int, path: str, parts: int = 1) -> None:
    """Write ``rows`` below ``path`` as one folder per shard, ``shard=0`` and so on, in ``parts`` files each."""
    placed = rows.withColumn("shard", jump_shard(F.col(key), shards))
    spread = F.pmod(F.xxhash64(*rows.columns), F.lit(parts))
    placed.repartition(shards * parts, "shard", spread).write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of 24 shards by its id.

    ``size`` is the text's UTF-8 bytes plus 8 and ``text_crc32`` its checksum; a
    null text counts as empty.  ``grown_shard`` is the shard with 25 shards.
    Repeated rows get slots of their own, and an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), SHARDS).alias("shard"), jump_shard(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))
    return with_slots(rows, "shard").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
