"""Mixing sources to target weights by Pareto order sampling.

Every document has a number of expected copies.  Its whole part is taken for
certain; the rest is an inclusion probability.  Documents are ranked by random
odds divided by inclusion odds, and each source takes them in that order until
its target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.decisions import join_decisions
from cairn.session import cut
from cairn.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3
SEED = 17
FILL_ROUNDS = 2


def source_targets(sizes: DataFrame, source: str, size: str, cycle: tuple[int, ...] = (1, 2, 3),
                   most: int = MOST_COPIES) -> DataFrame:
    """The words that each source should give, from a table of one row per source.

    Sources in the order of their code points, null last, weigh the numbers of
    ``cycle`` in turn and share the total size by weight.  No source gives more
    than ``most`` times its size: sources are capped in the order in which a
    growing share reaches their cap, and the rest share what remains.
    """
    everything = Window.partitionBy()
    by_name = Window.partitionBy().orderBy(F.col(source).asc_nulls_last())
    by_cap = Window.partitionBy().orderBy("_level", F.col(source).asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(cycle)
    weighed = (sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, cycle)), (place + 1).cast("int")))
               .withColumn("_level", most * F.col(size) / F.col("_weight"))
               .withColumn("_total", F.sum(size).over(everything)))
    upto = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(0, Window.unboundedFollowing)
    # The share for a weight of 1 if every source before this one is capped and none from here on is.
    share = ((F.col("_total") - most * F.coalesce(F.sum(size).over(upto), F.lit(0)))
             / F.sum("_weight").over(onward))
    return (weighed.withColumn("_share", share)
            .withColumn("_final", F.min(F.when(F.col("_share") <= F.col("_level"), F.struct("_level", "_share")))
                        .over(everything)["_share"])
            .select(source, size, F.least(F.col("_final") * F.col("_weight"),
                                          (most * F.col(size)).cast("double")).alias("target")))


def take_to_targets(rows: DataFrame, source: str, size: str, order: list[Column], targets: DataFrame,
                    preference: Column | None = None, seed: int = SEED, most: int = MOST_COPIES,
                    buckets: int = 4096) -> DataFrame:
    """Add ``copies``, ``source_size`` and ``target`` to every row.

    ``targets`` has one row per source, as from :func:`source_targets`.  A row
    expects target / source size copies, times its ``preference`` where one is
    given, and never gets more than ``most``.  ``order`` names what tells rows
    apart; the draw depends only on it and the seed, so a rerun takes the same
    rows.  Rows of size 0 are taken no extra time.

    The order of a source is cut without sorting it: words are summed in
    ``buckets`` ranges of the rank, and only the range in which the target falls
    is ranked row by row.
    """
    liking = F.lit(1.0) if preference is None else F.greatest(F.coalesce(preference.cast("double"), F.lit(0.0)), F.lit(0.0))
    liked = rows.withColumn("_like", liking).withColumn("_source", F.col(source))
    totals = liked.groupBy("_source").agg(F.sum(F.col("_like") * F.col(size)).alias("_liked"))
    plan = (targets.select(F.col(source).alias("_s"), F.col(size).alias("source_size"), "target")
            .join(totals, F.col("_s").eqNullSafe(F.col("_source"))).drop("_source"))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *order), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    expected = F.when(F.col("_liked") > 0, F.least(F.col("target") * F.col("_like") / F.col("_liked"), F.lit(float(most)))
                      ).otherwise(F.lit(0.0))
    rest = F.col("_expected") - F.col("_whole")
    # Random odds over inclusion odds, brought to the range 0 to 1; rows without a remaining chance have no rank.
    odds = (F.col("_draw") / (1 - F.col("_draw"))) * ((1 - rest) / rest)
    ranked = (liked.join(plan, F.col("_source").eqNullSafe(F.col("_s"))).drop("_s")
              .withColumn("_draw", draw).withColumn("_expected", expected)
              .withColumn("_whole", F.floor("_expected").cast("long"))
              .withColumn("_rank", F.when((rest > 0) & (F.col(size) > 0), odds / (1 + odds)))
              .withColumn("_bucket", F.least(F.floor(F.col("_rank") * buckets), F.lit(buckets - 1)).cast("int")))
    # What whole copies leave open, and the range of ranks in which the running sum of words passes it.
    sums = ranked.groupBy("_source", "_bucket").agg(
        F.sum(F.when(F.col("_bucket").isNotNull(), F.col(size))).alias("_words"),
        F.sum(F.col("_whole") * F.col(size)).alias("_certain"), F.first("target").alias("_target"))
    running = Window.partitionBy("_source").orderBy(F.col("_bucket").asc_nulls_first())
    cuts = (sums.withColumn("_open", F.col("_target") - F.sum("_certain").over(Window.partitionBy("_source")))
            .withColumn("_upto", F.coalesce(F.sum("_words").over(running), F.lit(0)))
            .groupBy(F.col("_source").alias("_s")).agg(
                F.first("_open").alias("_open"),
                F.min(F.when(F.col("_upto") > F.col("_open"), F.col("_bucket"))).alias("_cut"),
                F.max(F.when(F.col("_upto") <= F.col("_open"), F.col("_upto"))).alias("_below")))
    placed = ranked.join(cuts, F.col("_source").eqNullSafe(F.col("_s"))).drop("_s")
    at_cut = F.coalesce(F.col("_bucket") == F.col("_cut"), F.lit(False))
    in_order = Window.partitionBy("_source", "_bucket").orderBy("_rank", *order)
    clear = placed.where(~at_cut).withColumn("_extra", F.coalesce(
        (F.col("_bucket") < F.coalesce("_cut", F.lit(buckets))).cast("long"), F.lit(0)))
    close = placed.where(at_cut).withColumn("_extra", (
        F.coalesce("_below", F.lit(0)) + F.sum(size).over(in_order) <= F.col("_open")).cast("long"))
    # Written after each round, so that no plan holds them all.
    taken = cut(clear.unionByName(close))
    for _ in range(FILL_ROUNDS):
        taken = cut(_fill_gaps(taken, size, order))
    return taken.select(
        *rows.columns, "source_size", "target", (F.col("_whole") + F.col("_extra")).alias("copies"))


def _fill_gaps(taken: DataFrame, size: str, order: list[Column]) -> DataFrame:
    """Let each source take the one further row whose size comes nearest to what it still lacks, if that helps."""
    gaps = taken.groupBy(F.col("_source").alias("_s")).agg(
        (F.first("_open") - F.sum(F.col("_extra") * F.col(size))).alias("_gap"))
    row = F.struct("_rank", *[column.alias(f"_o{i}") for i, column in enumerate(order)])
    best = (taken.where((F.col("_extra") == 0) & F.col("_rank").isNotNull())
            .join(gaps, F.col("_source").eqNullSafe(F.col("_s")))
            .withColumn("_off", F.abs(F.col(size) - F.col("_gap"))).where(F.col("_off") < F.col("_gap"))
            .groupBy("_s").agg(F.min(F.struct("_off", row.alias("_row")))["_row"].alias("_best")))
    return (taken.join(best, F.col("_source").eqNullSafe(F.col("_s")), "left").drop("_s")
            .withColumn("_extra", F.when(row == F.col("_best"), 1).otherwise(F.col("_extra"))).drop("_best"))


def with_word_count(documents: DataFrame) -> DataFrame:
    """Add ``size``, the number of words in ``text``; a null text has none."""
    return documents.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))


def copies_in_mix(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``print`` (a hash of the text), ``size``, ``source_size``, ``target`` and ``copies`` of each row."""
    # Written once, since the texts are only needed for their sizes and prints.
    sized = cut(with_word_count(documents.select("doc_id", "text", "source")).select(
        "doc_id", "source", "size", F.xxhash64("text").alias("print")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("size")), "source", "size")
    return take_to_targets(sized, "source", "size", [F.col("doc_id"), F.col("print")], targets).drop("source")


def repeat_to_mix(documents: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken."""
    copies = copies_in_mix(documents).where("copies > 0").groupBy("doc_id", "print").agg(F.max("copies").alias("_copies"))
    taken = join_decisions(documents, copies, "inner")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).drop("_copy", "_copies")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of all documents takes from each of them.

    ``size`` counts the words of a text (null: 0), ``target`` is what the
    document's source should give, and ``taken`` is size times copies.  A null
    source is a source.  Repeated rows are drawn together.
    """
    return copies_in_mix(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
