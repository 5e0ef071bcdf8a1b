"""Per-layer protein embeddings turned into labelled feature rows."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Source files of the embeddings and the temperature class each one stands for.
SOURCE_LABELS = {"embeddings_low.pkl": 0, "embeddings_medium.pkl": 1}
LAYERS = (12, 33)


def label_of(source_file: str = "source_file") -> F.Column:
    expr = None
    for name, label in SOURCE_LABELS.items():
        expr = F.when(F.col(source_file) == name, F.lit(label)) if expr is None else expr.when(
            F.col(source_file) == name, F.lit(label))
    return expr.cast("int")


def layer_rows(emb: DataFrame) -> DataFrame:
    """``accession, source_file, layer, rep`` with exact repeats collapsed and conflicting proteins dropped.

    A protein (accession, source_file) holding two different vectors for one
    layer is ambiguous and removed entirely.
    """
    d = emb.select("accession", "source_file", "layer", "rep").distinct()
    per_layer = d.groupBy("accession", "source_file", "layer").agg(
        F.count(F.lit(1)).alias("_n"), F.first("rep").alias("rep"))
    bad = per_layer.where(F.col("_n") > 1).select("accession", "source_file").distinct()
    return per_layer.join(bad, on=["accession", "source_file"], how="left_anti").drop("_n")


def feature_rows(emb: DataFrame) -> DataFrame:
    """One row per protein: ``accession, source_file, label, layers, features``.

    ``layers`` lists the protein's layers ascending and ``features`` joins
    their vectors in that order as doubles (NaN kept).
    """
    grouped = layer_rows(emb).groupBy("accession", "source_file").agg(
        F.array_sort(F.collect_list(F.struct("layer", "rep"))).alias("_lr"))
    return grouped.select(
        "accession", "source_file", label_of().alias("label"),
        F.transform("_lr", lambda s: s["layer"]).alias("layers"),
        F.flatten(F.transform("_lr", lambda s: F.transform(s["rep"], lambda v: v.cast("double")))).alias("features"),
    )


def fixed_layout_rows(emb: DataFrame, layers=LAYERS, width: int = 32) -> DataFrame:
    """One row per protein with ``features`` laid out layer by layer; a missing layer's entries are null."""
    rows = layer_rows(emb)
    wide = rows.groupBy("accession", "source_file").agg(
        *[F.max(F.when(F.col("layer") == l, F.col("rep"))).alias(f"_l{l}") for l in layers])
    null_block = F.array_repeat(F.lit(None).cast("double"), width)
    parts = [F.coalesce(F.transform(F.col(f"_l{l}"), lambda v: v.cast("double")), null_block) for l in layers]
    return wide.select("accession", "source_file", label_of().alias("label"), F.concat(*parts).alias("features"))


def complete_rows(emb: DataFrame) -> DataFrame:
    """Proteins with every layer present and no NaN or null value: ``accession, source_file, label, features``."""
    rows = fixed_layout_rows(emb)
    ok = F.forall("features", lambda v: v.isNotNull() & ~F.isnan(v))
    return rows.where(ok)


def group_centroids(emb: DataFrame) -> DataFrame:
    """Element-wise mean vector per (source_file, layer) over rows without NaN or null values, repeats included."""
    clean = emb.where(F.forall("rep", lambda v: v.isNotNull() & ~F.isnan(v)))
    vec = array_to_vector(F.transform("rep", lambda v: v.cast("double")))
    agg = clean.groupBy("source_file", "layer").agg(F.count(F.lit(1)).alias("n_rows"), Summarizer.mean(vec).alias("_m"))
    return agg.select("source_file", "layer", "n_rows", vector_to_array("_m").alias("centroid"))
