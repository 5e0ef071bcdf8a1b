"""Landed JSON search pages: validation and flattening, each body parsed once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_END = "end of the page 5d1c0f6e"


def parse_pages(pages: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``_page`` (the page as a variant, null if invalid) and ``valid``.

    A page is valid when its body is one well-formed JSON object, whatever its
    fields hold; white space around it is allowed.  Of a name that an object
    repeats, the last value counts.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops at the end of the first value, so a mark behind the body shows whether it got there.
    values = F.try_parse_json(F.concat(F.lit("["), F.col(body_col), F.lit(f',"{_END}"]')))
    listed = F.try_variant_get(values, "$", "array<variant>")
    valid = F.col(body_col).rlike(r"^\s*\{") & (F.size(listed) == 2) & (F.try_variant_get(values, "$[1]", "string") == _END)
    return (pages.withColumn("_values", F.when(valid, listed)).withColumn("valid", F.col("_values").isNotNull())
            .withColumn("_page", F.col("_values")[0]).drop("_values"))


def page_summary(pages: DataFrame) -> DataFrame:
    """``page_url, taxonomy_id, page_no, valid, n_results, next_url`` per page."""
    p = parse_pages(pages)
    return p.select(
        "page_url", "taxonomy_id", "page_no", "valid",
        F.size(F.try_variant_get("_page", "$.results", "array<variant>")).cast("int").alias("n_results"),
        F.try_variant_get("_page", "$.links.next", "string").alias("next_url"),
    )


def flatten_results(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per result of a valid page: ``page_url, position`` and seven flat fields.

    ``gene_names`` joins the present, non-empty gene names in order with
    ``", "`` and is ``""`` when there are none.
    """
    keep = keep or []
    p = parse_pages(pages).where(F.col("valid"))
    ex = p.select("page_url", *keep, F.posexplode(F.try_variant_get("_page", "$.results", "array<variant>")).alias("position", "r"))
    field = lambda path, kind: F.try_variant_get("r", path, kind)
    names = F.filter(F.transform(field("$.genes", "array<variant>"), lambda g: F.try_variant_get(g, "$.geneName.value", "string")),
                     lambda v: v.isNotNull() & (v != ""))
    return ex.select(
        "page_url", *keep, F.col("position").cast("int").alias("position"),
        field("$.primaryAccession", "string").alias("accession"),
        field("$.uniProtkbId", "string").alias("entry_id"),
        field("$.proteinDescription.recommendedName.fullName.value", "string").alias("protein_name"),
        F.coalesce(F.array_join(names, ", "), F.lit("")).alias("gene_names"),
        field("$.organism.scientificName", "string").alias("organism"),
        field("$.organism.taxonId", "long").alias("taxonomy_id"),
        field("$.sequence.length", "int").alias("length"),
    )
