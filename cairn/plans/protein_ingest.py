"""Protein ingest jobs: temperature cohorts, landed FASTA files and landed JSON search pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.fasta_header import HEADER_FIELDS
from cairn.operators import cohorts as co
from cairn.session import scratch_path
from cairn.sources.fasta import fasta_records, parsed_records
from cairn.sources.json_pages import flatten_results, page_summary, parse_pages
from cairn.tables import read_table

PARSED = HEADER_FIELDS + ["raw_header"]
FLAT = ["accession", "entry_id", "protein_name", "gene_names", "organism", "taxonomy_id", "length"]


def cohort_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organisms in the low (<= 10 C) or medium (20..40 C) growth-temperature cohort."""
    return co.cohort_members(read_table(spark, tables_dir, "organisms"))


def cohort_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first fifty medium-cohort organisms in file order."""
    return co.first_medium(read_table(spark, tables_dir, "organisms"), 50).select("line_no", "taxonomy_id", "topt_ave")


def scan_fasta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records (header and concatenated sequence) of every landed FASTA file."""
    return fasta_records(read_table(spark, tables_dir, "protein_fasta"))


def parse_fasta_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header fields of every landed record."""
    rec = parsed_records(read_table(spark, tables_dir, "protein_fasta"))
    return rec.select("file_name", "record_no", *PARSED)


def _mismatches(rec: DataFrame) -> DataFrame:
    return rec.where(~F.col("tax_id").eqNullSafe(F.col("taxonomy_id").cast("string")))


def key_mismatch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose parsed taxon differs from the file's requested taxon (unparsed headers included)."""
    rec = parsed_records(read_table(spark, tables_dir, "protein_fasta"))
    return _mismatches(rec).select("file_name", "record_no", "taxonomy_id", "tax_id", "accession")


def cohort_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed record of every cohort member, joined by requested taxon."""
    members = co.cohort_members(read_table(spark, tables_dir, "organisms"))
    rec = fasta_records(read_table(spark, tables_dir, "protein_fasta")).select("taxonomy_id", "file_name", "record_no")
    return co.member_records(members, rec).select("cohort", "line_no", "taxonomy_id", "file_name", "record_no")


def cohort_members_without_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort members whose taxon has no landed record at all."""
    members = co.cohort_members(read_table(spark, tables_dir, "organisms"))
    rec = fasta_records(read_table(spark, tables_dir, "protein_fasta"))
    return co.members_without_records(members, rec).select("line_no", "taxonomy_id", "cohort")


def protein_cohort_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole FASTA ingest: cohorts (all low, first fifty medium), their records, parsed headers.

    Writes ``<out>/low`` and ``<out>/medium`` record tables (CSV with header),
    ``<out>/low_taxon_mismatch`` (low-cohort records whose taxon differs from
    the requested one) and ``<out>/members_without_records``.
    """
    out_dir = out_dir or scratch_path(spark, "protein-ingest")
    members = co.ingest_members(read_table(spark, tables_dir, "organisms")).persist()
    rec = parsed_records(read_table(spark, tables_dir, "protein_fasta"))
    joined = co.member_records(members, rec).select(
        "cohort", "line_no", "taxonomy_id", "file_name", "record_no", *PARSED, "sequence").persist()
    for cohort in ("low", "medium"):
        joined.where(F.col("cohort") == cohort).drop("cohort").write.mode("overwrite").option(
            "header", True).csv(f"{out_dir}/{cohort}")
    _mismatches(joined.where(F.col("cohort") == "low")).select(
        "line_no", "taxonomy_id", "file_name", "record_no", "tax_id", "accession").write.mode("overwrite").option(
        "header", True).csv(f"{out_dir}/low_taxon_mismatch")
    co.members_without_records(members, rec).select("line_no", "taxonomy_id", "cohort").write.mode(
        "overwrite").option("header", True).csv(f"{out_dir}/members_without_records")
    return joined


def scan_json_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity, result count and next link of every landed search page."""
    return page_summary(read_table(spark, tables_dir, "protein_pages"))


def flatten_json_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven flat fields per search result of every valid page."""
    return flatten_results(read_table(spark, tables_dir, "protein_pages"))


def protein_json_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole JSON ingest: cohort members' results from every valid page of their taxon.

    Writes ``<out>/invalid_pages``, ``<out>/taxon_mismatch`` (results whose
    taxon differs from the requested one, a missing taxon included) and the
    ``<out>/low`` and ``<out>/medium`` result tables as CSV.
    """
    out_dir = out_dir or scratch_path(spark, "protein-json-ingest")
    members = co.ingest_members(read_table(spark, tables_dir, "organisms"))
    pages = read_table(spark, tables_dir, "protein_pages")
    parse_pages(pages).where(~F.col("valid")).select("page_url", "taxonomy_id", "page_no").write.mode(
        "overwrite").option("header", True).csv(f"{out_dir}/invalid_pages")
    flat = flatten_results(pages.withColumnRenamed("taxonomy_id", "requested_taxon"), keep=["requested_taxon"])
    joined = co.member_records(members, flat.withColumnRenamed("taxonomy_id", "result_taxon")
                               .withColumnRenamed("requested_taxon", "taxonomy_id")).persist()
    joined.where(~F.col("result_taxon").eqNullSafe(F.col("taxonomy_id"))).select(
        "line_no", "taxonomy_id", "page_url", "position", "accession", "result_taxon").write.mode(
        "overwrite").option("header", True).csv(f"{out_dir}/taxon_mismatch")
    out = joined.select("cohort", "line_no", "page_url", "position", "accession", "entry_id", "protein_name",
                        "gene_names", "organism", F.col("result_taxon").alias("taxonomy_id"), "length")
    for cohort in ("low", "medium"):
        out.where(F.col("cohort") == cohort).drop("cohort").write.mode("overwrite").option(
            "header", True).csv(f"{out_dir}/{cohort}")
    return out
