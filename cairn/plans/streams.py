"""Streaming ingest over the landed tables, run until every file present has been processed.

Each function treats its table, a folder of part files or a single file, as the
landing place, keeps its checkpoint and output below the shared checkpoint
folder, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.session import scratch_path
from cairn.streaming import jobs
from cairn.streaming.landing import finish, landing_folder
from cairn.tables import read_table


def fasta_landing_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Parse every landed FASTA file exactly once into a records table."""
    out = out or scratch_path(spark, "fasta-stream")
    schema = read_table(spark, tables_dir, "protein_fasta").schema
    finish(jobs.fasta_stream(spark, landing_folder(tables_dir, "protein_fasta"), schema, out, f"{out}/_checkpoint"))
    return jobs.fasta_records_table(spark, out)


def protein_pages_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Flatten every valid landed search page exactly once; invalid pages are quarantined."""
    out = out or scratch_path(spark, "pages-stream")
    schema = read_table(spark, tables_dir, "protein_pages").schema
    finish(jobs.pages_stream(spark, landing_folder(tables_dir, "protein_pages"), schema, out, f"{out}/_checkpoint"))
    return jobs.page_records_table(spark, out)


def ratings_stream_upsert(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Latest valid rating per (user, film) from the rating event stream; invalid events are quarantined."""
    out = out or scratch_path(spark, "ratings-upsert")
    schema = read_table(spark, tables_dir, "ratings").schema
    finish(jobs.ratings_upsert_stream(spark, landing_folder(tables_dir, "ratings"), schema, read_table(spark, tables_dir, "raters"),
                                    read_table(spark, tables_dir, "films"), out, f"{out}/_checkpoint"))
    return jobs.latest_ratings_table(spark, out)


def training_log_stream_merge(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One metric row per (run, epoch, split) merged from the streamed training log."""
    out = out or scratch_path(spark, "log-merge")
    schema = read_table(spark, tables_dir, "training_log").schema
    finish(jobs.training_log_stream(spark, landing_folder(tables_dir, "training_log"), schema, out, f"{out}/_checkpoint"))
    return jobs.merged_metrics_table(spark, out).select("run_id", "epoch", "split", "accuracy", "loss", "rmse", "logged_at")
