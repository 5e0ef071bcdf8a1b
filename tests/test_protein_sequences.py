"""Backlog and sequence-only baseline on small tables; records and embeddings are made up for the tests."""

import pytest

from cairn.plans import protein_sequences
from cairn.session import scratch_path

LOW, MEDIUM = "embeddings_low.pkl", "embeddings_medium.pkl"


@pytest.fixture
def tables(spark):
    folder = scratch_path(spark, "tables")
    organisms = [(1, 7, 5.0), (2, 7, 30.0), (3, 8, 25.0), (4, 9, 15.0), (5, 7, 6.0)]
    files = [("a", 7, ">sp|P1|N1 x\nMKV\n>sp|P2|N2 x\nMK\nAA\n>bad header\nMMM\n>sp||N3 x\nMMM\n>sp|P4|N4 x\n"),
             ("b", 8, ">sp|P5|N5 x\nMKL\n>sp|P5|N5 x\nMKL\n>sp|p5|N5 x\nMKL\n"), ("c", 9, ">sp|P9|N9 x\nMMM\n")]
    whole = [1.0] * 32
    vectors = [("P1", 12, whole, LOW), ("P1", 33, whole, LOW), ("P1", 12, whole, MEDIUM), ("P2", 12, whole, LOW), ("P2", 33, [float("nan")] * 32, LOW)]
    spark.createDataFrame(organisms, "line_no long, taxonomy_id long, topt_ave double").write.parquet(f"{folder}/organisms.parquet")
    spark.createDataFrame(files, "file_name string, taxonomy_id long, body string").write.parquet(f"{folder}/protein_fasta.parquet")
    spark.createDataFrame(vectors, "accession string, layer int, rep array<float>, source_file string").write.parquet(f"{folder}/protein_embeddings.parquet")
    return folder


def test_backlog_lists_what_lacks_a_complete_embedding(spark, tables):
    out = scratch_path(spark, "backlog")
    found = protein_sequences.embedding_backlog(spark, tables, out).collect()
    assert sorted(map(tuple, found)) == [
        ("low", "P2", "MKAA", "incomplete"), ("medium", "P1", "MKV", "incomplete"), ("medium", "P2", "MKAA", "missing"),
        ("medium", "P5", "MKL", "missing"), ("medium", "p5", "MKL", "missing")]
    assert {r["header"] for r in spark.read.parquet(f"{out}/quarantine").collect()} == {"bad header", "sp||N3 x"}


def test_backlog_is_empty_once_all_embeddings_are_complete(spark, tables):
    listed = protein_sequences.embedding_backlog(spark, tables).collect()
    done = {(r["accession"], LOW if r["cohort"] == "low" else MEDIUM) for r in listed} | {("P1", LOW)}
    rows = [(a, layer, [1.0] * 32, f) for a, f in done for layer in (12, 33)]
    spark.createDataFrame(rows, "accession string, layer int, rep array<float>, source_file string").write.mode("overwrite").parquet(f"{tables}/protein_embeddings.parquet")
    assert protein_sequences.embedding_backlog(spark, tables).collect() == []
