"""Jobs between landed protein sequences and the models trained on their embeddings."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import cohorts as co
from cairn.operators.embeddings import SOURCE_LABELS, complete_rows
from cairn.operators.evaluation import accuracy
from cairn.operators.linear import fit_logistic
from cairn.plans.protein_models import split_rows
from cairn.session import scratch_path
from cairn.sources.fasta import fasta_records
from cairn.sources.results import write_result_file
from cairn.tables import read_table

# The twenty amino acids by their one-letter codes.
AMINO_ACIDS = "ACDEFGHIKLMNPQRSTVWY"


def header_accession(header: str = "header") -> Column:
    """The text between the first and the second ``|`` of a record's header; null if there is none."""
    text = F.regexp_extract(header, r"^[^|]*\|([^|]*)\|", 1)
    return F.when(text != "", text)


def embedding_backlog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed proteins of both cohorts that have no complete embedding yet, with their sequences.

    ``state`` tells whether an embedding is ``missing`` or ``incomplete``.  Writes
    the list to ``<out>/backlog``, for the next embedding run, and the records
    without an accession to ``<out>/quarantine``.
    """
    out_dir = out_dir or scratch_path(spark, "embedding-backlog")
    members = co.cohort_members(read_table(spark, tables_dir, "organisms")).select("cohort", "taxonomy_id").distinct()
    records = members.join(fasta_records(read_table(spark, tables_dir, "protein_fasta")), "taxonomy_id").withColumn("accession", header_accession())
    records.where("accession is null").select("cohort", "taxonomy_id", "file_name", "record_no", "header").write.mode("overwrite").parquet(f"{out_dir}/quarantine")

    labels = {"low": 0, "medium": 1}
    files = {labels[c]: name for name, label in SOURCE_LABELS.items() for c in labels if labels[c] == label}
    source = F.when(F.col("cohort") == "low", files[0]).otherwise(files[1])
    landed = records.where("accession is not null and sequence != ''").select("cohort", "accession", "sequence", source.alias("source_file")).distinct()
    embeddings = read_table(spark, tables_dir, "protein_embeddings")
    key = ["accession", "source_file"]
    begun = embeddings.select(*key).distinct().withColumn("begun", F.lit(True))
    left = landed.join(complete_rows(embeddings).select(*key), key, "left_anti").join(begun, key, "left")
    left.select("cohort", "accession", "sequence", F.when(F.col("begun"), "incomplete").otherwise("missing").alias("state")).write.mode(
        "overwrite").parquet(f"{out_dir}/backlog")
    return spark.read.parquet(f"{out_dir}/backlog")


def sequence_shares(sequence: str = "sequence") -> Column:
    """The share of each amino acid in the sequence, and a tenth of the logarithm of its length."""
    text, n = F.upper(sequence), F.length(sequence)
    counts = [(n - F.length(F.replace(text, F.lit(a), F.lit("")))) / n for a in AMINO_ACIDS]
    return F.array(*counts, F.log(n.cast("double")) / 10)


def protein_no_embedding_study(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Temperature class from the sequence alone: logistic regression on its composition, scored on the test split.

    It takes the proteins and splits of the embedding models, but for those whose
    accession landed with several sequences or none.  Writes the result as
    ``<out>/logregNoEmbeddings_best_test_accuracies.csv``, beside which the
    leaderboard job finds those of other models.
    """
    out_dir = out_dir or scratch_path(spark, "no-embedding-study")
    records = fasta_records(read_table(spark, tables_dir, "protein_fasta")).select(header_accession().alias("accession"), "sequence")
    single = records.where("accession is not null").groupBy("accession").agg(F.min("sequence").alias("sequence"), F.max("sequence").alias("other")).where(
        "sequence = other and sequence != ''").drop("other")
    rows = split_rows(spark, tables_dir).select("accession", "label", "split").join(single, "accession").select(
        "split", F.col("label").cast("double").alias("label"), array_to_vector(sequence_shares()).alias("features")).persist()
    fit_rows = rows.where("split in ('train', 'val')")
    known = fit_rows.groupBy("label").count().collect()
    if len(known) > 1:
        scored = fit_logistic(fit_rows, "features", "label", C=1.0, max_iter=500, n_rows=sum(r["count"] for r in known)).transform(rows)
    else:
        scored = rows.withColumn("prediction", F.lit(known[0]["label"] if known else None).cast("double"))
    result = scored.agg(F.count(F.lit(1)).alias("n_rows"), accuracy(F.when(F.col("split") == "test", F.col("prediction")), "label").alias("test_accuracy")).first()
    row = ("No Embeddings", "C=1 Max_Iter = 500", result["test_accuracy"])
    write_result_file(spark, out_dir, "logregNoEmbeddings", [row])
    return spark.createDataFrame([(*row[:2], result["n_rows"], row[2])], "experiment string, best_hyperparameter string, n_rows long, test_accuracy double")
