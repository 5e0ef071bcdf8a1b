"""Income classification jobs over the survey table (``census``)."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.labels import high_income
from cairn.operators.encoding import (apply_sparse_one_hot, fit_sparse_one_hot, fit_vocabulary,
                                      one_hot_long)
from cairn.operators.evaluation import accuracy
from cairn.operators.linear import fit_logistic, logistic_probability
from cairn.operators.profile import distinct_profile as profile_columns
from cairn.operators.profile import write_profile
from cairn.session import cut, scratch_path
from cairn.tables import read_table

NUMERIC = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
CATEGORICAL = ["workclass", "education", "marital_status", "occupation", "relationship", "race", "sex",
               "native_country"]
PROFILED = NUMERIC + CATEGORICAL + ["income"]
ITERATION_LIMITS = [20, 50, 100, 500, 1000, 2000, 4000, 7000]


def census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "census")


def binary_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-income target per survey row (trailing dots of the test file tolerated)."""
    return census(spark, tables_dir).select("record_id", "source", high_income("income").alias("label"))


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active one-hot features per survey row with their positions in the sorted vocabulary."""
    df = census(spark, tables_dir)
    vocab = fit_vocabulary(df, CATEGORICAL)
    return one_hot_long(df, ["record_id"], CATEGORICAL, vocab)


def distinct_profile(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct values of every survey column in order of first appearance.

    Also writes them as one CSV with a column per survey column, padded with empty cells.
    """
    profile = cut(profile_columns(census(spark, tables_dir), "record_id", PROFILED))
    write_profile(profile, PROFILED, out_dir or scratch_path(spark, "distinct-profile"))
    return profile


def _labelled_complete(df: DataFrame) -> DataFrame:
    cond = None
    for c in NUMERIC:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond).withColumn("label", high_income("income").cast("double"))


def income_design(df: DataFrame, fit_rows: DataFrame) -> DataFrame:
    """``features`` = six unscaled numbers + sorted one-hot categories fitted on ``fit_rows``."""
    enc = fit_sparse_one_hot(fit_rows, CATEGORICAL)
    coded = apply_sparse_one_hot(enc, df, CATEGORICAL)
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    return assembler.transform(coded).select("record_id", "source", "label", "features")


def _score_by_source(model, design: DataFrame) -> DataFrame:
    scored = logistic_probability(model, design).withColumn(
        "pred", (F.col("probability_1") >= 0.5).cast("double"))
    return scored.groupBy("source").agg(F.count(F.lit(1)).alias("n_rows"), accuracy("pred", "label").alias("accuracy"))


def _logreg(spark: SparkSession, tables_dir: str, penalty: str) -> DataFrame:
    rows = _labelled_complete(census(spark, tables_dir))
    design = income_design(rows, rows.where(F.col("source") == "data")).persist()
    train = design.where(F.col("source") == "data")
    model = fit_logistic(train, "features", "label", C=1.0, max_iter=1000, penalty=penalty)
    return _score_by_source(model, design).select("source", F.col("n_rows").cast("long"), "accuracy")


def logreg_l2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L2 logistic regression (C=1) fitted on the data file, accuracy on both files."""
    return _logreg(spark, tables_dir, "l2")


def logreg_l1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L1 logistic regression (C=1) fitted on the data file, accuracy on both files."""
    return _logreg(spark, tables_dir, "l1")


def income_iteration_study(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole income job: profile, encode, fit L2 logistic regression at growing iteration limits.

    Writes ``<out>/profile`` (one column per survey column, padded) and
    ``<out>/sweep`` (``max_iter, train_acc, test_acc`` without header) as CSV.
    """
    out_dir = out_dir or scratch_path(spark, "income-study")
    raw = census(spark, tables_dir)
    write_profile(profile_columns(raw, "record_id", PROFILED), PROFILED, f"{out_dir}/profile")
    rows = _labelled_complete(raw)
    design = income_design(rows, rows).persist()
    train = design.where(F.col("source") == "data").persist()
    n = train.count()
    results = []
    for limit in ITERATION_LIMITS:
        model = fit_logistic(train, "features", "label", C=1.0, max_iter=limit, n_rows=n)
        acc = {r["source"]: r["accuracy"] for r in _score_by_source(model, design).collect()}
        results.append((limit, acc.get("data"), acc.get("test")))
    sweep = spark.createDataFrame(results, "max_iter int, train_acc double, test_acc double")
    sweep.coalesce(1).write.mode("overwrite").option("header", False).csv(f"{out_dir}/sweep")
    return sweep
