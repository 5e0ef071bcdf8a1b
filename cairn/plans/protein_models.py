"""Protein temperature-class models on per-layer embeddings (``protein_embeddings``).

Feature rows are one per protein (accession, source file); the label is the
cohort of the source file (0 low, 1 medium).  Model jobs use the complete
rows (both layers, no NaN) and a seeded stratified 80.1 / 9.9 / 10 split.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import embeddings as emb_ops
from cairn.operators.evaluation import accuracy
from cairn.operators.linear import fit_logistic, fit_squared_hinge_svm, logistic_probability
from cairn.operators.splits import random_holdout, stratified_split
from cairn.operators.svd import describe_components, fit_uncentred_svd
from cairn.session import cut, scratch_path
from cairn.tables import read_table

SEED = 42
DIM = 64
KEY = ["accession", "source_file"]
C_GRID = [0.01, 0.1, 1.0, 10.0, 100.0]
ITER_GRID = [1, 2, 3, 4, 5, 10, 20, 100]


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "protein_embeddings")


def flatten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each protein's layers ascending and their vectors joined in that order."""
    return emb_ops.feature_rows(embeddings(spark, tables_dir))


def protein_feature_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole feature job: 64 values per protein (layer 12, then 33; nulls for a missing layer) and its label.

    Writes the combined wide table ``feature_12_0 .. feature_33_31, label`` as
    CSV with low rows before medium rows.
    """
    rows = emb_ops.fixed_layout_rows(embeddings(spark, tables_dir))
    wide = rows.select(*[F.get(F.col("features"), i).alias(f"feature_{layer}_{j}")
                         for i, (layer, j) in enumerate((l, j) for l in emb_ops.LAYERS for j in range(32))],
                       "label", "accession", "source_file")
    (wide.orderBy("label", "accession", "source_file").drop("accession", "source_file").write.mode("overwrite")
     .option("header", True).csv(out_dir or scratch_path(spark, "protein-features")))
    return rows


def cluster_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean embedding per (source file, layer) over rows without NaN or null values."""
    return emb_ops.group_centroids(embeddings(spark, tables_dir))


def split_random(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded hold-out of exactly ceil(20%) of the protein feature rows."""
    rows = emb_ops.feature_rows(embeddings(spark, tables_dir)).select(*KEY)
    return random_holdout(rows, KEY, SEED).select(*KEY, "split")


def split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows with their stratified ``split`` (test 10%, then val 11% of the rest, train)."""
    rows = emb_ops.complete_rows(embeddings(spark, tables_dir))
    return cut(stratified_split(rows, KEY, "label", SEED))


def split_stratified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_rows(spark, tables_dir).select(*KEY, "label", "split")


def _svd(spark: SparkSession, tables_dir: str):
    rows = emb_ops.complete_rows(embeddings(spark, tables_dir)).persist()
    return rows, fit_uncentred_svd(rows, DIM)


def svd_explained_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explained-variance ratio of each uncentred component of the complete feature rows, with running total."""
    _, model = _svd(spark, tables_dir)
    return describe_components(spark, model)


def svd_select_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest rank reaching 95% cumulative explained variance."""
    _, model = _svd(spark, tables_dir)
    r = model.rank_for(0.95)
    return spark.createDataFrame([(r, float(model.cumulative[r - 1]))], "rank int, cumulative double")


def svd_project(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Project complete rows onto the leading components keeping 95% of variance; the components are saved."""
    rows, model = _svd(spark, tables_dir)
    model.save(spark, model_dir or scratch_path(spark, "svd-components"))
    return model.project(rows.select(*KEY, "features"), model.rank_for(0.95)).select(*KEY, "svd")


def _vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("vec", array_to_vector("features")).withColumn("y", F.col("label").cast("double"))


def _fit(kind: str, train: DataFrame, C: float, max_iter: int):
    if kind == "logreg":
        return fit_logistic(train, "vec", "y", C=C, max_iter=max_iter)
    return fit_squared_hinge_svm(train, "features", "label", DIM, C=C, max_iter=max_iter)


def _predict(kind: str, model, df: DataFrame) -> DataFrame:
    if kind == "logreg":
        return logistic_probability(model, df).withColumn("pred", (F.col("probability_1") >= 0.5).cast("int"))
    return df.withColumn("pred", (model.decision("features") > 0).cast("int"))


def _accuracy_by_split(kind: str, model, df: DataFrame) -> dict:
    rows = _predict(kind, model, df).groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), accuracy("pred", "label").alias("acc")).collect()
    return {r["split"]: (r["n"], r["acc"]) for r in rows}


def sweep_linear(kind: str, data: DataFrame, grid: list[tuple[float, int]]) -> list[tuple]:
    train = data.where(F.col("split") == "train").persist()
    fit_eval = data.where(F.col("split").isin("train", "val"))
    out = []
    for C, it in grid:
        acc = _accuracy_by_split(kind, _fit(kind, train, C, it), fit_eval)
        out.append((C, it, acc.get("train", (0, None))[1], acc.get("val", (0, None))[1]))
    return out


def model_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _vectors(split_rows(spark, tables_dir)).persist()


def sweep_regularization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and validation accuracy of logistic regression (500 iterations) and the SVM (1000) for each C."""
    data = model_data(spark, tables_dir)
    rows = []
    for kind, iters in (("logreg", 500), ("svm", 1000)):
        rows += [(kind, c, tr, va) for c, _, tr, va in sweep_linear(kind, data, [(c, iters) for c in C_GRID])]
    return spark.createDataFrame(rows, "model string, c double, train_acc double, val_acc double")


def sweep_iterations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and validation accuracy of logistic regression and the SVM (C = 1) as the iteration limit grows."""
    data = model_data(spark, tables_dir)
    rows = []
    for kind in ("logreg", "svm"):
        rows += [(kind, it, tr, va) for _, it, tr, va in sweep_linear(kind, data, [(1.0, i) for i in ITER_GRID])]
    return spark.createDataFrame(rows, "model string, max_iter int, train_acc double, val_acc double")


def _first_best(results: list[tuple], value_index: int):
    best = None
    for r in results:
        if r[3] is not None and (best is None or r[3] > best[3]):
            best = r
    return best[value_index] if best else None


def _format_c(c: float) -> str:
    return f"C={c:g}"


def linear_study(spark: SparkSession, tables_dir: str, kind: str, c_iters: int,
                 out_dir: str | None = None) -> DataFrame:
    """Whole sweep-select-refit study for one linear model kind (``logreg`` or ``svm``).

    Sweeps C (at ``c_iters`` iterations) and the iteration limit (at C = 1) on
    train, picks each sweep's first best by validation accuracy, refits it on
    train plus validation and scores test.  Writes per-setting accuracies and
    the ``Experiment, Best Hyperparameter, Test Accuracy`` table (four decimals).
    """
    out_dir = out_dir or scratch_path(spark, f"{kind}-study")
    data = model_data(spark, tables_dir)
    c_res = sweep_linear(kind, data, [(c, c_iters) for c in C_GRID])
    it_res = sweep_linear(kind, data, [(1.0, i) for i in ITER_GRID])
    settings = [("C sweep", c, it, tr, va) for c, it, tr, va in c_res] + [
        ("max_iter sweep", c, it, tr, va) for c, it, tr, va in it_res]
    spark.createDataFrame(settings, "experiment string, c double, max_iter int, train_acc double, val_acc double") \
        .coalesce(1).write.mode("overwrite").option("header", True).csv(f"{out_dir}/settings")
    refit_rows = data.where(F.col("split").isin("train", "val")).persist()
    test = data.where(F.col("split") == "test")
    out = []
    best_c = _first_best(c_res, 0)
    best_it = _first_best(it_res, 1)
    for name, C, it, label in (("C sweep", best_c, c_iters, _format_c(best_c) if best_c is not None else None),
                               ("max_iter sweep", 1.0, best_it, f"max_iter={best_it}")):
        if C is None or it is None:
            continue
        acc = _accuracy_by_split(kind, _fit(kind, refit_rows, C, it), test).get("test", (0, None))[1]
        out.append((name, label, acc))
    result = spark.createDataFrame(out, "experiment string, best_hyperparameter string, test_accuracy double")
    result.select(F.col("experiment").alias("Experiment"), F.col("best_hyperparameter").alias("Best Hyperparameter"),
                  F.format_number("test_accuracy", 4).alias("Test Accuracy")).coalesce(1).write.mode(
        "overwrite").option("header", True).csv(f"{out_dir}/best")
    return result


def protein_logreg_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linear_study(spark, tables_dir, "logreg", 500)


def protein_svm_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linear_study(spark, tables_dir, "svm", 1000)


def linear_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared-hinge linear SVM (C = 1) fitted on train, accuracy on every split."""
    data = model_data(spark, tables_dir)
    model = fit_squared_hinge_svm(data.where(F.col("split") == "train"), "features", "label", DIM, C=1.0, max_iter=1000)
    return _predict("svm", model, data).groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"), accuracy("pred", "label").alias("accuracy"))


def batch_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-1 probability and predicted class of every complete row, from L2 logistic regression on train + val."""
    data = model_data(spark, tables_dir)
    model = fit_logistic(data.where(F.col("split").isin("train", "val")), "vec", "y", C=1.0, max_iter=1000)
    scored = logistic_probability(model, data)
    return scored.select(*KEY, F.col("probability_1").alias("probability"),
                         (F.col("probability_1") > 0.5).cast("int").alias("predicted"))
