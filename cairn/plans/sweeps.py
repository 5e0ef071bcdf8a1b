"""Hyperparameter sweeps that go on where they stopped."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.plans import protein_models as pm
from cairn.session import scratch_path

SETTING = ["model", "c", "max_iter"]
METRICS = "model string, c double, max_iter int, data string, train_acc double, val_acc double"
# Every setting of both linear models: C at the full number of iterations, and the iteration limit at C = 1.
GRID = [(kind, c, most) for kind, most in (("logreg", 500), ("svm", 1000)) for c in pm.C_GRID] + [
    (kind, 1.0, i) for kind in ("logreg", "svm") for i in pm.ITER_GRID]


def recorded_settings(spark: SparkSession, table: str) -> DataFrame:
    """All settings written to ``table`` so far; a setting counts once its file is complete."""
    return spark.read.schema(METRICS).parquet(table)


def data_mark(rows: DataFrame) -> str:
    """A mark that changes with any row or its split, so that metrics of other data are not taken for these."""
    n, total = rows.select(F.xxhash64("accession", "source_file", "label", "split", "features").cast("decimal(20,0)").alias("h")).agg(F.count("h"), F.sum("h")).first()
    return f"{n}-{total or 0}"


def resume_sweep(spark: SparkSession, grid: list[tuple], mark: str, table: str, fit: Callable[[str, float, int], tuple[float, float]]) -> Iterator[tuple]:
    """Fit the settings of ``grid`` that ``table`` lacks, one after the other, and yield each once it is recorded.

    ``fit`` returns train and validation accuracy.  Each setting is written on its
    own, so a job that is ended loses at most the setting it was fitting.
    """
    # The empty first write makes the table exist.
    spark.createDataFrame([], METRICS).write.mode("append").parquet(table)
    done = recorded_settings(spark, table).where(F.col("data") == mark)
    wanted = spark.createDataFrame([(i, *g) for i, g in enumerate(grid)], "place int, model string, c double, max_iter int")
    for row in wanted.join(done, SETTING, "left_anti").orderBy("place").collect():
        setting = (row["model"], row["c"], row["max_iter"])
        train, val = fit(*setting)
        spark.createDataFrame([(*setting, mark, train, val)], METRICS).coalesce(1).write.mode("append").parquet(table)
        yield setting


def sweep_resume(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Train and validation accuracy of both linear models for every setting, fitting only what ``table`` lacks."""
    table = table or scratch_path(spark, "sweep")
    data = pm.model_data(spark, tables_dir)
    mark = data_mark(data)

    def fit(kind: str, c: float, max_iter: int) -> tuple[float, float]:
        return pm.sweep_linear(kind, data, [(c, max_iter)])[0][2:]

    for _ in resume_sweep(spark, GRID, mark, table, fit):
        pass
    return recorded_settings(spark, table).where(F.col("data") == mark).drop("data").dropDuplicates(SETTING)
