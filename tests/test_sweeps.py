import pytest
from pyspark.sql import functions as F

from cairn.plans import sweeps
from cairn.session import scratch_path


def test_an_ended_sweep_goes_on_and_fits_nothing_twice(spark):
    grid = [("logreg", c, 10) for c in (0.1, 1.0, 10.0)] + [("svm", 1.0, i) for i in (1, 2)]
    fitted = []

    def fit(kind, c, most):
        if len(fitted) == 3 and "ended" not in fitted:
            fitted.append("ended")
            raise RuntimeError("ended for the test")
        fitted.append((kind, c, most))
        return c / 100, most / 100

    table = scratch_path(spark, "sweep")
    with pytest.raises(RuntimeError, match="ended for the test"):
        list(sweeps.resume_sweep(spark, grid, "a", table, fit))
    assert sweeps.recorded_settings(spark, table).count() == 3
    assert list(sweeps.resume_sweep(spark, grid, "a", table, fit)) == grid[3:]
    assert list(sweeps.resume_sweep(spark, grid, "a", table, fit)) == []
    assert [f for f in fitted if f != "ended"] == grid
    rows = sweeps.recorded_settings(spark, table).drop("data").collect()
    assert sorted(map(tuple, rows)) == sorted((k, c, i, c / 100, i / 100) for k, c, i in grid)
    # Metrics of other data are not taken for these.
    assert list(sweeps.resume_sweep(spark, grid[:1], "b", table, fit)) == grid[:1]


def test_mark_follows_the_rows(spark):
    rows = spark.createDataFrame([("a", "f", 0, "train", [1.0]), ("b", "f", 1, "val", [2.0])], "accession string, source_file string, label int, split string, features array<double>")
    assert sweeps.data_mark(rows) == sweeps.data_mark(rows.repartition(2))
    assert sweeps.data_mark(rows) != sweeps.data_mark(rows.withColumn("split", F.lit("train")))
