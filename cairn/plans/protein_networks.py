"""Neural-network jobs on the protein feature rows: dense networks, sweeps and the 1-D CNN."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.neural import NetSpec, final_params, fit_side_by_side, predict_proba, split_metrics, train_networks
from cairn.plans import protein_models as pm
from cairn.session import scratch_path

DIM = 64
NEURONS = [16 * 2 ** i for i in range(11)]          # 16 .. 16384, one hidden layer, 50 epochs
LAYERS = [1, 2, 4, 8, 16, 32]                       # layers of 64, 50 epochs
EPOCHS = [10, 20, 50, 100, 200, 500, 1000, 10000]   # 2 x 64


def network_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = pm.split_rows(spark, tables_dir)
    return rows.withColumn("key", F.concat_ws("|", "accession", "source_file"))


def _sweep_specs() -> list[NetSpec]:
    specs = [NetSpec(name=f"neurons={n}", hidden=[n], epochs=50, eval_epochs=[50]) for n in NEURONS]
    specs += [NetSpec(name=f"layers={l}", hidden=[64] * l, epochs=50, eval_epochs=[50]) for l in LAYERS]
    # One run of the 2 x 64 network read at every listed epoch equals separate runs of each length.
    specs.append(NetSpec(name="epochs", hidden=[64, 64], epochs=max(EPOCHS), eval_epochs=EPOCHS))
    return specs


def _sweep_table(metrics) -> list[tuple]:
    out = []
    for n in NEURONS:
        m = split_metrics(metrics, f"neurons={n}", 50)
        out.append(("neurons", n, m["train"][1], m.get("val", (0, None))[1], m.get("test", (0, None))[1]))
    for l in LAYERS:
        m = split_metrics(metrics, f"layers={l}", 50)
        out.append(("layers", l, m["train"][1], m.get("val", (0, None))[1], m.get("test", (0, None))[1]))
    for e in EPOCHS:
        m = split_metrics(metrics, "epochs", e)
        out.append(("epochs", e, m["train"][1], m.get("val", (0, None))[1], m.get("test", (0, None))[1]))
    return out


def _winners(table: list[tuple]) -> dict:
    best = {}
    for sweep, setting, _, val, test in table:
        if val is not None and (sweep not in best or val > best[sweep][1]):
            best[sweep] = (setting, val, test)
    return best


def mlp_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """64 -> 64 -> 64 -> 2 ReLU network, full-batch Adam for 200 epochs on train; metrics per split."""
    spec = NetSpec(name="mlp", hidden=[64, 64], epochs=200)
    m = split_metrics(train_networks(network_rows(spark, tables_dir), [spec], DIM), "mlp")
    return spark.createDataFrame([(s, n, a, l) for s, (n, a, l, _) in m.items()],
                                 "split string, n_rows bigint, accuracy double, loss double")


def sweep_mlp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and validation accuracy for each width, depth and epoch count, one factor at a time."""
    table = _sweep_table(fit_side_by_side(network_rows(spark, tables_dir), _sweep_specs(), DIM))
    return spark.createDataFrame([(s, v, tr, va) for s, v, tr, va, _ in table],
                                 "sweep string, setting int, train_acc double, val_acc double")


def _combined(spark, data, best) -> tuple[str, dict]:
    n, l, e = best["neurons"][0], best["layers"][0], best["epochs"][0]
    name = f"neurons={n}, layers={l}, epochs={e}"
    spec = NetSpec(name=name, hidden=[n] * l, epochs=e)
    return name, split_metrics(fit_side_by_side(data, [spec], DIM), name)


def combine_best_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One network with the winning width, depth and epoch count together; accuracy on every split."""
    data = network_rows(spark, tables_dir).persist()
    best = _winners(_sweep_table(fit_side_by_side(data, _sweep_specs(), DIM)))
    name, m = _combined(spark, data, best)
    return spark.createDataFrame([(name, m["train"][1], m.get("val", (0, None))[1], m.get("test", (0, None))[1])],
                                 "hyperparameter string, train_acc double, val_acc double, test_acc double")


def select_and_refit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best setting of every sweep by validation accuracy, refitted and scored on test.

    Linear winners are refitted on train plus validation; a network winner is
    retrained on train with the same seed, which reproduces the swept run, so
    its recorded test accuracy is used.
    """
    rows = []
    data = pm.model_data(spark, tables_dir)
    refit = data.where(F.col("split").isin("train", "val")).persist()
    test = data.where(F.col("split") == "test")
    for kind, c_iters in (("logreg", 500), ("svm", 1000)):
        c_res = pm.sweep_linear(kind, data, [(c, c_iters) for c in pm.C_GRID])
        it_res = pm.sweep_linear(kind, data, [(1.0, i) for i in pm.ITER_GRID])
        for sweep, res, idx, fmt in (("C sweep", c_res, 0, pm._format_c), ("max_iter sweep", it_res, 1,
                                                                             lambda v: f"max_iter={v}")):
            best = pm._first_best(res, idx)
            if best is None:
                continue
            C, it = (best, c_iters) if idx == 0 else (1.0, best)
            acc = pm._accuracy_by_split(kind, pm._fit(kind, refit, C, it), test).get("test", (0, None))[1]
            rows.append((kind, sweep, fmt(best), acc))
    best = _winners(_sweep_table(fit_side_by_side(network_rows(spark, tables_dir), _sweep_specs(), DIM)))
    for sweep in ("neurons", "layers", "epochs"):
        if sweep in best:
            rows.append(("mlp", f"{sweep} sweep", f"{sweep}={best[sweep][0]}", best[sweep][2]))
    return spark.createDataFrame(rows, "model string, sweep string, best_hyperparameter string, test_accuracy double")


def protein_mlp_study(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole network study: three one-factor sweeps, their winners, and one network with all winners.

    Writes per-setting accuracies and ``Experiment, Best Hyperparameter,
    Test Accuracy`` (four decimals) as CSV.
    """
    out_dir = out_dir or scratch_path(spark, "mlp-study")
    data = network_rows(spark, tables_dir).persist()
    table = _sweep_table(fit_side_by_side(data, _sweep_specs(), DIM))
    spark.createDataFrame(table, "sweep string, setting int, train_acc double, val_acc double, test_acc double") \
        .drop("test_acc").coalesce(1).write.mode("overwrite").option("header", True).csv(f"{out_dir}/settings")
    best = _winners(table)
    rows = [(f"{s} sweep", f"{s}={best[s][0]}", best[s][2]) for s in ("neurons", "layers", "epochs") if s in best]
    if len(best) == 3:
        name, m = _combined(spark, data, best)
        rows.append(("optimal-all sweep", name, m.get("test", (0, None))[1]))
    result = spark.createDataFrame(rows, "experiment string, best_hyperparameter string, test_accuracy double")
    result.select(F.col("experiment").alias("Experiment"), F.col("best_hyperparameter").alias("Best Hyperparameter"),
                  F.format_number("test_accuracy", 4).alias("Test Accuracy")).coalesce(1).write.mode(
        "overwrite").option("header", True).csv(f"{out_dir}/best")
    return result


def cnn1d_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1-D CNN trained 100 epochs (Adam, shuffled batches of 64) on train; class-1 probability of every row."""
    data = network_rows(spark, tables_dir).persist()
    spec = NetSpec(name="cnn", kind="cnn", epochs=100, batch_size=64, keep_params=True)
    params = final_params(fit_side_by_side(data, [spec], DIM), spec, DIM)
    scored = predict_proba(data.select(*pm.KEY, "features"), spec, params, DIM)
    return scored.select(*pm.KEY, "probability", "predicted")


def protein_cnn_study(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """CNN with early stopping after 10 epochs without val-loss gain (last weights kept); metrics per split.

    Writes the per-epoch learning curve (accuracy and loss per split) as CSV.
    """
    out_dir = out_dir or scratch_path(spark, "cnn-study")
    spec = NetSpec(name="cnn", kind="cnn", epochs=100, batch_size=64, monitor="val_loss", patience=10,
                   restore_best=False, eval_epochs=list(range(1, 101)))
    metrics = fit_side_by_side(network_rows(spark, tables_dir), [spec], DIM)
    curve = metrics[metrics["epoch"] > 0].assign(accuracy=lambda d: d.correct / d.n, loss=lambda d: d.loss_sum / d.n)
    spark.createDataFrame(curve[["epoch", "split", "accuracy", "loss"]]).coalesce(1).write.mode("overwrite").option(
        "header", True).csv(f"{out_dir}/learning_curve")
    m = split_metrics(metrics, "cnn")
    return spark.createDataFrame([(s, n, a, l) for s, (n, a, l, _) in m.items()],
                                 "split string, n_rows bigint, accuracy double, loss double")
