"""Jobs on two-dimensional points: ordering, holdout, the small classifier and serving."""

from __future__ import annotations

import json
import os
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktable.operators import batching, metrics, models, networks, requests
from clicktable.operators.images import scale_array
from clicktable.session import new_work_dir
from clicktable.sources.files import write_text
from clicktable.sources.tables import read_table, table_path

SEED = 42
TEST_SIZE = 0.33
SERVED = ["points-mlp", "points-mlp-canary"]


def points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dense_points")


def shuffle_rows(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    return batching.shuffle_positions(points(spark, folder).select("point_id"), "point_id", seed)


def train_valid_split(spark: SparkSession, folder: str, test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    return batching.train_valid_split(points(spark, folder).select("point_id"), "point_id", test_size, seed)


def repeat_epochs(spark: SparkSession, folder: str, epochs: int = 5, seed: int = SEED) -> DataFrame:
    return batching.repeat_epochs(points(spark, folder).select("point_id"), "point_id", epochs, seed).select(
        "point_id", "epoch", "position"
    )


def split_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points with features doubled, a vector column and their seeded split."""
    df = points(spark, folder)
    split = batching.train_valid_split(df.select("point_id"), "point_id", TEST_SIZE, SEED)
    scaled = df.select("point_id", scale_array(F.col("features"), 2.0).alias("x"), "label").join(split, "point_id")
    return models.with_vector(scaled, "x")


def fit_points(train: DataFrame, hidden: int = 3, optimizer: str = "adam", lr: float = 0.03, epochs: int = 100):
    return models.fit_mlp(train, [2, hidden, 2], optimizer=optimizer, lr=lr, epochs=epochs)


def fit_binary_mlp(spark: SparkSession, folder: str, hidden: int = 3) -> DataFrame:
    """Scores of the held-out third from a 2-h-2 perceptron fitted on the rest."""
    df = split_points(spark, folder)
    model = fit_points(df.filter(F.col("split") == "train"), hidden)
    scored = models.positive_probability(model.transform(df.filter(F.col("split") == "valid")))
    return scored.select("point_id", "label", "score")


def model_io(spark: SparkSession, folder: str, version: int = 1) -> DataFrame:
    """Scores before saving and after reloading from ``<base>/<version>``."""
    df = split_points(spark, folder)
    params = {"layers": [2, 3, 2], "optimizer": "adam", "lr": 0.03, "epochs": 100, "seed": SEED}
    model = fit_points(df.filter(F.col("split") == "train"))
    saved = models.save_model(model, new_work_dir(spark, "models"), version, params)
    reloaded, _ = models.load_model(saved)
    before = models.positive_probability(model.transform(df)).select("point_id", "score")
    after = models.positive_probability(reloaded.transform(df), "reloaded_score").select("point_id", "reloaded_score")
    return before.join(after, "point_id")


GRID = {"lr": [0.001, 0.01, 0.1], "hidden_units": [3, 16], "optimizer": ["adam", "sgd"]}


def trial_aucs(train: DataFrame, valid: DataFrame, trials: list[networks.Trial], epochs: int, metric) -> dict[int, float]:
    """Validation AUC of each trial after ``epochs`` passes."""
    states = networks.fit_trials(train, trials, epochs)
    return {r["trial"]: r["auc"] for r in metric(networks.score_points(valid, trials, states), ["trial"]).collect()}


def tune_grid(spark: SparkSession, folder: str, grid: dict | None = None, epochs: int = 5) -> DataFrame:
    """Validation AUC (exact) of every parameter set; ``best`` marks the first best."""
    grid = grid or GRID
    df = split_points(spark, folder)
    trials = [networks.Trial(o, lr, hidden=h) for lr in grid["lr"] for h in grid["hidden_units"] for o in grid["optimizer"]]
    aucs = trial_aucs(df.filter("split = 'train'"), df.filter("split = 'valid'"), trials, epochs, metrics.auc_exact)
    rows = [(float(t.lr), t.hidden, t.optimizer, aucs.get(k)) for k, t in enumerate(trials)]
    best = min(range(len(rows)), key=lambda k: (-(rows[k][3] or 0), *rows[k][:3]))
    return spark.createDataFrame([(*r, k == best) for k, r in enumerate(rows)], "lr double, hidden_units int, optimizer string, auc double, best boolean")


def train_points_trial(
    spark: SparkSession,
    folder: str,
    lr: float = 0.001,
    hidden_units: int = 3,
    optimizer: str = "adam",
    epochs: int = 5,
    batch: int = 10,
) -> DataFrame:
    """One tuning trial: split, fit, and the validation AUC over 200 thresholds."""
    df = split_points(spark, folder)
    trial = networks.Trial(optimizer, lr, batch, hidden_units)
    auc = trial_aucs(df.filter("split = 'train'"), df.filter("split = 'valid'"), [trial], epochs, metrics.auc_thresholds).get(0)
    counts = df.agg(
        F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "valid").alias("n_valid")
    ).first()
    return spark.createDataFrame(
        [(float(lr), int(hidden_units), optimizer, counts["n_train"], counts["n_valid"], auc)],
        "lr double, hidden_units int, optimizer string, n_train bigint, n_valid bigint, auc double",
    )


def tune_early_stopping(spark: SparkSession, folder: str, epochs: int = 50, patience: int = 5) -> DataFrame:
    """Every epoch of eight trials, each ended once its validation AUC stops improving.

    The weights of each trial's kept epoch are saved as JSON, one file a trial.
    """
    df = split_points(spark, folder)
    trials = [networks.Trial(o, lr, batch) for o in ("adam", "sgd") for lr in (0.001, 0.1) for batch in (64, 1024)]
    rows, kept = networks.tune(df.filter("split = 'train'"), df.filter("split = 'valid'"), trials, epochs, patience)
    base = new_work_dir(spark, "tuned")
    for k, state in kept.items():
        write_text(f"{base}/{k}.json", json.dumps(asdict(trials[k]) | {"weights": state[: trials[k].size].tolist()}))
    settings = [(trials[k].optimizer, trials[k].lr, trials[k].batch, *rest) for k, *rest in rows]
    return spark.createDataFrame(settings, "optimizer string, lr double, batch int, epoch int, train_loss double, valid_auc double, kept boolean")


def parse_predict_requests(spark: SparkSession, folder: str) -> DataFrame:
    return requests.parse_predict_requests(read_table(spark, folder, "predict_requests"))


def served_model(spark: SparkSession, folder: str):
    """Fit the point classifier, save it under a version folder and load it back for serving."""
    df = split_points(spark, folder)
    model = fit_points(df.filter(F.col("split") == "train"))
    saved = models.save_model(model, new_work_dir(spark, "served"), 1, {"layers": [2, 3, 2], "seed": SEED})
    loaded, _ = models.load_model(saved)
    return loaded, saved


def batch_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged instance scored by the saved model, or flagged with the reason it cannot be."""
    model, _ = served_model(spark, folder)
    return requests.score_requests(parse_predict_requests(spark, folder), model, SERVED)


def version_folder(base: str, version: int) -> str:
    return os.path.join(base, str(version))


def stream_predict_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The request log answered by a streaming query (exactly once), read back from its sink."""
    from clicktable.streaming.predict import answer_once

    model, _ = served_model(spark, folder)
    work = new_work_dir(spark, "stream-predict")
    return answer_once(spark, table_path(folder, "predict_requests"), model, SERVED, work)
