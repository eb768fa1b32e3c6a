"""Jobs on 28x28 digit images: scaling, the ten-class classifier and its training run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktable.operators import batching, metrics, models
from clicktable.operators.images import PIXELS, scale_images
from clicktable.session import new_work_dir, staged
from clicktable.sources.files import names
from clicktable.sources.tables import read_table

HIDDEN = 64
CLASSES = 10


def scale_features(spark: SparkSession, folder: str) -> DataFrame:
    return scale_images(read_table(spark, folder, "digit_images"))


def _vectors(spark: SparkSession, folder: str) -> DataFrame:
    return models.with_vector(scale_features(spark, folder), "image")


def _predict(model, test: DataFrame) -> DataFrame:
    scored = models.class_probabilities(model.transform(test))
    return scored.select(
        "image_id", "label", "probs", metrics.argmax_first(F.col("probs")).alias("predicted")
    )


def fit_multiclass(spark: SparkSession, folder: str, epochs: int = 100) -> DataFrame:
    """Class probabilities of every test image from a 784-64-10 perceptron fitted on train."""
    df = _vectors(spark, folder)
    model = models.fit_mlp(df.filter(F.col("split") == "train"), [PIXELS, HIDDEN, CLASSES], epochs=epochs)
    return _predict(model, df.filter(F.col("split") == "test"))


def _last_checkpoint(folder: str) -> int:
    return max((int(n.split("-")[1]) for n in names(folder) if n.startswith("epoch-")), default=-1)


def train_digits(
    spark: SparkSession,
    folder: str,
    epochs: int = 10,
    iterations_per_epoch: int = 10,
    checkpoint_dir: str | None = None,
    seed: int = 42,
) -> DataFrame:
    """Epoch-by-epoch training with a saved checkpoint per epoch; resumes after a stop.

    Each epoch reshuffles the training images (seeded by the epoch), runs
    ``iterations_per_epoch`` solver iterations starting from the previous
    epoch's weights, saves the model as ``<checkpoint_dir>/epoch-<n>`` and
    evaluates on the test images.  A rerun with the same ``checkpoint_dir``
    continues after the last saved epoch.  The final model is saved as
    ``<checkpoint_dir>/model/<epochs>``.
    """
    ckpt = checkpoint_dir or new_work_dir(spark, "digits-checkpoints")
    df = staged(_vectors(spark, folder).drop("image"), "digit-vectors")  # every epoch reads them several times
    train = df.filter(F.col("split") == "train")
    test = df.filter(F.col("split") == "test")
    rows = []
    start = _last_checkpoint(ckpt) + 1
    weights = None
    if start > 0:
        model, params = models.load_model(os.path.join(ckpt, f"epoch-{start - 1}"))
        weights = model.weights
        rows = [tuple(r) for r in params["history"]]
    for epoch in range(start, epochs):
        shuffled = batching.shuffle_positions(train, "image_id", seed, salts=[epoch]).orderBy("position")
        model = models.fit_mlp(
            shuffled, [PIXELS, HIDDEN, CLASSES], epochs=iterations_per_epoch, batch=64, seed=seed,
            initial_weights=weights,
        )
        weights = model.weights
        train_eval = metrics.multiclass(models.class_probabilities(model.transform(train)).withColumn("run_id", F.lit(0)))
        test_eval = metrics.multiclass(models.class_probabilities(model.transform(test)).withColumn("run_id", F.lit(0)))
        tr, te = train_eval.first(), test_eval.first()
        rows.append((epoch, float(tr["loss"]), float(te["loss"]), float(te["accuracy"])))
        models.save_model(model, ckpt, f"epoch-{epoch}", {"epoch": epoch, "history": rows})
    if rows and str(len(rows)) not in names(f"{ckpt}/model"):
        models.save_model(model, f"{ckpt}/model", len(rows), {"epochs": len(rows), "seed": seed})
    return spark.createDataFrame(rows, "epoch int, train_loss double, test_loss double, test_accuracy double")
