"""Evaluation jobs over logged scores and per-worker training metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktable.operators import metrics
from clicktable.sources.tables import read_table


def metric_auc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC per run by trapezoids over 200 thresholds."""
    return metrics.auc_thresholds(read_table(spark, folder, "ctr_scores"))


def metric_auc_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC per run, ties counted half."""
    return metrics.auc_exact(read_table(spark, folder, "ctr_scores"))


def metric_logloss(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.logloss(read_table(spark, folder, "ctr_scores"))


def metric_huber(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.huber(read_table(spark, folder, "ctr_scores"))


def metric_multiclass(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and cross-entropy of digit runs against the images' true labels."""
    scores = read_table(spark, folder, "digit_scores")
    labels = read_table(spark, folder, "digit_images").select("image_id", "label")
    return metrics.multiclass(scores.join(labels, "image_id"))


def average_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.average_worker_metrics(read_table(spark, folder, "worker_metrics"))


def evaluate_ctr_runs(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.evaluate_runs(read_table(spark, folder, "ctr_scores"))

