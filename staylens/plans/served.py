"""Queries that evaluate the ratings served for replayed test reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import evaluation
from staylens.operators.messages import decode_rated
from staylens.plans.support import run_stream_to_table, open_table_as_topic
from staylens.sources.dataset import load, load_repartitioned
from staylens.sources.tables import read_table
from staylens.streaming.model_watch import start_served_accuracy


def _compute_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = evaluation.get_served_predictions(
        decode_rated(load_repartitioned(spark, data_dir, "rating_topic"))
    )
    return evaluation.compute_served_confusion_matrix(
        predictions, evaluation.true_ratings(load(spark, data_dir, "test_reviews"))
    )


def served_rating_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted precision, recall and F1 of the served ratings."""
    return evaluation.compute_weighted_metrics(
        _compute_confusion_matrix(spark, data_dir)
    )


def served_rating_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served model's confusion matrix, with per-class precision and recall."""
    normalized_matrix = evaluation.normalize_confusion_matrix(
        _compute_confusion_matrix(spark, data_dir)
    )
    return normalized_matrix.withColumnsRenamed(
        {"rating": "true_rating", "prediction": "served_rating", "n": "records"}
    )


def served_accuracy_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's accuracy per sliding window of the rating stream."""
    rating_topic = open_table_as_topic(spark, data_dir, "rating_topic")
    labelled_reviews = load(spark, data_dir, "test_reviews")
    return read_table(
        spark,
        run_stream_to_table(
            spark, start_served_accuracy, rating_topic, labelled_reviews
        ),
    )
