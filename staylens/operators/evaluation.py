"""Evaluate predicted or served ratings against the ground truth.

A *confusion matrix* is stored in long format: one row of ``rating``, ``prediction`` and ``n`` per observed pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.datasets import has_valid_rating
from staylens.sources.workspace import materialize


def compute_confusion_matrix(predictions_df: DataFrame) -> DataFrame:
    """Count rows by true ``rating`` and ``prediction``."""
    return predictions_df.groupBy("rating", "prediction").agg(F.count("*").alias("n"))


def compute_weighted_metrics(confusion_df: DataFrame) -> DataFrame:
    """Return one row with the ``records`` count and support-weighted precision, recall and F1.

    A ratio of 0/0 is treated as 0. Weighted recall equals accuracy.
    """
    label_structs = F.array(
        F.struct(
            F.col("rating").cast("double").alias("label"), F.lit(True).alias("is_truth")
        ),
        F.struct(
            F.col("prediction").cast("double").alias("label"),
            F.lit(False).alias("is_truth"),
        ),
    )
    is_truth = F.col("is_truth")
    class_counts_df = (
        confusion_df.select("*", F.inline(label_structs))
        .groupBy("label")
        .agg(
            _count_records_where(is_truth).alias("support"),
            _count_records_where(~is_truth).alias("predicted"),
            _count_records_where(
                is_truth & (F.col("rating") == F.col("prediction"))
            ).alias("hits"),
        )
    )
    support = F.col("support")
    predicted = F.col("predicted")
    true_positives = F.col("hits")

    def weighted_average(numerator: Column, denominator: Column) -> Column:
        return F.sum(
            support * F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
        ) / F.sum(support)

    return class_counts_df.agg(
        F.coalesce(F.sum(support), F.lit(0)).alias("records"),
        weighted_average(true_positives, predicted).alias("weighted_precision"),
        weighted_average(true_positives, support).alias("weighted_recall"),
        weighted_average(2 * true_positives, support + predicted).alias("weighted_f1"),
    )


def build_classification_report(
    scored_train_df: DataFrame, classes: Sequence[int], confusion_df: DataFrame
) -> DataFrame:
    """Return ``train_rows``, ``test_rows``, ``predicted`` and ``hits`` (true positives) for each rating.

    ``scored_train_df`` holds the training rows with their class ``probabilities``. ``fitted_share`` is a
    rating's mean probability over those rows, which is close to its class frequency for a well-fitted model.
    """
    labelled_df = scored_train_df.withColumnRenamed("rating", "label")
    probabilities_df = labelled_df.select(
        "label", F.posexplode_outer("probabilities").alias("place", "chance")
    )
    rating = F.lit(list(classes))[F.col("place")]
    train_stats_df = probabilities_df.groupBy(rating.alias("rating")).agg(
        F.count_if(F.col("label") == rating).alias("train_rows"),
        F.avg("chance").alias("fitted_share"),
    )
    test_stats_df = confusion_df.groupBy("rating").agg(
        F.sum("n").alias("test_rows"),
        _count_records_where(F.col("rating") == F.col("prediction")).alias("hits"),
    )
    prediction_counts_df = confusion_df.groupBy(
        F.col("prediction").cast("int").alias("rating")
    ).agg(F.sum("n").alias("predicted"))
    report_df = (
        train_stats_df.join(test_stats_df, "rating", "full")
        .join(prediction_counts_df, "rating", "left")
        .fillna(0)
    )
    return report_df.select(
        "rating", "train_rows", "test_rows", "predicted", "hits", "fitted_share"
    )


def _count_records_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("n")).otherwise(0))


def review_hash() -> Column:
    """Return the SHA-256 of ``review`` as a join key, so 32 bytes are shuffled instead of the full text."""
    return F.unhex(F.sha2("review", 256)).alias("digest")


def true_ratings(labelled_df: DataFrame) -> DataFrame:
    """Return ``digest`` and ``rating`` per distinct review, keeping the valid rating with the lowest ``review_id``."""
    valid_df = labelled_df.filter(F.col("review").isNotNull() & has_valid_rating())
    return valid_df.groupBy(review_hash()).agg(
        F.min_by("rating", "review_id").alias("rating")
    )


def get_served_predictions(rated_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return ``digest`` and ``prediction`` for records with a non-null review and rating."""
    complete_df = rated_df.filter(
        F.col("review").isNotNull() & F.col("rating").isNotNull()
    )
    return complete_df.select(
        *extra_cols, review_hash(), F.col("rating").alias("prediction")
    )


def compute_served_confusion_matrix(
    served_df: DataFrame, truths: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute a confusion matrix per ``group_cols`` group for served ratings that have a ground truth.

    Records are aggregated before the join, so frequently repeated reviews do not skew it.
    """
    counts_df = served_df.groupBy(*group_cols, "digest", "prediction").agg(
        F.count("*").alias("n")
    )
    return (
        counts_df.join(truths, "digest")
        .groupBy(*group_cols, "rating", "prediction")
        .agg(F.sum("n").alias("n"))
    )


def normalize_confusion_matrix(confusion_df: DataFrame) -> DataFrame:
    """Add ``share_of_true`` and ``share_of_served``, which equal recall and precision on the diagonal."""
    confusion_df = materialize(confusion_df)
    # Safe to broadcast: there are only five true ratings, whereas a faulty model may serve any number of distinct values.
    support_df = F.broadcast(
        confusion_df.groupBy("rating").agg(F.sum("n").alias("support"))
    )
    return confusion_df.join(support_df, "rating").select(
        *confusion_df.columns,
        (F.col("n") / F.col("support")).alias("share_of_true"),
        (F.col("n") / F.sum("n").over(Window.partitionBy("prediction"))).alias(
            "share_of_served"
        ),
    )
