"""Train, evaluate and apply the rating classifier."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.classifier import (
    DEFAULT_TRAINING_SETTINGS,
    RatingModel,
    TrainingSet,
    TrainingSettings,
)
from staylens.operators.datasets import DEFAULT_RATING_SCALE, RatingScale, is_usable
from staylens.operators.evaluation import (
    build_classification_report,
    compute_confusion_matrix,
    compute_weighted_metrics,
)
from staylens.operators.messages import decode_rated
from staylens.operators.text import DEFAULT_FEATURE_CONFIG, FeatureConfig
from staylens.operators.tuning import REG_PARAM_GRID, TuningResult, tune_reg_param
from staylens.sources.dataset import spread
from staylens.sources.models import require_new_model_path, save_model
from staylens.sources.tables import ResultTable
from staylens.sources.text_files import read_labelled_csv, read_named_columns
from staylens.sources.topics import Topic
from staylens.sources.workspace import materialize


@dataclass(frozen=True)
class TrainingReport:
    """Counts of used and dropped training rows, and evaluation metrics on the valid test rows."""

    train_rows: int
    dropped_rows: int
    weighted_precision: float | None
    weighted_recall: float | None
    weighted_f1: float | None
    confusion: DataFrame = field(repr=False)
    by_rating: DataFrame = field(repr=False)


def read_reviews(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read ``review`` and ``rating`` from labelled CSV files, partitioned so that tokenization uses all cores.

    Uses the first two fields, unless ``columns`` names the text and label columns.
    """
    reviews_df = (
        read_named_columns(spark, path, *columns)
        if columns
        else read_labelled_csv(spark, path)
    )
    return spread(reviews_df.select("review", "rating"), path, splittable=False)


def train_classifier(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    model_path: str,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
    overwrite: bool = False,
    features: FeatureConfig = DEFAULT_FEATURE_CONFIG,
    scale: RatingScale = DEFAULT_RATING_SCALE,
    columns: Sequence[str] | None = None,
) -> TrainingReport:
    """Fit the classifier on the labelled CSV files in ``train_path``, save it, and evaluate it on ``test_path``.

    Without a ``scale``, the classes are inferred from the ratings in the training data. ``columns`` names the
    text and label columns, which default to the first two fields.
    """
    if not overwrite:
        require_new_model_path(spark, model_path)
    train_df = read_reviews(spark, train_path, columns)
    test_df = read_reviews(spark, test_path, columns)
    training_set = TrainingSet.of(train_df, features, scale)
    model = training_set.fit(settings)
    save_model(spark, model, model_path, overwrite)
    confusion_df = materialize(
        compute_confusion_matrix(model.rate(test_df.filter(is_usable(scale))))
    )
    metrics = compute_weighted_metrics(confusion_df).first()
    return TrainingReport(
        training_set.rows,
        training_set.dropped_rows,
        metrics.weighted_precision,
        metrics.weighted_recall,
        metrics.weighted_f1,
        confusion_df,
        build_classification_report(
            model.rate_counts(training_set.counts), model.classes, confusion_df
        ),
    )


def tune_classifier(
    train_df: DataFrame,
    model_path: str,
    reg_params: Sequence[float] = REG_PARAM_GRID,
    key: str | None = None,
    overwrite: bool = False,
) -> TuningResult:
    """Tune the regularisation parameter on a 20% validation split of ``train_df``, and save the refitted best model."""
    if not overwrite:
        require_new_model_path(train_df.sparkSession, model_path)
    result = tune_reg_param(train_df, reg_params, key=key)
    save_model(train_df.sparkSession, result.model, model_path, overwrite)
    return result


def rescore_history(model: RatingModel, ratings: Topic, table_path: str) -> None:
    """Rescore every review in the rating topic and flag changed ratings. Reruns overwrite the table."""
    rescored_df = model.rate(decode_rated(ratings.read())).select(
        "msg_partition",
        "msg_offset",
        F.col("rating").alias("old_rating"),
        F.col("prediction").alias("new_rating"),
        (~F.col("rating").eqNullSafe(F.col("prediction"))).alias("changed"),
    )
    ResultTable(rescored_df.sparkSession, table_path).replace(rescored_df)
