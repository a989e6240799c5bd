"""Queries that train, explain and apply the rating classifier."""

from __future__ import annotations

from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.concurrency import run_in_parallel
from staylens.jobs.end_to_end import run_reviews
from staylens.jobs.latency import measure_scoring_latency
from staylens.jobs.training import (
    TrainingReport,
    rescore_history,
    train_classifier,
    tune_classifier,
)
from staylens.operators import messages
from staylens.operators.classifier import RatingModel, TrainingSet, term_counts
from staylens.operators.datasets import DEFAULT_RATING_SCALE, RatingScale, is_usable
from staylens.operators.messages import RATED_FIELDS
from staylens.operators.tuning import evaluate_model
from staylens.plans.support import (
    stage_csv_files,
    load_test_reviews,
    create_progress,
    create_topic,
    open_table_as_topic,
    train_default_model,
    load_training_reviews,
)
from staylens.sources.dataset import load, load_repartitioned, get_table_path
from staylens.sources.files import FileSystem
from staylens.sources.models import load_model, save_model
from staylens.sources.schemas import ENVELOPE_SCHEMA
from staylens.sources.tables import read_table
from staylens.sources.text_files import write_csv
from staylens.sources.topics import RATING_TOPIC, FolderTopic
from staylens.sources.workspace import new_workspace_path
from staylens.streaming.replay import equal_slices, replay, stage_slices, time_slice
from staylens.streaming.scoring import PROVENANCE_FIELDS, start_scoring

FEWEST_WAVES = 3
WAVE_BYTES_PER_CORE = 4 << 20


def _train_from_files(
    spark: SparkSession, data_dir: str, scale: RatingScale
) -> TrainingReport:
    work_dir = new_workspace_path(spark, "training")
    for split in ("train", "test"):
        write_csv(
            load(spark, data_dir, f"{split}_reviews").select("review", "rating"),
            f"{work_dir}/{split}",
        )
    return train_classifier(
        spark, f"{work_dir}/train", f"{work_dir}/test", f"{work_dir}/model", scale=scale
    )


def learned_scale_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier with a rating scale inferred from the labels, and return per-rating results."""
    return _train_from_files(spark, data_dir, scale=None).by_rating


def classifier_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier from CSV files, save it, and return the full confusion matrix with test metrics."""
    report = _train_from_files(spark, data_dir, DEFAULT_RATING_SCALE)
    cells = (
        F.struct(
            F.lit(rating).alias("rating"),
            F.lit(prediction).alias("prediction"),
            F.coalesce(
                F.sum(
                    F.when(
                        (F.col("rating") == rating)
                        & (F.col("prediction") == prediction),
                        F.col("n"),
                    )
                ),
                F.lit(0),
            ).alias("n"),
        )
        for rating, prediction in product(DEFAULT_RATING_SCALE, DEFAULT_RATING_SCALE)
    )
    return report.confusion.agg(F.array(*cells).alias("cells")).select(
        F.inline("cells"),
        F.lit(report.train_rows).cast("long").alias("train_rows"),
        F.lit(report.dropped_rows).cast("long").alias("dropped_rows"),
        F.lit(report.weighted_precision or 0.0).alias("weighted_precision"),
        F.lit(report.weighted_recall or 0.0).alias("weighted_recall"),
        F.lit(report.weighted_f1 or 0.0).alias("weighted_f1"),
    )


def batch_rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted rating and class probabilities for each test review."""
    predictions = train_default_model(spark, data_dir).rate(
        load_test_reviews(spark, data_dir)
    )
    return predictions.select("review_id", "rating", "prediction", "probabilities")


def model_save_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a model's predictions on the test reviews before and after a save/load round trip."""

    def add_predictions(df: DataFrame, prefix: str, model: RatingModel) -> DataFrame:
        return model.rate(df).select(
            *df.columns,
            F.col("prediction").alias(f"{prefix}_rating"),
            F.array_max("probabilities").alias(f"{prefix}_confidence"),
        )

    fitted_model = train_default_model(spark, data_dir)
    model_path = new_workspace_path(spark, "model")
    save_model(spark, fitted_model, model_path)
    reviews = load_test_reviews(spark, data_dir).select("review_id", "review")
    predictions = add_predictions(
        add_predictions(reviews, "fitted", fitted_model),
        "loaded",
        load_model(spark, model_path),
    )
    return predictions.select(
        "review_id",
        "fitted_rating",
        "loaded_rating",
        "fitted_confidence",
        "loaded_confidence",
    )


def classifier_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intercept and sparse coefficients for each rating in the training set."""
    training_set = TrainingSet.of(load_training_reviews(spark, data_dir))
    return (
        training_set.fit()
        .coefficients(spark)
        .filter(F.col("rating").isin(*training_set.rows_by_rating))
    )


def classifier_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default model's training loss per iteration, to show whether more iterations would help."""
    return train_default_model(spark, data_dir).loss_history(spark)


def classifier_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation F1 for three regularisation strengths and the refitted best model's test accuracy."""
    tuning = tune_classifier(
        load_training_reviews(spark, data_dir),
        new_workspace_path(spark, "model"),
        key="review_id",
    )
    accuracy = evaluate_model(
        tuning.model, load_test_reviews(spark, data_dir)
    ).weighted_recall
    candidates = [
        {
            "reg_strength": reg_strength,
            "fit_rows": tuning.fit_rows,
            "validation_rows": tuning.validation_rows,
            "validation_f1": f1,
            "chosen": reg_strength == tuning.chosen_strength,
        }
        for reg_strength, f1 in tuning.validation_f1.items()
    ]
    test_accuracy = F.when(F.col("chosen"), F.lit(accuracy).cast("double"))
    return spark.createDataFrame(pa.Table.from_pylist(candidates)).withColumn(
        "test_accuracy", test_accuracy
    )


def classifier_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 terms that contribute most to each rating across the training reviews."""
    reviews = load_training_reviews(spark, data_dir).filter(is_usable())
    training_set = TrainingSet.of(reviews)
    return (
        training_set.fit()
        .top_terms(reviews)
        .filter(F.col("rating").isin(*training_set.rows_by_rating))
    )


def rescore_rated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore historical rated messages with a new model and flag the ratings that change."""
    table_path = new_workspace_path(spark, "table")
    rescore_history(
        train_default_model(spark, data_dir),
        open_table_as_topic(spark, data_dir, "rating_topic"),
        table_path,
    )
    return read_table(spark, table_path)


def review_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the review stream with a saved model and return the published messages."""
    model_path = new_workspace_path(spark, "model")
    rating_topic = create_topic(spark, RATING_TOPIC)
    save_model(spark, train_default_model(spark, data_dir), model_path)
    review_topic = open_table_as_topic(spark, data_dir, "review_topic")
    start_scoring(
        model_path, review_topic, rating_topic, create_progress(spark)
    ).awaitTermination()
    return messages.decode(rating_topic.read(), RATED_FIELDS).select(
        F.col("msg_key").cast("string"), *RATED_FIELDS
    )


def model_swap_on_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the first half of the review stream, deploy a model trained on more reviews, and resume."""
    train_counts = term_counts(load_training_reviews(spark, data_dir))
    test_counts = term_counts(load_test_reviews(spark, data_dir))
    model_path = new_workspace_path(spark, "model")
    rating_topic = create_topic(spark, RATING_TOPIC)
    progress = create_progress(spark)
    models = iter(
        run_in_parallel(
            spark,
            lambda counts: TrainingSet(counts).fit(),
            [train_counts, train_counts.union(test_counts)],
        )
    )

    def deploy_next_model(reviews_path: str) -> StreamingQuery:
        save_model(spark, next(models), model_path, overwrite=True)
        return start_scoring(
            model_path, FolderTopic(spark, reviews_path), rating_topic, progress
        )

    envelopes = load_repartitioned(spark, data_dir, "review_topic")
    slice_id = equal_slices(messages.decode_reviews(envelopes), F.col("msg_offset"), 2)
    replay(envelopes, slice_id, deploy_next_model)
    return messages.decode(rating_topic.read(*PROVENANCE_FIELDS), RATED_FIELDS).select(
        F.col("source_partition").alias("msg_partition"),
        F.col("source_offset").alias("msg_offset"),
        "review",
        "model_version",
        "rating",
    )


def live_scoring_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure latency by replaying stored reviews through the running streams in batches sized to the cluster."""
    model_path = new_workspace_path(spark, "model")
    save_model(spark, train_default_model(spark, data_dir), model_path)
    envelopes = load_repartitioned(spark, data_dir, "review_topic")
    source_path = get_table_path(data_dir, "review_topic")
    batch_bytes = WAVE_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    slice_id = time_slice(
        envelopes,
        "msg_time",
        max(
            FEWEST_WAVES,
            FileSystem(spark, source_path).size(source_path) // batch_bytes,
        ),
    )
    batches = (
        spark.read.schema(ENVELOPE_SCHEMA).parquet(path)
        for path in stage_slices(envelopes, slice_id)
    )
    return measure_scoring_latency(
        spark, model_path, batches, new_workspace_path(spark, "latency")
    )


def reviews_end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw files to gauges and return the most recently published windows."""
    review_topic = open_table_as_topic(spark, data_dir, "review_topic")
    result = run_reviews(
        spark,
        stage_csv_files(spark, data_dir),
        review_topic,
        new_workspace_path(spark, "reviews"),
    )
    return messages.decode_statistics(result.statistics.read_last_publication()).select(
        "window_start",
        "window_end",
        "count",
        *(f"{stat}_review_length" for stat in ("min", "max", "avg", "stddev")),
        *(f"{stat}_rating" for stat in ("min", "max", "avg")),
    )
