"""End-to-end runs of the review and monitoring pipelines. Stages communicate only through files and topics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from staylens.jobs.monitoring import export_metrics, read_samples
from staylens.jobs.splitting import split_dataset
from staylens.jobs.training import TrainingReport, train_classifier
from staylens.operators.dashboards import LOG_SIZE, REPLICA_COUNT, topic_sizes
from staylens.sources.dataset import stream_parquet
from staylens.sources.schemas import SAMPLE_SCHEMA
from staylens.sources.tables import read_table
from staylens.sources.topics import RATING_TOPIC, STATISTICS_TOPIC, FolderTopic, Topic
from staylens.streaming.dispatch import start_gauges
from staylens.streaming.metric_store import start_ingest
from staylens.streaming.runner import Progress
from staylens.streaming.scoring import start_scoring
from staylens.streaming.statistics import start_window_statistics


@dataclass(frozen=True)
class ReviewPipelineResult:
    """Outputs of :func:`run_reviews`."""

    training: TrainingReport
    ratings: FolderTopic
    statistics: FolderTopic
    gauges: DataFrame


def run_reviews(
    spark: SparkSession, raw_path: str, reviews: Topic, output_path: str
) -> ReviewPipelineResult:
    """Split the raw files, train the model, score the review topic, compute window statistics and update the gauges.

    Scored reviews keep their original record timestamps, so the windows reflect when the reviews arrived.
    """
    model_path = f"{output_path}/model"
    gauge_path = f"{output_path}/gauges"
    ratings, statistics = (
        FolderTopic(spark, f"{output_path}/{name}")
        for name in (RATING_TOPIC, STATISTICS_TOPIC)
    )

    def build_stream_config(stage: str) -> Progress:
        return Progress(f"{output_path}/progress/{stage}")

    split_paths = split_dataset(spark, raw_path, f"{output_path}/data")
    report = train_classifier(spark, split_paths.train, split_paths.test, model_path)
    start_scoring(
        model_path,
        reviews,
        ratings,
        build_stream_config("scoring"),
        keep_record_time=True,
    ).awaitTermination()
    start_window_statistics(
        ratings, statistics, build_stream_config("statistics")
    ).awaitTermination()
    start_gauges(
        statistics, gauge_path, build_stream_config("gauges")
    ).awaitTermination()
    return ReviewPipelineResult(
        report, ratings, statistics, read_table(spark, gauge_path)
    )


def run_monitoring(
    readings: DataFrame,
    config_dir: str,
    output_path: str,
    size_metric: str = LOG_SIZE,
    replica_metric: str = REPLICA_COUNT,
) -> DataFrame:
    """Export raw readings, merge them into a metric store, and return each topic's disk size over time."""
    spark = readings.sparkSession
    export_path = f"{output_path}/exported"
    store_path = f"{output_path}/store"
    export_metrics(readings, config_dir, export_path)
    start_ingest(
        stream_parquet(spark, export_path, SAMPLE_SCHEMA),
        store_path,
        Progress(f"{output_path}/progress"),
    ).awaitTermination()
    return topic_sizes(read_samples(spark, store_path), size_metric, replica_metric)
