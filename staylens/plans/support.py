"""Shared helpers for running batch jobs and streaming queries over a dataset directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staylens.operators.classifier import RatingModel, train
from staylens.sources.dataset import (
    MAX_BATCH_BYTES,
    load_repartitioned,
    stream_parquet,
    get_table_path,
)
from staylens.sources.schemas import SAMPLE_SCHEMA
from staylens.sources.text_files import unpack_deliveries, unpack_unnamed
from staylens.sources.topics import FolderTopic
from staylens.sources.workspace import new_workspace_path
from staylens.streaming.replay import replay, time_slice
from staylens.streaming.runner import Progress

# File creation dominates the write cost, so even a few CSV files justify a separate task.
_CSV_BYTES_PER_TASK = 16 << 10


def open_table_as_topic(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
) -> FolderTopic:
    """Open a table of message envelopes as a source topic."""
    return FolderTopic(spark, get_table_path(data_dir, table_name), max_batch_bytes)


def create_topic(spark: SparkSession, name: str) -> FolderTopic:
    """Create an empty topic in the shared workspace."""
    return FolderTopic(spark, f"{new_workspace_path(spark, 'topic')}/{name}").create()


def create_progress(spark: SparkSession) -> Progress:
    """Create a config with a new checkpoint directory, for a stream that stops after processing all available data."""
    return Progress(new_workspace_path(spark, "progress"))


def run_stream_to_table(
    spark: SparkSession, start_query: Callable[..., StreamingQuery], *inputs: object
) -> str:
    """Run ``start_query(*inputs, table_path, stream_config)`` over all available data and return the table path."""
    table_path = new_workspace_path(spark, "table")
    start_query(*inputs, table_path, create_progress(spark)).awaitTermination()
    return table_path


def stream_in_time_order(
    samples: DataFrame, start_query: Callable[..., StreamingQuery], sink: object
) -> None:
    """Replay samples through ``start_query(stream, sink, stream_config)``, restarting halfway through their time range."""
    spark = samples.sparkSession
    stream_config = create_progress(spark)
    slice_index = time_slice(samples, "ts", 2)
    replay(
        samples,
        slice_index,
        lambda path: start_query(
            stream_parquet(spark, path, SAMPLE_SCHEMA), sink, stream_config
        ),
    )


def stage_csv_files(
    spark: SparkSession, data_dir: str, keep_names: bool = False
) -> str:
    """Extract the archived CSV files to a staging directory and return its path."""
    staging_dir = new_workspace_path(spark, "deliveries")
    unpack = unpack_deliveries if keep_names else unpack_unnamed
    unpack(
        load_repartitioned(spark, data_dir, "review_files", _CSV_BYTES_PER_TASK),
        staging_dir,
    )
    return staging_dir


def load_training_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled training set."""
    return load_repartitioned(spark, data_dir, "train_reviews")


def load_test_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled test set."""
    return load_repartitioned(spark, data_dir, "test_reviews")


def train_default_model(spark: SparkSession, data_dir: str) -> RatingModel:
    """Fit a new classifier on the training reviews."""
    return train(load_training_reviews(spark, data_dir))
