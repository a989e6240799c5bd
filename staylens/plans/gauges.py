"""Queries on the published statistics and the gauges derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.jobs.monitoring import scrape_gauges
from staylens.operators import gauges
from staylens.operators.messages import decode_statistics
from staylens.operators.statistics import compute_hourly_rollup
from staylens.plans.support import run_stream_to_table, open_table_as_topic
from staylens.sources.dataset import load_repartitioned
from staylens.sources.tables import read_table
from staylens.sources.workspace import new_workspace_path
from staylens.streaming.dispatch import (
    read_latest_windows,
    start_gauges,
    start_latest_windows,
)


def gauge_dispatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the statistics stream and return the final values of the seven gauges and the message counter."""
    return read_table(
        spark,
        run_stream_to_table(
            spark,
            start_gauges,
            open_table_as_topic(spark, data_dir, "statistics_topic"),
        ),
    )


def latest_window_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the statistics stream into a table holding the latest revision of each window."""
    table_path = run_stream_to_table(
        spark,
        start_latest_windows,
        open_table_as_topic(spark, data_dir, "statistics_topic"),
    )
    return read_latest_windows(spark, table_path)


def hourly_statistics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the published statistics by hour without double-counting overlapping windows or old revisions."""
    return compute_hourly_rollup(
        decode_statistics(load_repartitioned(spark, data_dir, "statistics_topic"))
    )


def statistics_to_gauge_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each statistics message to named gauge samples."""
    return gauges.extract_gauge_samples(
        load_repartitioned(spark, data_dir, "statistics_topic")
    )


def newest_window_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gauge's value from the latest window, ordered by window start rather than publish time."""
    return gauges.get_latest_window_gauges(
        load_repartitioned(spark, data_dir, "statistics_topic")
    )


def message_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running total of statistics messages at a five-second scrape interval."""
    return gauges.compute_message_counter(
        load_repartitioned(spark, data_dir, "statistics_topic")
    )


def scraped_gauge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the review dashboard by simulating a scrape of the gauges every five seconds."""
    return gauges.build_scrape_history(
        load_repartitioned(spark, data_dir, "statistics_topic")
    )


def gauge_scrape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write five-second samples of all gauges and the message counter for monitoring, and return the samples."""
    table_path = new_workspace_path(spark, "table")
    scrape_gauges(open_table_as_topic(spark, data_dir, "statistics_topic"), table_path)
    return read_table(spark, table_path).drop("labels")
