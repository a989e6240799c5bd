"""Queries that populate the dashboards from scraped metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.jobs.monitoring import query_dashboard
from staylens.operators import dashboards
from staylens.sources.dataset import load, get_table_path


def review_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean processing time in seconds, mean rating and mean review length."""
    return dashboards.reviews(load(spark, data_dir, "metric_samples"))


def disk_usage_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log size per topic and per broker, including replicas, ranked by size."""
    return dashboards.disk_usage(load(spark, data_dir, "metric_samples"))


def dashboard_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all production disk dashboard panels for the last hour, with current values for the legends."""
    return query_dashboard(
        spark, get_table_path(data_dir, "metric_samples"), "disk", environment="prod"
    )


def topic_size_without_replication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's unreplicated size by dividing each partition's log size by its replica count."""
    return dashboards.unreplicated_topic_sizes(load(spark, data_dir, "metric_samples"))


def topic_logs_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's size and unhealthy partition counts, with segment counts and traffic per broker."""
    return dashboards.topic_logs(load(spark, data_dir, "metric_samples"))


def segment_count_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each topic's partition replicas by their number of log segments."""
    return dashboards.segment_counts(load(spark, data_dir, "metric_samples"))


def consumer_lag_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer's total lag, fetch size and consumption rates per topic."""
    return dashboards.consumer_lag(load(spark, data_dir, "metric_samples"))


def broker_runtime_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return broker memory usage, garbage collection time, CPU load and open file descriptor counts."""
    return dashboards.broker_runtime(load(spark, data_dir, "metric_samples"))


def compute_cluster_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return job, stage, worker, core and memory metrics for the Spark cluster."""
    return dashboards.compute_cluster(load(spark, data_dir, "metric_samples"))
