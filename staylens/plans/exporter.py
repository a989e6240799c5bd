"""Queries on raw broker JMX readings and the exporter configuration that converts them to metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.jobs.end_to_end import run_monitoring
from staylens.jobs.monitoring import export_metrics
from staylens.operators import exporter, series
from staylens.sources.dataset import load
from staylens.sources.schemas import SAMPLE_SCHEMA
from staylens.sources.workspace import new_workspace_path

# Metric names that the dataset's relabel rules assign to partition log size and replica count.
SIZE_METRIC = "mq_shard_bytes"
REPLICA_METRIC = "mq_copies_wanted"


def broker_metric_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw readings as named, labelled metric samples and return the samples."""
    table_path = new_workspace_path(spark, "table")
    export_metrics(load(spark, data_dir, "bean_readings"), data_dir, table_path)
    return series.format_samples(spark.read.schema(SAMPLE_SCHEMA).parquet(table_path))


def monitoring_end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export, store and resample the raw readings, then return each topic's disk usage."""
    readings = load(spark, data_dir, "bean_readings")
    return run_monitoring(
        readings,
        data_dir,
        new_workspace_path(spark, "monitoring"),
        SIZE_METRIC,
        REPLICA_METRIC,
    )


def filter_beans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each MBean as allowed, denied or unlisted, and report the filter that applied."""
    return exporter.summarize_bean_decisions(
        load(spark, data_dir, "bean_readings"), load(spark, data_dir, "bean_filters")
    )


def relabel_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each relabel rule's total and first matches to identify dead and shadowed rules."""
    return exporter.compute_rule_coverage(
        load(spark, data_dir, "bean_readings"), load(spark, data_dir, "relabel_rules")
    )
