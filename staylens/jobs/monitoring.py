"""Monitoring batch jobs: export readings and gauges, run recording rules and evaluate alerts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.clock import EPOCH, HOUR, MICROSECOND
from staylens.operators.alerts import (
    DEFAULT_ALERT_RULES,
    AlertRule,
    compute_alert_states,
)
from staylens.operators.counters import CPU_RULE, RecordingRule
from staylens.operators.dashboards import DASHBOARDS
from staylens.operators.exporter import export_samples
from staylens.operators.gauges import (
    SCRAPE_INSTANCE,
    SCRAPE_INTERVAL,
    build_scrape_samples,
)
from staylens.operators.series import (
    DEFAULT_GRID,
    TimeGrid,
    build_series_filter,
    sample_key_columns,
)
from staylens.sources.dataset import load_config
from staylens.sources.files import FileSystem
from staylens.sources.tables import ResultTable, is_result_table, read_table
from staylens.sources.topics import Topic
from staylens.streaming.summaries import open_table

EXPORTER_CONFIG_TABLES = ("bean_filters", "relabel_rules", "scrape_targets")


def export_metrics(readings: DataFrame, config_dir: str, output_path: str) -> None:
    """Convert raw readings to metric samples and write them to a new Parquet table.

    ``config_dir`` must contain the ``EXPORTER_CONFIG_TABLES``, each as JSON or Parquet.
    """
    filters, rules, targets = (
        load_config(readings.sparkSession, config_dir, name)
        for name in EXPORTER_CONFIG_TABLES
    )
    export_samples(readings, filters, rules, targets).write.parquet(output_path)


def scrape_gauges(
    statistics: Topic,
    table_path: str,
    interval: timedelta = SCRAPE_INTERVAL,
    instance: str = SCRAPE_INSTANCE,
) -> None:
    """Upsert the review gauge history as samples. Reruns overwrite them and leave other series untouched."""
    table = open_table(statistics.spark, table_path, "ts")
    table.upsert(
        build_scrape_samples(statistics.read(), interval, instance),
        sample_key_columns(),
    )


def read_samples(
    spark: SparkSession, path: str, grid: TimeGrid = DEFAULT_GRID
) -> DataFrame:
    """Read stored samples. For a metric store, prune time partitions outside the grid's sample range.

    The store's parts are not merged, since every series operator tolerates duplicate samples.
    """
    if is_result_table(spark, path):
        return ResultTable(spark, path).read_parts(*grid.sample_range)
    return read_table(spark, path)


def query_dashboard(
    spark: SparkSession,
    samples_path: str,
    dashboard: str,
    environment: str,
    duration: timedelta = HOUR,
    until: datetime | None = None,
    grid: TimeGrid = DEFAULT_GRID,
) -> DataFrame:
    """Evaluate one of the ``DASHBOARDS`` for one environment over the ``duration`` ending at ``until``.

    ``until`` defaults to the latest stored timestamp.
    """
    if until is None:
        max_ts_micros = (
            read_samples(spark, samples_path).agg(F.unix_micros(F.max("ts"))).first()[0]
        )
        until = EPOCH + timedelta(microseconds=max_ts_micros or 0)
    grid = replace(grid, start=until - duration + MICROSECOND, end=until + MICROSECOND)
    return DASHBOARDS[dashboard](
        read_samples(spark, samples_path, grid).filter(
            build_series_filter(env=environment)
        ),
        grid,
    )


def record_rule(
    samples: DataFrame,
    table_path: str,
    rule: RecordingRule = CPU_RULE,
    grid: TimeGrid = DEFAULT_GRID,
) -> None:
    """Evaluate a recording rule and upsert the resulting samples, keyed by series and timestamp."""
    table = open_table(samples.sparkSession, table_path, "ts", HOUR)
    table.upsert(rule.evaluate(samples, grid), sample_key_columns())


def load_alert_rules(spark: SparkSession, path: str) -> list[AlertRule]:
    """Read a JSON list of alert rules."""
    return [
        AlertRule.from_config(config)
        for config in FileSystem(spark, path).read_json(path)
    ]


def evaluate_alerts(
    samples: DataFrame,
    table_path: str,
    rules: Sequence[AlertRule] = DEFAULT_ALERT_RULES,
    grid: TimeGrid = DEFAULT_GRID,
) -> None:
    """Write pending and firing alerts to a table, overwriting existing rows in the grid's time range."""
    table = ResultTable(samples.sparkSession, table_path, "ts", gather=True)
    table.replace_range(
        compute_alert_states(samples, rules, grid), grid.start, grid.end
    )
