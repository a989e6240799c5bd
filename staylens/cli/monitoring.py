"""Commands that export, store, chart and alert on metrics."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staylens.cli.arguments import (
    OUTPUT_ARG,
    STATISTICS_ARG,
    STREAM_ARGS,
    TABLE_ARG,
    CommandGroup,
    argument,
    instant,
    period_argument,
    progress_from_args,
    seconds,
    topic_from_args,
)
from staylens.functions.clock import HOUR
from staylens.jobs import end_to_end, monitoring
from staylens.operators.alerts import DEFAULT_ALERT_RULES, AlertRule
from staylens.operators.counters import CPU_RULE, RecordingRule
from staylens.operators.dashboards import DASHBOARDS, LOG_SIZE, REPLICA_COUNT
from staylens.operators.gauges import SCRAPE_INSTANCE, SCRAPE_INTERVAL
from staylens.operators.notifications import NOTIFICATION_INTERVAL
from staylens.operators.series import DEFAULT_GRID, TimeGrid, build_series_filter
from staylens.sources.dataset import stream_parquet
from staylens.sources.schemas import SAMPLE_SCHEMA
from staylens.sources.tables import read_table
from staylens.streaming import alerting, metric_store

command = CommandGroup()

READINGS = argument("readings", "table of raw broker readings")
CONFIG = argument(
    "config",
    "folder with bean_filters, relabel_rules and scrape_targets as .json or .parquet",
)
SAMPLES = argument("samples", "table of metric samples")
RULES = argument(
    "--rules", "JSON file of alert rules to use instead of the standard ones"
)
DASHBOARD = argument(
    "name", "one of: %(choices)s", choices=sorted(DASHBOARDS), metavar="name"
)
WAITING = argument(
    "--lateness",
    "seconds to wait for samples before evaluating",
    type=seconds,
    default=timedelta(0),
)
RECORDING = (
    argument("--name", "the metric to record", default=CPU_RULE.name),
    argument("--counter", "the counter whose rate is taken", default=CPU_RULE.counter),
    argument("--by", "the labels to average by", nargs="+", default=CPU_RULE.by),
)
INSTANTS = (
    argument(
        "--step", "seconds between instants", type=seconds, default=DEFAULT_GRID.step
    ),
    argument(
        "--lookback",
        "seconds of samples that an instant sees",
        type=seconds,
        default=DEFAULT_GRID.lookback,
    ),
    argument("--start", "leave out the instants before this ISO time", type=instant),
    argument("--end", "leave out the instants from this ISO time on", type=instant),
)


def label_pair(text: str) -> tuple[str, str]:
    """Parse a ``name=value`` label."""
    name, value = text.split("=", 1)
    return name, value


def _grid_from_args(args: Namespace) -> TimeGrid:
    return TimeGrid(args.step, args.lookback, args.start, args.end)


def _read_sample_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_parquet(spark, args.samples, SAMPLE_SCHEMA, args.max_batch_bytes)


def _load_rules(spark: SparkSession, args: Namespace) -> Sequence[AlertRule]:
    return (
        monitoring.load_alert_rules(spark, args.rules)
        if args.rules
        else DEFAULT_ALERT_RULES
    )


@command(READINGS, CONFIG, OUTPUT_ARG)
def export_metrics(spark: SparkSession, args: Namespace) -> None:
    """Convert raw broker readings into named, labelled metric samples."""
    monitoring.export_metrics(
        read_table(spark, args.readings), args.config, args.output
    )


@command(
    STATISTICS_ARG,
    TABLE_ARG,
    argument(
        "--every", "seconds between scrapes", type=seconds, default=SCRAPE_INTERVAL
    ),
    argument(
        "--instance", "the instance label of the samples", default=SCRAPE_INSTANCE
    ),
)
def scrape_gauges(spark: SparkSession, args: Namespace) -> None:
    """Store the history of the review gauges as samples for dashboards and alerts."""
    monitoring.scrape_gauges(
        topic_from_args(spark, args, "statistics"),
        args.table,
        args.every,
        args.instance,
    )


@command(SAMPLES, TABLE_ARG, *STREAM_ARGS, period_argument(HOUR))
def store_metrics(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Merge incoming samples into a table, deduplicated by series and timestamp."""
    return metric_store.start_ingest(
        _read_sample_stream(spark, args),
        args.table,
        progress_from_args(args),
        args.period,
    )


@command(SAMPLES, TABLE_ARG, *STREAM_ARGS)
def counter_increases(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Track each counter's increase and resets per five-minute window."""
    return metric_store.start_counter_increases(
        _read_sample_stream(spark, args), args.table, progress_from_args(args)
    )


@command(
    DASHBOARD,
    SAMPLES,
    OUTPUT_ARG,
    *INSTANTS,
    argument(
        "--label",
        "chart only series with this name=value; may be repeated",
        type=label_pair,
        action="append",
    ),
)
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write a dashboard's panel data."""
    grid = _grid_from_args(args)
    samples = monitoring.read_samples(spark, args.samples, grid).filter(
        build_series_filter(**dict(args.label or ()))
    )
    DASHBOARDS[args.name](samples, grid).write.parquet(args.output)


@command(
    DASHBOARD,
    SAMPLES,
    OUTPUT_ARG,
    argument("--env", "the environment to show", default="prod"),
    argument("--last", "seconds to show", type=seconds, default=HOUR),
    argument(
        "--until",
        "the ISO time to show them up to, instead of the newest sample's",
        type=instant,
    ),
)
def view(spark: SparkSession, args: Namespace) -> None:
    """Write a dashboard's panel data for one environment, by default up to the latest sample."""
    panels = monitoring.query_dashboard(
        spark, args.samples, args.name, args.env, args.last, args.until
    )
    panels.write.parquet(args.output)


@command(SAMPLES, TABLE_ARG, *STREAM_ARGS, *RECORDING, WAITING)
def record_live(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Continuously record a counter's average rate as samples arrive."""
    samples = _read_sample_stream(spark, args)
    rule = RecordingRule(args.name, args.counter, args.by)
    return metric_store.start_recording(
        samples, args.table, progress_from_args(args), rule, lateness=args.lateness
    )


@command(SAMPLES, TABLE_ARG, *INSTANTS, *RECORDING)
def record_rule(spark: SparkSession, args: Namespace) -> None:
    """Record a counter's average rate as new time series."""
    grid = _grid_from_args(args)
    rule = RecordingRule(args.name, args.counter, args.by)
    monitoring.record_rule(
        monitoring.read_samples(spark, args.samples, grid), args.table, rule, grid
    )


@command(SAMPLES, TABLE_ARG, RULES, *INSTANTS)
def evaluate_alerts(spark: SparkSession, args: Namespace) -> None:
    """Evaluate alert rules over stored samples."""
    grid = _grid_from_args(args)
    rules = _load_rules(spark, args)
    history = monitoring.read_samples(spark, args.samples, replace(grid, start=None))
    monitoring.evaluate_alerts(history, args.table, rules, grid)


@command(
    SAMPLES,
    argument("outbox", "the topic for the notifications"),
    RULES,
    *STREAM_ARGS,
    WAITING,
    argument(
        "--every",
        "seconds between notifications",
        type=seconds,
        default=NOTIFICATION_INTERVAL,
    ),
)
def send_alerts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Periodically publish firing and newly resolved alerts as a single message."""
    samples = _read_sample_stream(spark, args)
    outbox = topic_from_args(spark, args, "outbox")
    rules = _load_rules(spark, args)
    return alerting.start_notifications(
        samples,
        outbox,
        progress_from_args(args),
        rules,
        args.every,
        lateness=args.lateness,
    )


@command(SAMPLES, TABLE_ARG, RULES, *STREAM_ARGS, WAITING)
def notify_alerts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Append firing and resolved notifications to a table as samples arrive."""
    samples = _read_sample_stream(spark, args)
    rules = _load_rules(spark, args)
    return alerting.start_alert_transitions(
        samples, args.table, progress_from_args(args), rules, lateness=args.lateness
    )


@command(
    READINGS,
    CONFIG,
    OUTPUT_ARG,
    argument(
        "--size-metric", "what the rules call a partition's log size", default=LOG_SIZE
    ),
    argument(
        "--replica-metric",
        "what the rules call its replica count",
        default=REPLICA_COUNT,
    ),
)
def run_monitoring(spark: SparkSession, args: Namespace) -> None:
    """Export and store raw readings, and write each topic's disk usage over time."""
    readings = read_table(spark, args.readings)
    topic_sizes = end_to_end.run_monitoring(
        readings, args.config, args.output, args.size_metric, args.replica_metric
    )
    topic_sizes.write.parquet(f"{args.output}/topic_sizes")
