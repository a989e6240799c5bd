"""Queries that evaluate the service-down and high-load rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.jobs.monitoring import evaluate_alerts
from staylens.operators import alerts, notifications
from staylens.operators.alerts import DEFAULT_ALERT_RULES
from staylens.plans.support import create_topic, stream_in_time_order
from staylens.sources.dataset import load
from staylens.sources.tables import read_table
from staylens.sources.workspace import new_workspace_path
from staylens.streaming.alerting import start_alert_transitions, start_notifications


def _load_alert_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "metric_samples").filter(
        alerts.matches_any_rule(DEFAULT_ALERT_RULES)
    )


def alert_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending and firing alerts at each 15-second evaluation, with severity and annotations."""
    table_path = new_workspace_path(spark, "table")
    evaluate_alerts(load(spark, data_dir, "metric_samples"), table_path)
    return read_table(spark, table_path)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert episodes with their timestamps, including those that cleared while still pending."""
    return alerts.alert_episodes(load(spark, data_dir, "metric_samples"))


def alert_transitions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream matching samples in time order, restarting halfway, and return the firing and resolved transitions."""
    table_path = new_workspace_path(spark, "table")
    stream_in_time_order(
        _load_alert_samples(spark, data_dir), start_alert_transitions, table_path
    )
    return read_table(spark, table_path).drop(
        *alerts.get_annotation_names(DEFAULT_ALERT_RULES)
    )


def alert_notification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stream's firing and newly resolved alerts every five minutes, and return each message's alerts."""
    topic = create_topic(spark, "notifications")
    stream_in_time_order(
        _load_alert_samples(spark, data_dir), start_notifications, topic
    )
    return notifications.decode(topic.read())
