"""Notifications: batch all alerts due at the same time into a single message."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.clock import floor_div
from staylens.functions.payloads import to_json_payload, message_key
from staylens.operators import alerts
from staylens.operators.alerts import (
    ALERT_DISPLAY_COLUMNS,
    DEFAULT_ALERT_RULES,
    AlertRule,
)
from staylens.operators.series import DEFAULT_GRID, TimeGrid

NOTIFICATION_INTERVAL = timedelta(minutes=5)


def get_due_alerts(
    runs: DataFrame,
    interval_ticks: int,
    rules: Sequence[AlertRule],
    grid: TimeGrid = DEFAULT_GRID,
) -> DataFrame:
    """Emit each fired run at every multiple of ``interval_ticks`` while firing, and at the next one as resolved."""
    first_due_tick = (
        floor_div(F.col("firing_tick") + (interval_ticks - 1), interval_ticks)
        * interval_ticks
    )
    resolved_tick = (
        floor_div(F.col("last_tick") + interval_ticks, interval_ticks) * interval_ticks
    )
    return (
        runs.filter(F.col("firing_tick") <= F.col("last_tick"))
        .withColumn(
            "tick",
            F.explode(F.sequence(first_due_tick, resolved_tick, F.lit(interval_ticks))),
        )
        .select(
            "tick",
            grid.time_of("tick").alias("sent_at"),
            *ALERT_DISPLAY_COLUMNS,
            grid.time_of("firing_tick").alias("fired_at"),
            F.when(F.col("tick") <= F.col("last_tick"), "firing")
            .otherwise("resolved")
            .alias("state"),
            *alerts.notes(rules),
        )
    )


def encode(due_alerts: DataFrame) -> DataFrame:
    """Serialise the alerts into one message per ``sent_at``, keyed by that time and holding an ``alerts`` array."""
    alert_array = F.sort_array(
        F.collect_list(F.struct(*due_alerts.drop("sent_at").columns))
    ).alias("alerts")
    key = message_key(F.unix_micros("sent_at"))
    value = to_json_payload("sent_at", "alerts")
    return (
        due_alerts.groupBy("sent_at")
        .agg(alert_array)
        .select(key.alias("msg_key"), value.alias("msg_value"))
    )


def decode(
    messages: DataFrame, rules: Sequence[AlertRule] = DEFAULT_ALERT_RULES
) -> DataFrame:
    """Parse notification messages and explode them into one row per alert."""
    field_types = {
        **dict.fromkeys(ALERT_DISPLAY_COLUMNS, "string"),
        "fired_at": "timestamp",
        **dict.fromkeys(["state", *alerts.get_annotation_names(rules)], "string"),
    }
    alert_schema = ", ".join(
        f"`{name}`: {data_type}" for name, data_type in field_types.items()
    )
    message = F.from_json(
        F.col("msg_value").cast("string"),
        f"sent_at timestamp, alerts array<struct<{alert_schema}>>",
    )
    return messages.select(message.alias("message")).select(
        "message.sent_at", F.inline("message.alerts")
    )
