"""Derive gauges and a message counter from the envelopes of the statistics topic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.clock import ceil_tick, tick_to_timestamp
from staylens.functions.labels import create_label_map
from staylens.operators import scans
from staylens.operators.messages import decode_statistics, publication_order
from staylens.operators.series import select_sample_columns
from staylens.sources.workspace import materialize

# Maps each exported gauge name to its source field in a statistics message.
GAUGE_FIELD_MAP = {
    "hotel_review_min_review_length": "min_review_length",
    "hotel_review_max_review_length": "max_review_length",
    "hotel_review_avg_review_length": "avg_review_length",
    "hotel_review_avg_review_rating": "avg_rating",
    "hotel_review_min_processing_time_ms": "min_time_diff_ms",
    "hotel_review_max_processing_time_ms": "max_time_diff_ms",
    "hotel_review_avg_processing_time_ms": "avg_time_diff_ms",
}
MESSAGE_COUNTER_METRIC = "hotel_reviews_ratings_processed_total"

# Scrape interval and target labels for the gauges.
SCRAPE_INTERVAL = timedelta(seconds=5)
SCRAPE_JOB = "hotel-reviews"
SCRAPE_INSTANCE = "gauges"

_GAUGE_FIELD_TYPES = dict.fromkeys(GAUGE_FIELD_MAP.values(), "double")
_CHARTED_FIELDS = ("avg_rating", "avg_review_length", "avg_time_diff_ms")


def _unpivot_metrics(metric_cols: Mapping[str, Column], name: str = "val") -> Column:
    """Unpivot ``metric_cols`` into one row per metric, with the value in column ``name``."""
    return F.inline(
        F.array(
            *(
                F.struct(F.lit(metric).alias("metric"), value.alias(name))
                for metric, value in metric_cols.items()
            )
        )
    )


def _latest_non_null(field: str) -> Column:
    """Return the field's latest non-null value in publication order."""
    return F.max_by(field, F.when(F.col(field).isNotNull(), publication_order()))


def extract_gauge_samples(envelopes_df: DataFrame) -> DataFrame:
    """Return one sample per message and gauge, skipping missing or non-numeric fields."""
    unpivoted_metrics = _unpivot_metrics(
        {metric: F.col(field) for metric, field in GAUGE_FIELD_MAP.items()}
    )
    samples_df = (
        decode_statistics(envelopes_df, _GAUGE_FIELD_TYPES)
        .select("*", unpivoted_metrics)
        .filter(F.col("val").isNotNull())
    )
    return samples_df.select(
        "msg_partition", "msg_offset", "metric", F.col("msg_time").alias("ts"), "val"
    )


def get_current_gauges(envelopes_df: DataFrame) -> DataFrame:
    """Return each gauge's latest value (0 if unset) and the message counter. Streaming state is a single row."""
    state_df = decode_statistics(envelopes_df, _GAUGE_FIELD_TYPES).agg(
        *(
            F.coalesce(_latest_non_null(field), F.lit(0.0)).alias(metric)
            for metric, field in GAUGE_FIELD_MAP.items()
        ),
        F.count("*").cast("double").alias(MESSAGE_COUNTER_METRIC),
    )
    return state_df.select(
        _unpivot_metrics({metric: F.col(metric) for metric in state_df.columns})
    )


def get_latest_window_gauges(envelopes_df: DataFrame) -> DataFrame:
    """Return each gauge's latest non-null value from the most recent window that has one.

    All windows are republished in arbitrary order, so the last message may belong to any window.
    """
    messages_df = decode_statistics(
        envelopes_df, {"window_start": "timestamp", **_GAUGE_FIELD_TYPES}
    )

    def get_latest_revision(field: str) -> Column:
        candidate = F.struct(
            "window_start",
            publication_order().alias("order"),
            F.col(field).alias("val"),
        )
        return F.max(F.when(F.col(field).isNotNull(), candidate))

    state_df = messages_df.filter(F.col("window_start").isNotNull()).agg(
        *(
            get_latest_revision(field).alias(metric)
            for metric, field in GAUGE_FIELD_MAP.items()
        )
    )
    return (
        state_df.select(
            _unpivot_metrics(
                {metric: F.col(metric) for metric in GAUGE_FIELD_MAP}, "newest"
            )
        )
        .filter(F.col("newest").isNotNull())
        .select(
            "metric",
            "newest.val",
            "newest.window_start",
            F.col("newest.order.msg_time").alias("published_at"),
        )
    )


def compute_message_counter(
    envelopes_df: DataFrame, interval: timedelta = SCRAPE_INTERVAL
) -> DataFrame:
    """Return the counter's ``running_total`` at each scrape that has new ``messages``."""
    counts_df = materialize(
        decode_statistics(envelopes_df, {"count": "string"})
        .groupBy(ceil_tick("msg_time", interval).alias("tick"))
        .agg(F.count("*").alias("messages"))
    )
    totals_df = scans.running(
        counts_df, F.col("tick"), {"running_total": scans.total("messages")}
    )
    return totals_df.select(
        tick_to_timestamp(F.col("tick"), interval).alias("ts"),
        "messages",
        "running_total",
    )


def build_scrape_history(
    envelopes_df: DataFrame, interval: timedelta = SCRAPE_INTERVAL
) -> DataFrame:
    """Return the three charted gauges at every scrape from the first message to the last. Unset gauges are 0."""
    processing_seconds = (F.col("avg_time_diff_ms") / 1000).alias(
        "avg_processing_seconds"
    )
    return _simulate_scrapes(envelopes_df, _CHARTED_FIELDS, interval).select(
        "ts", "avg_rating", "avg_review_length", processing_seconds
    )


def build_scrape_samples(
    envelopes_df: DataFrame,
    interval: timedelta = SCRAPE_INTERVAL,
    instance: str = SCRAPE_INSTANCE,
) -> DataFrame:
    """Return all gauges and the counter at every scrape, in the sample schema used by dashboards, rates and alerts."""
    metric_cols = {metric: F.col(field) for metric, field in GAUGE_FIELD_MAP.items()}
    metric_cols[MESSAGE_COUNTER_METRIC] = F.col("messages").cast("double")
    target_cols = {
        "job": F.lit(SCRAPE_JOB),
        "instance": F.lit(instance),
        "labels": create_label_map({}),
    }
    scrapes_df = _simulate_scrapes(
        envelopes_df, list(GAUGE_FIELD_MAP.values()), interval
    )
    return select_sample_columns(
        scrapes_df.select("ts", _unpivot_metrics(metric_cols)).withColumns(target_cols)
    )


def _simulate_scrapes(
    envelopes_df: DataFrame, fields: Sequence[str], interval: timedelta
) -> DataFrame:
    """Return the cumulative ``messages`` count and forward-filled ``fields`` at each scrape ``ts``."""
    updates_df = materialize(
        decode_statistics(envelopes_df, dict.fromkeys(fields, "double"))
        .groupBy(ceil_tick("msg_time", interval).alias("tick"))
        .agg(
            F.count("*").alias("new_messages"),
            *(_latest_non_null(field).alias(field) for field in fields),
        )
    )
    first_tick, last_tick = updates_df.agg(F.min("tick"), F.max("tick")).first()
    # Structs compare by tick first, so a running max forward-fills the latest non-null value.
    tick_value_structs = {
        field: F.when(F.col(field).isNotNull(), F.struct("tick", field))
        for field in fields
    }
    aggregates = {
        "messages": scans.total("new_messages"),
        **{f"held_{field}": scans.max_aggregate(field) for field in fields},
    }
    filled_df = scans.running(
        scans.fill_missing_ticks(updates_df, first_tick, last_tick).withColumns(
            tick_value_structs
        ),
        F.col("tick"),
        aggregates,
    )
    value_cols = (
        F.coalesce(F.col(f"held_{field}")[field], F.lit(0.0)).alias(field)
        for field in fields
    )
    return filled_df.select(
        tick_to_timestamp(F.col("tick"), interval).alias("ts"), "messages", *value_cols
    )
