"""Windowed statistics over the ratings stream, with three strategies for handling late records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.functions.clock import format_interval
from staylens.operators import messages, moments
from staylens.operators.audits import with_max_prior_timestamp
from staylens.operators.statistics import (
    MEASURES,
    merge_timely_summaries,
    summarise_on_time_records,
    window_statistics,
)
from staylens.operators.windows import (
    ALLOWED_LATENESS,
    WINDOW_BOUNDS,
    DEFAULT_WINDOWS,
    SlidingWindows,
)
from staylens.sources.commits import BatchId
from staylens.sources.tables import ResultTable
from staylens.sources.topics import Topic
from staylens.sources.workspace import materialize
from staylens.streaming.runner import (
    Progress,
    start_aggregation,
    start_parquet_append,
    start_foreach_batch,
)


def _measured(ratings: Topic, lateness: timedelta | None = None) -> DataFrame:
    rated_df = messages.decode_rated(ratings.stream()).select("msg_time", *MEASURES)
    return (
        rated_df
        if lateness is None
        else rated_df.withWatermark("msg_time", format_interval(lateness))
    )


def start_window_statistics(
    ratings: Topic,
    statistics_topic: Topic,
    progress: Progress,
    windows: SlidingWindows = DEFAULT_WINDOWS,
    lateness: timedelta | None = None,
) -> StreamingQuery:
    """Publish window statistics after every micro-batch.

    By default, all windows are republished (complete mode) and late records are never dropped, so state
    and output grow without bound. With ``lateness`` as the watermark delay, only changed windows are
    published (update mode), and windows that end before the watermark are evicted from state.
    """

    def publish_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        statistics_topic.publish(messages.encode_statistics(batch_df), batch_id)

    statistics_topic.create()
    aggregated_df = window_statistics(_measured(ratings, lateness), windows)
    return start_aggregation(
        aggregated_df,
        publish_batch,
        progress,
        "complete" if lateness is None else "update",
    )


def start_closed_windows(
    ratings: Topic,
    table_path: str,
    progress: Progress,
    windows: SlidingWindows = DEFAULT_WINDOWS,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append each window to a table once and evict its state when event time is ``lateness`` past its end."""
    return start_parquet_append(
        window_statistics(_measured(ratings, lateness), windows), table_path, progress
    )


def start_late_dropping(
    ratings: Topic,
    table_path: str,
    progress: Progress,
    windows: SlidingWindows = DEFAULT_WINDOWS,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Maintain window statistics that exclude late records and count them separately.

    A record is late for a window if an earlier offset in its partition has a timestamp ``lateness`` past
    the window's end. Spark's built-in watermark cannot count what it drops and only advances between
    batches; this result is independent of batch boundaries, provided each partition arrives in offset order.
    """
    statistics_table = ResultTable(ratings.spark, table_path, "window_start")
    watermark_table = ResultTable(ratings.spark, f"{progress.path}/marks")

    def get_high_watermarks(df: DataFrame) -> DataFrame:
        return df.groupBy("msg_partition").agg(
            *(F.max(name).alias(name) for name in ("msg_offset", "msg_time"))
        )

    def merge_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        batch_df = materialize(batch_df.withColumn("is_new", F.lit(True)))
        combined_df = (
            batch_df.unionByName(watermark_table.read(), allowMissingColumns=True)
            if watermark_table.exists()
            else batch_df
        )
        summaries_df = summarise_on_time_records(
            with_max_prior_timestamp(combined_df).filter("is_new"), lateness, windows
        )
        # Commit the statistics first, so a retried batch sees the previous watermarks if it still needs them.
        statistics_table.merge(summaries_df, merge_timely_summaries, batch_id)
        watermark_table.merge(
            get_high_watermarks(batch_df), get_high_watermarks, batch_id
        )

    rated_df = messages.decode_rated(ratings.stream()).select(
        "msg_partition", "msg_offset", "msg_time", *MEASURES
    )
    return start_foreach_batch(rated_df, merge_batch, progress)


def read_windows_with_late_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Return each window's statistics over on-time records, along with its ``late_records`` count."""
    return (
        ResultTable(spark, table_path)
        .read()
        .select(*WINDOW_BOUNDS, *moments.statistics(MEASURES), "late_records")
    )
