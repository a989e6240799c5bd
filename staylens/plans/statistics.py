"""Queries on the length, rating and latency of rated reviews over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.jobs.daily_statistics import merge_load, read_daily_statistics
from staylens.operators import statistics
from staylens.operators.audits import with_arrival_time
from staylens.operators.messages import (
    STATISTICS_FIELDS,
    decode,
    decode_rated,
    decode_statistics,
)
from staylens.operators.windows import ALLOWED_LATENESS
from staylens.plans.support import (
    run_stream_to_table,
    create_progress,
    create_topic,
    open_table_as_topic,
)
from staylens.sources.dataset import load, load_repartitioned
from staylens.sources.tables import read_table
from staylens.sources.topics import STATISTICS_TOPIC, FolderTopic
from staylens.sources.workspace import new_workspace_path
from staylens.streaming import rated_tables
from staylens.streaming.replay import replay, time_slice
from staylens.streaming.statistics import (
    read_windows_with_late_counts,
    start_closed_windows,
    start_late_dropping,
    start_window_statistics,
)

ARRIVAL_BATCHES = 4


def _load_rated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_rated(load_repartitioned(spark, data_dir, "rating_topic"))


def sliding_review_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill five-minute sliding window statistics from the stored rated messages."""
    return statistics.backfill_window_statistics(_load_rated_messages(spark, data_dir))


def window_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the statistics stream over the rated messages and decode the last batch it published."""
    rating_topic = open_table_as_topic(spark, data_dir, "rating_topic")
    output_topic = create_topic(spark, STATISTICS_TOPIC)
    start_window_statistics(
        rating_topic, output_topic, create_progress(spark)
    ).awaitTermination()
    return decode_statistics(output_topic.read_last_publication()).select(
        *STATISTICS_FIELDS
    )


def changed_window_statistics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the rated messages in event-time order with bounded state and return each window's latest revision.

    No record is late in event-time order. In arrival order, the same stream drops late records without counting them.
    """
    envelopes = load_repartitioned(spark, data_dir, "rating_topic")
    output_topic = create_topic(spark, STATISTICS_TOPIC)
    stream_config = create_progress(spark)
    replay(
        envelopes,
        time_slice(envelopes, "msg_time", 2),
        lambda path: start_window_statistics(
            FolderTopic(spark, path),
            output_topic,
            stream_config,
            lateness=ALLOWED_LATENESS,
        ),
    )
    return statistics.latest_revisions(decode_statistics(output_topic.read())).select(
        *STATISTICS_FIELDS
    )


def closed_window_statistics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the rated messages in event-time order, restarting halfway, and return the closed windows."""
    envelopes = load_repartitioned(spark, data_dir, "rating_topic")
    table_path = new_workspace_path(spark, "table")
    stream_config = create_progress(spark)
    slice_index = time_slice(envelopes, "msg_time", 2)
    replay(
        envelopes,
        slice_index,
        lambda path: start_closed_windows(
            FolderTopic(spark, path), table_path, stream_config
        ),
    )
    return read_table(spark, table_path)


def late_dropping_statistics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window statistics in arrival order, with the number of late records dropped from each window."""
    # A stored table's files may not be in offset order, so read them as a single micro-batch.
    rating_topic = open_table_as_topic(
        spark, data_dir, "rating_topic", max_batch_bytes=None
    )
    return read_windows_with_late_counts(
        spark, run_stream_to_table(spark, start_late_dropping, rating_topic)
    )


def statistics_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the rated messages in four batches in arrival order and return the changes in each published batch."""
    envelopes = load(spark, data_dir, "rating_topic")
    output_topic = create_topic(spark, STATISTICS_TOPIC)
    stream_config = create_progress(spark)
    replay(
        with_arrival_time(envelopes),
        time_slice(envelopes, "msg_time", ARRIVAL_BATCHES, placed_by="arrival_time"),
        lambda path: start_window_statistics(
            FolderTopic(spark, path), output_topic, stream_config
        ),
    )
    published_stats = decode(output_topic.read("commit int"), STATISTICS_FIELDS)
    return statistics.build_revision_log(
        published_stats.select(F.col("commit").alias("publication"), *STATISTICS_FIELDS)
    )


def rating_mix_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating's count and share per sliding window of the rating stream."""
    table_path = run_stream_to_table(
        spark,
        rated_tables.start_rating_mix,
        open_table_as_topic(spark, data_dir, "rating_topic"),
    )
    return rated_tables.read_rating_mix(spark, table_path)


def distinct_reviews_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of review texts per sliding window of the rating stream."""
    table_path = run_stream_to_table(
        spark,
        rated_tables.start_distinct_reviews,
        open_table_as_topic(spark, data_dir, "rating_topic"),
    )
    return rated_tables.read_distinct_reviews(spark, table_path)


def daily_statistics_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge daily statistics from two incremental loads: the topic's first partition, then the remaining ones."""
    envelopes = load_repartitioned(spark, data_dir, "rating_topic")
    table_path = new_workspace_path(spark, "table")
    in_first_partition = F.col("msg_partition") == 0
    merge_load(envelopes.filter(in_first_partition), "first-partition", table_path)
    merge_load(envelopes.filter(~in_first_partition), "other-partitions", table_path)
    return read_daily_statistics(spark, table_path)


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and tail scoring latency per sliding window."""
    return statistics.compute_latency_percentiles(_load_rated_messages(spark, data_dir))


def slow_scoring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which mean scoring latency stayed above one second for at least two minutes."""
    return statistics.find_slow_scoring_periods(_load_rated_messages(spark, data_dir))
