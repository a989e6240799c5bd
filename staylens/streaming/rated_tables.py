"""Tables maintained incrementally from the rated stream, regardless of record arrival order.

The ``read_*`` functions omit internal columns that are only needed for merging.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.functions.clock import DAY
from staylens.operators import traffic
from staylens.operators.messages import RATED_FIELDS, decode_rated, decode_reviews
from staylens.operators.windows import WINDOW_BOUNDS, DEFAULT_WINDOWS, SlidingWindows
from staylens.sources.tables import ResultTable, SummarySpec
from staylens.sources.topics import Topic
from staylens.streaming.runner import (
    Progress,
    start_summary_merge,
    start_summary_append,
)

RATING_MIX = SummarySpec("rating mix", traffic.merge_rating_mix)
ARCHIVE = SummarySpec("review archive", traffic.merge_first_deliveries)
RECONCILIATION = SummarySpec("scoring balance", traffic.merge_scoring_balance)


def start_rating_mix(
    ratings: Topic,
    table_path: str,
    progress: Progress,
    windows: SlidingWindows = DEFAULT_WINDOWS,
) -> StreamingQuery:
    """Maintain the review count, share and average length per window and rating."""
    table = ResultTable(ratings.spark, table_path, "window_start", summary=RATING_MIX)
    rated_df = decode_rated(ratings.stream()).select(
        "msg_time", "rating", "review_length"
    )
    return start_summary_append(
        rated_df, partial(traffic.rating_mix, windows=windows), table, progress
    )


def read_rating_mix(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table written by :func:`start_rating_mix`."""
    rating_mix_df = ResultTable(spark, table_path, summary=RATING_MIX).read()
    return rating_mix_df.select(
        *WINDOW_BOUNDS, "rating", "reviews", "share", "avg_review_length"
    )


def start_distinct_reviews(
    ratings: Topic,
    table_path: str,
    progress: Progress,
    windows: SlidingWindows = DEFAULT_WINDOWS,
) -> StreamingQuery:
    """Maintain the review count and the approximate distinct count of review texts per window."""
    table = ResultTable(ratings.spark, table_path, "window_start")
    rated_df = decode_rated(ratings.stream()).select("msg_time", "review")
    aggregate_fn = partial(traffic.distinct_reviews, windows=windows)
    return start_summary_merge(
        rated_df, aggregate_fn, traffic.merge_distinct_reviews, table, progress
    )


def read_distinct_reviews(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table written by :func:`start_distinct_reviews`."""
    return (
        ResultTable(spark, table_path)
        .read()
        .select(*WINDOW_BOUNDS, "reviews", "distinct_reviews")
    )


def start_archive(
    ratings: Topic, table_path: str, progress: Progress, period: timedelta = DAY
) -> StreamingQuery:
    """Deduplicate and archive complete reviews, keeping the first rating and a count of ``deliveries``.

    The table is partitioned by ``period`` of arrival time.
    """
    table = ResultTable(
        ratings.spark, table_path, "sensor_time", period, summary=ARCHIVE
    )
    rated_df = decode_rated(ratings.stream()).select(
        "msg_time", "msg_partition", "msg_offset", *RATED_FIELDS
    )
    return start_summary_append(rated_df, traffic.first_deliveries, table, progress)


def read_archive(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table written by :func:`start_archive`."""
    archive_df = ResultTable(spark, table_path, summary=ARCHIVE).read()
    return archive_df.select(
        "review",
        "sensor_time",
        "rating",
        F.col("msg_time").alias("processing_time"),
        "deliveries",
    )


def start_reconciliation(
    reviews: Topic, ratings: Topic, table_path: str, progress: Progress
) -> StreamingQuery:
    """Maintain received and rated counts per review text. The two counts should match."""
    entries_df = traffic.build_reconciliation_entries(
        decode_reviews(reviews.stream()), decode_reviews(ratings.stream())
    )
    table = ResultTable(reviews.spark, table_path, summary=RECONCILIATION)
    return start_summary_append(
        entries_df, traffic.merge_scoring_balance, table, progress
    )


def read_reconciliation(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table written by :func:`start_reconciliation`."""
    return ResultTable(spark, table_path, summary=RECONCILIATION).read()
