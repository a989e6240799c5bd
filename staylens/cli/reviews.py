"""Commands for the review pipeline: ingestion, scoring, statistics and gauges."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from staylens.cli.arguments import (
    MODEL_ARG,
    MODEL_VERSION_ARG,
    OUTPUT_ARG,
    RATINGS_ARG,
    RAW_ARG,
    REVIEWS_ARG,
    STATISTICS_ARG,
    STREAM_ARGS,
    TABLE_ARG,
    TRAIN_ARG,
    CommandGroup,
    argument,
    period_argument,
    progress_from_args,
    seconds,
    topic_from_args,
)
from staylens.functions.clock import DAY
from staylens.jobs import daily_statistics, end_to_end, publishing
from staylens.jobs.training import read_reviews
from staylens.operators.windows import ALLOWED_LATENESS, DEFAULT_WINDOWS, SlidingWindows
from staylens.sources.dataset import stream_parquet
from staylens.sources.schemas import CHAT_MESSAGE_SCHEMA
from staylens.sources.tables import read_table
from staylens.streaming import (
    dispatch,
    ingest,
    model_watch,
    rated_tables,
    scoring,
    statistics,
)

command = CommandGroup()

CLOSING = argument(
    "--lateness",
    "seconds for which a window stays open",
    type=seconds,
    default=ALLOWED_LATENESS,
)
WINDOW = (
    argument(
        "--window", "window size in seconds", type=seconds, default=DEFAULT_WINDOWS.size
    ),
    argument(
        "--slide",
        "seconds between window starts",
        type=seconds,
        default=DEFAULT_WINDOWS.slide,
    ),
)


def _windows_from_args(args: Namespace) -> SlidingWindows:
    return SlidingWindows(args.window, args.slide)


@command(argument("lines", "file or folder of JSON lines"), REVIEWS_ARG)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish stored reviews to the review topic, one unkeyed message per line."""
    publishing.publish_lines(spark, args.lines, topic_from_args(spark, args, "reviews"))


@command(RATINGS_ARG, argument("target", "the topic to replay to"))
def republish(spark: SparkSession, args: Namespace) -> None:
    """Replay rated reviews to another topic as normalized JSON with deterministic keys."""
    publishing.republish_rated(
        topic_from_args(spark, args, "ratings"), topic_from_args(spark, args, "target")
    )


@command(
    argument("chat", "folder that chat messages arrive in"),
    REVIEWS_ARG,
    *STREAM_ARGS,
    period_argument(DAY),
)
def ingest_chat(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Convert guest chat messages into review messages."""
    chat_messages = stream_parquet(
        spark, args.chat, CHAT_MESSAGE_SCHEMA, args.max_batch_bytes
    )
    return ingest.start_chat_ingest(
        chat_messages,
        topic_from_args(spark, args, "reviews"),
        progress_from_args(args),
        args.period,
    )


@command(REVIEWS_ARG, TABLE_ARG, *STREAM_ARGS)
def quarantine(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Quarantine the review messages that scoring rejects, along with the rejection reason."""
    return ingest.start_quarantine(
        topic_from_args(spark, args, "reviews"), args.table, progress_from_args(args)
    )


@command(
    REVIEWS_ARG,
    argument("target", "the topic for recovered reviews"),
    argument("quarantine", "a table"),
    *STREAM_ARGS,
)
def recover(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Repair and republish reviews whose JSON contains unescaped text, and quarantine other invalid records."""
    source = topic_from_args(spark, args, "reviews")
    target = topic_from_args(spark, args, "target")
    return ingest.start_recovery(
        source, target, args.quarantine, progress_from_args(args)
    )


@command(REVIEWS_ARG, RATINGS_ARG, TABLE_ARG, *STREAM_ARGS)
def reconcile(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Reconcile the received and rated counts for each review."""
    reviews = topic_from_args(spark, args, "reviews")
    ratings = topic_from_args(spark, args, "ratings")
    return rated_tables.start_reconciliation(
        reviews, ratings, args.table, progress_from_args(args)
    )


@command(
    MODEL_ARG,
    REVIEWS_ARG,
    RATINGS_ARG,
    *STREAM_ARGS,
    MODEL_VERSION_ARG,
    argument(
        "--keep-record-time",
        "publish under each review's own time",
        action="store_true",
    ),
    argument(
        "--random-keys", "use random instead of derived UUID keys", action="store_true"
    ),
)
def score(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Score every valid review on the review topic and publish it to the rating topic."""
    reviews = topic_from_args(spark, args, "reviews")
    ratings = topic_from_args(spark, args, "ratings")
    return scoring.start_scoring(
        args.model,
        reviews,
        ratings,
        progress_from_args(args),
        args.model_version,
        args.keep_record_time,
        args.random_keys,
    )


@command(
    RATINGS_ARG,
    STATISTICS_ARG,
    *STREAM_ARGS,
    *WINDOW,
    argument(
        "--lateness",
        "publish changes only, and forget windows after this many seconds",
        type=seconds,
    ),
)
def window_statistics(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish sliding-window statistics of review length, rating and scoring latency."""
    ratings = topic_from_args(spark, args, "ratings")
    stats_topic = topic_from_args(spark, args, "statistics")
    return statistics.start_window_statistics(
        ratings,
        stats_topic,
        progress_from_args(args),
        _windows_from_args(args),
        args.lateness,
    )


@command(RATINGS_ARG, TABLE_ARG, *STREAM_ARGS, *WINDOW, CLOSING)
def closed_windows(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Append each window's statistics to a table once, when it closes."""
    ratings = topic_from_args(spark, args, "ratings")
    return statistics.start_closed_windows(
        ratings,
        args.table,
        progress_from_args(args),
        _windows_from_args(args),
        args.lateness,
    )


@command(RATINGS_ARG, TABLE_ARG, *STREAM_ARGS, *WINDOW, CLOSING)
def late_dropping(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain window statistics, dropping and counting records that exceed the allowed lateness."""
    ratings = topic_from_args(spark, args, "ratings")
    return statistics.start_late_dropping(
        ratings,
        args.table,
        progress_from_args(args),
        _windows_from_args(args),
        args.lateness,
    )


@command(RATINGS_ARG, TABLE_ARG, *STREAM_ARGS, *WINDOW)
def rating_mix(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain the count of each rating per sliding window."""
    ratings = topic_from_args(spark, args, "ratings")
    return rated_tables.start_rating_mix(
        ratings, args.table, progress_from_args(args), _windows_from_args(args)
    )


@command(RATINGS_ARG, TABLE_ARG, *STREAM_ARGS, *WINDOW)
def distinct_reviews(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain an approximate distinct count of review texts per sliding window."""
    ratings = topic_from_args(spark, args, "ratings")
    return rated_tables.start_distinct_reviews(
        ratings, args.table, progress_from_args(args), _windows_from_args(args)
    )


@command(RATINGS_ARG, TABLE_ARG, *STREAM_ARGS, period_argument(DAY))
def archive(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Archive the rated stream, deduplicating retried and replayed messages."""
    return rated_tables.start_archive(
        topic_from_args(spark, args, "ratings"),
        args.table,
        progress_from_args(args),
        args.period,
    )


@command(
    RATINGS_ARG,
    argument("test", "table of review_id, review and rating"),
    TABLE_ARG,
    *STREAM_ARGS,
    *WINDOW,
)
def served_accuracy(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Monitor the served model's accuracy on replayed test reviews."""
    ratings = topic_from_args(spark, args, "ratings")
    test_df = read_table(spark, args.test)
    return model_watch.start_served_accuracy(
        ratings, test_df, args.table, progress_from_args(args), _windows_from_args(args)
    )


@command(REVIEWS_ARG, TRAIN_ARG, TABLE_ARG, *STREAM_ARGS)
def unseen_terms(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Track the hourly out-of-vocabulary rate of incoming terms against the training set."""
    reviews = topic_from_args(spark, args, "reviews")
    train_df = read_reviews(spark, args.train)
    return model_watch.start_unseen_terms(
        reviews, train_df, args.table, progress_from_args(args)
    )


@command(RATINGS_ARG, TABLE_ARG, *STREAM_ARGS)
def frequent_terms(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Track the most frequent terms for each predicted rating."""
    return model_watch.start_frequent_terms(
        topic_from_args(spark, args, "ratings"), args.table, progress_from_args(args)
    )


@command(
    argument("load", "table of rated records"),
    argument("load_id", "a name for this load"),
    TABLE_ARG,
)
def merge_daily(spark: SparkSession, args: Namespace) -> None:
    """Merge an incremental load of rated records into the daily statistics."""
    daily_statistics.merge_load(read_table(spark, args.load), args.load_id, args.table)


@command(STATISTICS_ARG, TABLE_ARG, *STREAM_ARGS)
def dispatch_gauges(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Continuously update seven gauges and a message counter from the statistics topic."""
    return dispatch.start_gauges(
        topic_from_args(spark, args, "statistics"), args.table, progress_from_args(args)
    )


@command(STATISTICS_ARG, TABLE_ARG, *STREAM_ARGS)
def latest_windows(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Compact the statistics topic into the latest revision of each window."""
    return dispatch.start_latest_windows(
        topic_from_args(spark, args, "statistics"), args.table, progress_from_args(args)
    )


@command(RAW_ARG, REVIEWS_ARG, OUTPUT_ARG)
def run_reviews(spark: SparkSession, args: Namespace) -> None:
    """Run the pipeline end to end: split, train, score the review topic, compute window statistics and set gauges."""
    result = end_to_end.run_reviews(
        spark, args.raw, topic_from_args(spark, args, "reviews"), args.output
    )
    print(result.training)
    result.gauges.show(truncate=False)
