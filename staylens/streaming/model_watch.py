"""Model monitoring streams that indicate when the served model needs retraining."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from staylens.operators import evaluation, text, traffic
from staylens.operators.messages import decode_rated, decode_reviews
from staylens.operators.windows import DEFAULT_WINDOWS, SlidingWindows
from staylens.sources.tables import ResultTable
from staylens.sources.topics import Topic
from staylens.sources.workspace import stage_table
from staylens.streaming.runner import Progress, start_aggregation, start_summary_merge


def start_served_accuracy(
    ratings: Topic,
    labelled: DataFrame,
    table_path: str,
    progress: Progress,
    windows: SlidingWindows = DEFAULT_WINDOWS,
) -> StreamingQuery:
    """Track the per-window accuracy of served ratings for reviews that have a ground truth in ``labelled``."""
    ground_truth_df = stage_table(evaluation.true_ratings(labelled), "true-ratings")
    table = ResultTable(ratings.spark, table_path, "window_start")
    rated_df = decode_rated(ratings.stream()).select("msg_time", "review", "rating")
    aggregate_fn = partial(
        traffic.served_accuracy, truths=ground_truth_df, windows=windows
    )
    return start_summary_merge(
        rated_df, aggregate_fn, traffic.merge_served_accuracy, table, progress
    )


def start_unseen_terms(
    reviews: Topic, training: DataFrame, table_path: str, progress: Progress
) -> StreamingQuery:
    """Track the hourly out-of-vocabulary rate: the share of incoming terms that appear in no ``training`` review."""
    vocabulary_df = stage_table(text.explode_terms(training).distinct(), "vocabulary")
    table = ResultTable(reviews.spark, table_path, "hour_start")
    reviews_df = decode_reviews(reviews.stream()).select("sensor_time", "review")
    aggregate_fn = partial(traffic.unseen_terms, known_terms=vocabulary_df)
    return start_summary_merge(
        reviews_df, aggregate_fn, traffic.merge_unseen_terms, table, progress
    )


def start_frequent_terms(
    ratings: Topic,
    table_path: str,
    progress: Progress,
    support: float = text.FREQUENT_TERM_MIN_SUPPORT,
    max_error: float = text.FREQUENT_TERM_MAX_ERROR,
) -> StreamingQuery:
    """Maintain a table of :func:`text.frequent_terms` per served rating. The state is one sketch per rating."""
    frequent_terms_df = text.frequent_terms(
        decode_rated(ratings.stream()), support, max_error
    )
    return start_aggregation(
        frequent_terms_df, ResultTable(ratings.spark, table_path).replace, progress
    )
