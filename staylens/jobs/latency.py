"""Measure wall-clock scoring latency by replaying recorded traffic."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.sketches import quantile_sketch, estimate_quantiles
from staylens.operators.messages import decode_rated
from staylens.operators.statistics import PERCENTILES
from staylens.sources.topics import (
    RATING_TOPIC,
    REVIEW_TOPIC,
    STATISTICS_TOPIC,
    FolderTopic,
)
from staylens.streaming.runner import Progress
from staylens.streaming.scoring import start_scoring
from staylens.streaming.statistics import start_window_statistics


def measure_scoring_latency(
    spark: SparkSession, model_path: str, batches: Iterable[DataFrame], output_path: str
) -> DataFrame:
    """Publish batches of review records while the scoring and statistics streams run, and measure latency.

    Each batch is published as soon as the previous one has been scored. Returns latency statistics per
    scoring commit (``publication``), in milliseconds from writing a review to writing its rating.
    """
    reviews, ratings, statistics = (
        FolderTopic(spark, f"{output_path}/{name}").create()
        for name in (REVIEW_TOPIC, RATING_TOPIC, STATISTICS_TOPIC)
    )

    def build_stream_config(stage: str) -> Progress:
        return Progress(f"{output_path}/progress/{stage}", follow=True)

    with ExitStack() as stack:
        scoring_query = start_scoring(
            model_path, reviews, ratings, build_stream_config("scoring")
        )
        stack.callback(scoring_query.stop)
        statistics_query = start_window_statistics(
            ratings, statistics, build_stream_config("statistics")
        )
        stack.callback(statistics_query.stop)
        for batch_df in batches:
            reviews.publish(batch_df.select("msg_key", "msg_value"))
            scoring_query.processAllAvailable()
        statistics_query.processAllAvailable()

    return (
        decode_rated(ratings.read("commit int"))
        .groupBy(F.col("commit").alias("publication"))
        .agg(
            F.count("*").alias("reviews"),
            F.min("sensor_time").alias("first_arrived_at"),
            F.max("msg_time").alias("last_rated_at"),
            F.min("time_diff_ms").alias("min_ms"),
            F.avg("time_diff_ms").alias("avg_ms"),
            *estimate_quantiles(quantile_sketch("time_diff_ms"), PERCENTILES),
            F.max("time_diff_ms").alias("max_ms"),
        )
    )
