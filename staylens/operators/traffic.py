"""Mergeable aggregates of review traffic, independent of record order and batch boundaries.

Each aggregate has two functions: one aggregates records, and its ``merge_`` counterpart combines
partial aggregates into one row per key. Backfills need only the first; streaming jobs use both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.clock import HOUR, floor_timestamp
from staylens.functions.sketches import estimate_distinct_count, distinct_sketch
from staylens.operators import evaluation, text
from staylens.operators.messages import RATED_FIELDS, publication_order
from staylens.operators.windows import WINDOW_BOUNDS, DEFAULT_WINDOWS, SlidingWindows

_FIRST_DELIVERY_COLUMNS = ("rating", "msg_time", "msg_partition", "msg_offset")


def rating_mix(
    rated: DataFrame, windows: SlidingWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Compute ``reviews``, ``share`` and ``avg_review_length`` per window and rating."""
    panes = (
        rated.filter(F.col("rating").isNotNull())
        .groupBy(windows.pane("msg_time"), "rating")
        .agg(
            F.count("*").alias("reviews"),
            F.count("review_length").alias("texts"),
            F.sum("review_length").alias("total_length"),
        )
    )
    return merge_rating_mix(windows.spread(panes))


def merge_rating_mix(partials: DataFrame) -> DataFrame:
    """Sum the counts per window and rating, and recompute shares and averages."""
    totals = sum_by_keys(
        partials, [*WINDOW_BOUNDS, "rating"], ["reviews", "texts", "total_length"]
    )
    share = F.col("reviews") / F.sum("reviews").over(Window.partitionBy("window_start"))
    return totals.withColumns(
        {"share": share, "avg_review_length": F.try_divide("total_length", "texts")}
    )


def distinct_reviews(
    rated: DataFrame, windows: SlidingWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Compute the exact ``reviews`` count and the approximate ``distinct_reviews`` count per window."""
    panes = (
        rated.filter(F.col("review").isNotNull())
        .groupBy(windows.pane("msg_time"))
        .agg(
            F.count("*").alias("reviews"),
            distinct_sketch(F.xxhash64("review")).alias("sketch"),
        )
    )
    return merge_distinct_reviews(windows.spread(panes))


def merge_distinct_reviews(partials: DataFrame) -> DataFrame:
    """Union the HLL sketches per window and recompute the distinct count estimate."""
    return (
        partials.groupBy(*WINDOW_BOUNDS)
        .agg(
            F.sum("reviews").alias("reviews"), F.hll_union_agg("sketch").alias("sketch")
        )
        .withColumn("distinct_reviews", estimate_distinct_count("sketch", "reviews"))
    )


def first_deliveries(rated: DataFrame) -> DataFrame:
    """Deduplicate complete rated reviews, keeping the earliest record and counting ``deliveries``.

    Replayed messages get new keys and timestamps, so the deduplication key is the review text and arrival time.
    """
    return merge_first_deliveries(
        rated.dropna(subset=list(RATED_FIELDS)).withColumn("deliveries", F.lit(1))
    )


def merge_first_deliveries(partials: DataFrame) -> DataFrame:
    """Keep the earliest delivery of each review and sum its delivery counts."""
    deduplicated = partials.groupBy("sensor_time", "review").agg(
        F.min_by(F.struct(*_FIRST_DELIVERY_COLUMNS), publication_order()).alias(
            "first"
        ),
        F.sum("deliveries").alias("deliveries"),
    )
    return deduplicated.select("review", "sensor_time", "first.*", "deliveries")


def build_reconciliation_entries(received: DataFrame, rated: DataFrame) -> DataFrame:
    """Return one entry per decoded review from the review and rating topics. Supports streaming."""

    def to_entries(reviews: DataFrame, side: str) -> DataFrame:
        return reviews.select(
            "review", F.lit(1).alias(side), F.col("sensor_time").alias(f"last_{side}")
        )

    return to_entries(received, "received").unionByName(
        to_entries(rated, "rated"), allowMissingColumns=True
    )


def merge_scoring_balance(partials: DataFrame) -> DataFrame:
    """Sum the ``received`` and ``rated`` counts per review text and recompute its reconciliation ``status``."""
    received = F.col("received")
    rated = F.col("rated")
    status = (
        F.when(rated == 0, "never_rated")
        .when(received == 0, "never_received")
        .when(rated < received, "under_rated")
        .when(rated == received, "matched")
        .otherwise("over_rated")
    )
    totals = partials.groupBy("review").agg(
        *(F.zeroifnull(F.sum(side)).alias(side) for side in ("received", "rated")),
        *(
            F.max(time_col).alias(time_col)
            for time_col in ("last_received", "last_rated")
        ),
    )
    return totals.withColumn("status", status)


def served_accuracy(
    rated: DataFrame, truths: DataFrame, windows: SlidingWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Compute ``records``, ``hits`` and ``accuracy`` per window for reviews with a label in ``truths``."""
    predictions = evaluation.get_served_predictions(rated, windows.pane("msg_time"))
    hits = F.when(F.col("rating") == F.col("prediction"), F.col("n")).otherwise(0)
    panes = evaluation.compute_served_confusion_matrix(predictions, truths, "pane")
    return merge_served_accuracy(
        windows.spread(
            panes.select("pane", F.col("n").alias("records"), hits.alias("hits"))
        )
    )


def merge_served_accuracy(partials: DataFrame) -> DataFrame:
    """Sum the counts per window and recompute accuracy."""
    totals = sum_by_keys(partials, WINDOW_BOUNDS, ["records", "hits"])
    return totals.withColumn("accuracy", F.col("hits") / F.col("records"))


def unseen_terms(reviews: DataFrame, known_terms: DataFrame) -> DataFrame:
    """Count ``reviews``, ``terms`` and out-of-vocabulary ``unseen_terms`` per hour.

    Terms are aggregated before the join with ``known_terms``, so a frequent term joins only once per hour.
    """
    exploded = text.with_terms(reviews).select(
        floor_timestamp("sensor_time", HOUR).alias("hour_start"),
        F.posexplode_outer("terms").alias("place", "term"),
    )
    # Count each review once: on its first term, or on the null term if it has none.
    term_counts = exploded.groupBy("hour_start", "term").agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("reviews"),
        F.count("term").alias("terms"),
    )
    joined = term_counts.join(
        known_terms.withColumn("known", F.lit(True)), "term", "left"
    )
    return merge_unseen_terms(
        joined.withColumn(
            "unseen_terms", F.when(F.col("known"), 0).otherwise(F.col("terms"))
        )
    )


def merge_unseen_terms(partials: DataFrame) -> DataFrame:
    """Sum the counts per hour and recompute ``unseen_share``."""
    totals = sum_by_keys(partials, ["hour_start"], ["reviews", "terms", "unseen_terms"])
    return totals.withColumn("unseen_share", F.try_divide("unseen_terms", "terms"))


def sum_by_keys(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Group by ``keys`` and sum ``columns``, preserving the column names."""
    return df.groupBy(*keys).agg(*(F.sum(column).alias(column) for column in columns))
