"""Time-based statistics of rated reviews. ``rated`` is the output of ``messages.decode_rated``."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.clock import HOUR, floor_timestamp, duration_to_steps, utc_date
from staylens.functions.sketches import (
    merge_quantile_sketches,
    quantile_sketch,
    estimate_quantiles,
)
from staylens.operators import moments
from staylens.operators.audits import missed_windows
from staylens.operators.messages import STATISTICS_FIELDS, publication_order
from staylens.operators.runs import merge_adjacent_spans
from staylens.operators.windows import (
    ALLOWED_LATENESS,
    WINDOW_BOUNDS,
    DEFAULT_WINDOWS,
    SlidingWindows,
)

MEASURES = ("review_length", "rating", "time_diff_ms")
PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

_AGGREGATES = {"min": F.min, "max": F.max, "avg": F.avg, "stddev": F.stddev_samp}


def window_statistics(
    rated: DataFrame, windows: SlidingWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Compute statistics for every non-empty window in a single aggregation, suitable for stateful streaming.

    Malformed records contribute only to ``count``. Partial aggregation runs before the shuffle, so
    a burst in one window does not create a hot key.
    """
    agg_columns = (
        agg_fn(measure).alias(f"{name}_{measure}")
        for measure in MEASURES
        for name, agg_fn in _AGGREGATES.items()
    )
    aggregated = rated.groupBy(windows.grouping("msg_time")).agg(
        F.count("*").alias("count"), *agg_columns
    )
    bounds = {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    return aggregated.withColumns(bounds).select(*STATISTICS_FIELDS)


def backfill_window_statistics(
    rated: DataFrame, windows: SlidingWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Compute :func:`window_statistics` in batch, aggregating each record once instead of once per window."""
    panes = moments.summarise(rated, [windows.pane("msg_time")], MEASURES)
    merged = moments.merge(windows.spread(panes), WINDOW_BOUNDS, MEASURES)
    return merged.select(*WINDOW_BOUNDS, *moments.statistics(MEASURES))


def summarise_on_time_records(
    rated: DataFrame,
    lateness: timedelta = ALLOWED_LATENESS,
    windows: SlidingWindows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Build a mergeable summary of the on-time records in each window, with a count of ``late_records``.

    ``rated`` must have the ``newest_before`` column added by ``audits.with_max_prior_timestamp``.
    """
    panes = moments.summarise(
        rated, [windows.pane("msg_time"), missed_windows(lateness, windows)], MEASURES
    )
    last_closed_window = windows.last_ended("pane") + F.col("missed_windows")
    is_open = F.col("window_end") > F.col("closed_until")
    stat_columns = (
        name
        for name in panes.columns
        if name not in ("pane", "missed_windows", "count")
    )
    partial_summaries = windows.spread(
        panes.withColumn("closed_until", windows.end_of(last_closed_window))
    ).select(
        *WINDOW_BOUNDS,
        F.when(is_open, F.col("count")).otherwise(0).alias("count"),
        F.when(is_open, 0).otherwise(F.col("count")).alias("late_records"),
        *(F.when(is_open, F.col(name)).alias(name) for name in stat_columns),
    )
    return merge_timely_summaries(partial_summaries)


def merge_timely_summaries(summaries: DataFrame) -> DataFrame:
    """Merge the :func:`summarise_on_time_records` output of several batches into one summary per window."""
    return moments.merge(summaries, WINDOW_BOUNDS, MEASURES, counters=["late_records"])


def summarise_by_day(rated: DataFrame) -> DataFrame:
    """Build one mergeable summary per UTC ``stat_date``."""
    return merge_daily_summaries(
        moments.summarise(rated, [utc_date("msg_time").alias("stat_date")], MEASURES)
    )


def merge_daily_summaries(summaries: DataFrame) -> DataFrame:
    """Merge the :func:`summarise_by_day` output of several loads into one summary per day."""
    return moments.merge(summaries, ["stat_date"], MEASURES)


def compute_latency_percentiles(
    rated: DataFrame, windows: SlidingWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Compute the latency count ``n`` and approximate ``PERCENTILES`` of each window by merging per-pane sketches."""
    panes = rated.groupBy(windows.pane("msg_time")).agg(
        F.count("time_diff_ms").alias("n"),
        quantile_sketch("time_diff_ms").alias("sketch"),
    )
    return (
        windows.spread(panes.filter(F.col("n") > 0))
        .groupBy(*WINDOW_BOUNDS)
        .agg(
            F.sum("n").alias("n"),
            *estimate_quantiles(merge_quantile_sketches("sketch"), PERCENTILES),
        )
    )


def find_slow_scoring_periods(
    rated: DataFrame,
    threshold_ms: float = 1000,
    min_duration: timedelta = timedelta(minutes=2),
    windows: SlidingWindows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Find runs of consecutive windows whose mean latency exceeded ``threshold_ms`` for at least ``min_duration``.

    The timestamps are the ends of the first window, the window that reaches ``min_duration``, and the last window.
    """
    panes = rated.groupBy(windows.pane("msg_time")).agg(
        F.sum(F.col("time_diff_ms").cast("double")).alias("total"),
        F.count("time_diff_ms").alias("n"),
    )
    slow_windows = (
        windows.spread(panes)
        .groupBy(windows.last_started("window_start").alias("first_tick"))
        .agg(F.try_divide(F.sum("total"), F.sum("n")).alias("peak"))
        .filter(F.col("peak") > threshold_ms)
        .withColumn("last_tick", F.col("first_tick"))
    )
    firing_tick = F.col("first_tick") + duration_to_steps(min_duration, windows.slide)
    return (
        merge_adjacent_spans(slow_windows)
        .filter(firing_tick <= F.col("last_tick"))
        .select(
            windows.end_of(F.col("first_tick")).alias("active_at"),
            windows.end_of(firing_tick).alias("fired_at"),
            windows.end_of(F.col("last_tick")).alias("last_at"),
            F.col("peak").alias("peak_avg_ms"),
        )
    )


def latest_revisions(messages: DataFrame) -> DataFrame:
    """Return the latest statistics message for each window, with a count of its ``revisions``.

    For incremental updates, the output can be passed back in together with newer results.
    """
    if "revisions" not in messages.columns:
        messages = messages.withColumn("revisions", F.lit(1))
    value_columns = [
        column
        for column in messages.columns
        if column not in ("window_start", "revisions")
    ]
    return (
        messages.filter(F.col("window_start").isNotNull())
        .groupBy("window_start")
        .agg(
            F.max_by(F.struct(*value_columns), publication_order()).alias("latest"),
            F.sum("revisions").alias("revisions"),
        )
        .select("window_start", "latest.*", "revisions")
    )


def compute_hourly_rollup(
    messages: DataFrame, windows: SlidingWindows = DEFAULT_WINDOWS
) -> DataFrame:
    """Roll up statistics messages by hour, using only the non-overlapping (tumbling) subset of windows."""
    tumbling_windows = messages.filter(
        F.col("window_start") == floor_timestamp("window_start", windows.size)
    )
    count = F.col("count")

    def weighted_mean(field: str) -> Column:
        return (
            F.sum(count * F.col(field)) / F.sum(F.when(F.col(field).isNotNull(), count))
        ).alias(field)

    return (
        latest_revisions(tumbling_windows)
        .filter(count > 0)
        .groupBy(floor_timestamp("window_start", HOUR).alias("hour_start"))
        .agg(
            F.count("*").cast("int").alias("window_count"),
            F.sum(count).alias("reviews"),
            F.min("min_time_diff_ms").alias("min_time_diff_ms"),
            F.max("max_time_diff_ms").alias("max_time_diff_ms"),
            *(weighted_mean(f"avg_{measure}") for measure in MEASURES),
        )
    )


def build_revision_log(publications: DataFrame) -> DataFrame:
    """Classify each window in each numbered ``publication`` as new, revised or unchanged.

    ``added_records`` is the increase in the window's count since its previous publication.
    """
    previous_count = F.lag("count").over(
        Window.partitionBy("window_start").orderBy("publication")
    )
    added_records = F.col("count") - F.coalesce(previous_count, F.lit(0))
    change_type = (
        F.when(previous_count.isNull(), "new")
        .when(added_records == 0, "unchanged")
        .otherwise("revised")
    )
    return publications.withColumns(
        {"change": change_type, "added_records": added_records}
    )
