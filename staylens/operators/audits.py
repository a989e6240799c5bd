"""Message delivery audits: offset gaps, out-of-order records and scoring backlog."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.clock import (
    ceil_tick,
    floor_tick,
    millis_between,
    add_duration,
    previous_tick,
    tick_to_timestamp,
)
from staylens.operators import scans
from staylens.operators.windows import ALLOWED_LATENESS, DEFAULT_WINDOWS, SlidingWindows
from staylens.sources.workspace import materialize


def find_offset_gaps(topic_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each range of missing offsets between consecutive records, per ``source_table`` and partition."""
    offset_dfs = (
        envelopes_df.select(
            F.lit(table_name).alias("source_table"),
            "msg_partition",
            "msg_offset",
            "msg_time",
        )
        for table_name, envelopes_df in topic_dfs.items()
    )
    offset = F.col("msg_offset")
    lagged_df = scans.running(
        reduce(DataFrame.unionByName, offset_dfs),
        offset,
        {"previous_offset": scans.max_aggregate("msg_offset")},
        keys=["source_table", "msg_partition"],
        include_current=False,
    )
    first_missing = F.col("previous_offset") + 1
    return lagged_df.filter(first_missing < offset).select(
        "source_table",
        "msg_partition",
        first_missing.alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - first_missing).alias("lost"),
        F.col("msg_time").alias("resumed_at"),
    )


def with_max_prior_timestamp(envelopes_df: DataFrame) -> DataFrame:
    """Add ``newest_before``, the maximum ``msg_time`` at any lower offset in the same partition."""
    aggregates = {"newest_before": scans.max_aggregate("msg_time")}
    return scans.running(
        envelopes_df,
        F.col("msg_offset"),
        aggregates,
        keys=["msg_partition"],
        include_current=False,
    )


def with_arrival_time(envelopes_df: DataFrame) -> DataFrame:
    """Add ``arrival_time``: a record cannot arrive before its own timestamp or that of any lower offset in its partition."""
    arrival_time = F.greatest("msg_time", "newest_before")
    return with_max_prior_timestamp(envelopes_df).select(
        *envelopes_df.columns, arrival_time.alias("arrival_time")
    )


def missed_windows(
    lateness: timedelta = ALLOWED_LATENESS, windows: SlidingWindows = DEFAULT_WINDOWS
) -> Column:
    """Count the record's windows that had already ended by the watermark, ``newest_before`` minus ``lateness``."""
    last_closed = windows.last_ended(
        add_duration(F.coalesce("newest_before", "msg_time"), -lateness)
    )
    num_missed = F.least(
        last_closed, windows.last_started("msg_time")
    ) - windows.last_ended("msg_time")
    return F.greatest(num_missed, F.lit(0)).cast("int").alias("missed_windows")


def late_records(
    envelopes_df: DataFrame,
    lateness: timedelta = ALLOWED_LATENESS,
    windows: SlidingWindows = DEFAULT_WINDOWS,
) -> DataFrame:
    """Return out-of-order records, with their lateness and how many of their windows a watermark would have closed."""
    late_ms = millis_between("msg_time", "newest_before").alias("late_ms")
    return (
        with_max_prior_timestamp(
            envelopes_df.select("msg_partition", "msg_offset", "msg_time")
        )
        .filter(F.col("msg_time") < F.col("newest_before"))
        .select("*", late_ms, missed_windows(lateness, windows))
    )


def compute_scoring_backlog(
    scored_df: DataFrame, step: timedelta = timedelta(seconds=30)
) -> DataFrame:
    """Return the number of ``waiting`` reviews and the longest wait at each tick of the topic's time range.

    To avoid exploding long waits into one row per tick, running aggregates are computed in reverse
    time order: a review enters the backlog just before it is scored and exits just before it arrives.
    If the backlog is non-empty, the earliest arrival among reviews scored later gives the longest wait.
    """
    has_waited = F.col("sensor_time") < F.col("msg_time")
    entry_event = F.struct(
        previous_tick("msg_time", step).alias("tick"),
        F.when(has_waited, 1).alias("change"),
        F.when(has_waited, F.col("sensor_time")).alias("arrived"),
        F.col("msg_time").alias("rated"),
    )
    null_ts = F.lit(None).cast("timestamp")
    exit_event = F.struct(
        F.when(has_waited, previous_tick("sensor_time", step)).alias("tick"),
        F.lit(-1).alias("change"),
        null_ts.alias("arrived"),
        null_ts.alias("rated"),
    )
    events_df = materialize(
        scored_df.select(F.inline(F.array(entry_event, exit_event)))
        .groupBy("tick")
        .agg(
            F.sum("change").alias("change"),
            F.min("arrived").alias("arrived"),
            F.min("rated").alias("first_rated"),
            F.max("rated").alias("last_rated"),
        )
    )
    first_tick, last_tick = events_df.agg(
        ceil_tick(F.min("first_rated"), step), floor_tick(F.max("last_rated"), step)
    ).first()
    aggregates = {
        "waiting": scans.total("change"),
        "earliest": scans.minimum("arrived"),
    }
    backlog_df = scans.running(
        scans.fill_missing_ticks(events_df, first_tick, last_tick),
        -F.col("tick"),
        aggregates,
    )
    ts = tick_to_timestamp(F.col("tick"), step)
    num_waiting = F.coalesce("waiting", F.lit(0))
    return backlog_df.select(
        ts.alias("ts"),
        num_waiting.alias("waiting"),
        F.when(num_waiting > 0, millis_between("earliest", ts)).alias(
            "longest_wait_ms"
        ),
    )
