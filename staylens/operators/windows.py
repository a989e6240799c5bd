"""Sliding time windows."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.clock import (
    floor_div,
    floor_tick,
    floor_timestamp,
    format_interval,
    to_micros,
    tick_to_timestamp,
)

WINDOW_BOUNDS = ("window_start", "window_end")
ALLOWED_LATENESS = timedelta(minutes=1)


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding windows ``[start, start + size)``. The window with index ``n`` starts ``n`` slides after the epoch.

    A *pane* is a time interval that no window boundary splits. Pre-aggregating by pane and then exploding
    panes into their windows processes each record once, regardless of how much the windows overlap.
    """

    size: timedelta = timedelta(minutes=5)
    slide: timedelta = timedelta(seconds=30)

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.size:
            raise ValueError("the slide must be positive and no longer than the window")

    def grouping(self, time_col: str) -> Column:
        """Return Spark's built-in ``window`` column, which stateful streaming aggregations require."""
        return F.window(
            time_col, format_interval(self.size), format_interval(self.slide)
        )

    def pane(self, time_col: str) -> Column:
        """Return the start of the pane containing ``time_col``, aliased as ``pane``."""
        pane_width = timedelta(
            microseconds=math.gcd(to_micros(self.size), to_micros(self.slide))
        )
        return floor_timestamp(time_col, pane_width).alias("pane")

    def last_started(self, time_col: Column | str) -> Column:
        """Return the index of the last window that starts at or before ``time_col``."""
        return floor_tick(time_col, self.slide)

    def last_ended(self, time_col: Column | str) -> Column:
        """Return the index of the last window that ends at or before ``time_col``."""
        return floor_div(
            F.unix_micros(time_col) - to_micros(self.size), to_micros(self.slide)
        )

    def end_of(self, window_index: Column) -> Column:
        """Return the end timestamp of the window with the given index."""
        return F.timestamp_micros(
            window_index * to_micros(self.slide) + to_micros(self.size)
        )

    def spread(self, panes: DataFrame) -> DataFrame:
        """Explode each row into one row per window containing its ``pane``, with the window bounds first."""
        window_indices = F.sequence(
            self.last_ended("pane") + 1, self.last_started("pane")
        )
        return panes.withColumn("_window", F.explode(window_indices)).select(
            tick_to_timestamp(F.col("_window"), self.slide).alias("window_start"),
            self.end_of(F.col("_window")).alias("window_end"),
            *(column for column in panes.columns if column != "pane"),
        )


DEFAULT_WINDOWS = SlidingWindows()
