"""Running totals, maxima and minima that stay distributed under heavy key skew."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.clock import floor_div

BLOCK_SIZE = 1 << 16


class MergeableAggregate(NamedTuple):
    """An aggregate over ``column``, with a null-safe function that combines two partial results."""

    column: str
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def total(column: str) -> MergeableAggregate:
    """Return a mergeable sum of ``column``, which is null until the first non-null value."""
    return MergeableAggregate(
        column, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def max_aggregate(column: str) -> MergeableAggregate:
    """Return a mergeable maximum of ``column``."""
    return MergeableAggregate(column, F.max, F.greatest)


def minimum(column: str) -> MergeableAggregate:
    """Return a mergeable minimum of ``column``."""
    return MergeableAggregate(column, F.min, F.least)


def running(
    df: DataFrame,
    position: Column,
    aggregates: Mapping[str, MergeableAggregate],
    keys: Sequence[str] = (),
    include_current: bool = True,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add a cumulative column for each of ``aggregates``, partitioned by ``keys`` and ordered by ``position``.

    ``position`` must be an integer that is unique per key, and keys must be non-null. A plain window
    function would sort all rows of a key in one task. Here each task sorts a block of ``block_size``
    positions, and the scan across blocks reads only one summary row per block.
    """
    blocks = df.withColumn("_block", floor_div(position, block_size))
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        blocks.groupBy(*keys, "_block")
        .agg(
            *(agg.aggregate(agg.column).alias(name) for name, agg in aggregates.items())
        )
        .withColumns(
            {
                name: agg.aggregate(name).over(preceding_blocks_window)
                for name, agg in aggregates.items()
            }
        )
    )
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    running_columns = {
        name: agg.combine(F.col(name), agg.aggregate(agg.column).over(block_window))
        for name, agg in aggregates.items()
    }
    return (
        blocks.join(prefix_aggregates, [*keys, "_block"])
        .withColumns(running_columns)
        .select(*df.columns, *aggregates)
    )


def fill_missing_ticks(
    df: DataFrame, first_tick: int | None, last_tick: int | None
) -> DataFrame:
    """Return a row for every ``tick`` in ``[first_tick, last_tick]``, with nulls for ticks missing from ``df``."""
    ticks = (
        df.sparkSession.range(0)
        if first_tick is None
        else df.sparkSession.range(first_tick, last_tick + 1)
    )
    return ticks.toDF("tick").join(df, "tick", "left")
