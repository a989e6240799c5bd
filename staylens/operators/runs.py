"""Runs of consecutive ticks (gaps and islands), such as the periods in which an alert condition holds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.clock import floor_div

CHUNK_TICKS = 4096


def merge_adjacent_spans(
    spans: DataFrame, keys: Sequence[str] = (), chunk_ticks: int = CHUNK_TICKS
) -> DataFrame:
    """Merge the contiguous spans of each key into runs.

    A span covers ``first_tick`` to ``last_tick`` and has a ``peak``; spans with the same key must not
    overlap. The result has the same columns, with the maximum peak of each run.

    Spans are first merged within time chunks. Only a chunk's first and last runs can cross its
    boundaries, so for any key a task processes at most one chunk of history, or two rows per chunk.
    """
    chunked = spans.withColumn("_group", floor_div(F.col("last_tick"), chunk_ticks))
    chunk_window = Window.partitionBy(*keys, "_group").orderBy("first_tick")
    is_interior = (
        F.lag("first_tick").over(chunk_window).isNotNull()
        & F.lead("first_tick").over(chunk_window).isNotNull()
    )
    # Interior runs are complete and each get their own group; boundary runs are merged in the null group.
    partial_runs = _merge_spans_within_group(chunked, keys).withColumn(
        "_group", F.when(is_interior, F.col("first_tick"))
    )
    return _merge_spans_within_group(partial_runs, keys).drop("_group")


def _merge_spans_within_group(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    group_window = Window.partitionBy(*keys, "_group").orderBy("first_tick")
    is_contiguous = F.col("first_tick").eqNullSafe(
        F.lag("last_tick").over(group_window) + 1
    )
    return (
        spans.withColumn("_start", F.when(~is_contiguous, F.col("first_tick")))
        .withColumn(
            "first_tick",
            F.max("_start").over(
                group_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, "_group", "first_tick")
        .agg(F.max("last_tick").alias("last_tick"), F.max("peak").alias("peak"))
    )
