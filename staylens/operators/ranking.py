"""Skew-tolerant ranking within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.sources.workspace import materialize


def rank_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Rank the rows of each group, starting at 1. ``order_by`` must have no ties, and keys must be non-null.

    Range partitioning spreads a large group over many tasks. A row's rank is its position within
    its group in its partition, plus the group's row count in all preceding partitions.
    """
    sorted_df = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = (
        sorted_df.groupBy(*keys, "_range")
        .agg(F.count("*").alias("_rows"), F.max("_place").alias("_last_place"))
        .select(
            *keys, "_range", (cumulative_count - F.col("_last_place")).alias("_shift")
        )
    )
    rank = (F.col("_place") + F.col("_shift")).cast("int")
    return sorted_df.join(offsets, [*keys, "_range"]).select(
        *df.columns, rank.alias(name)
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1.

    For limits up to 1000, Spark applies the limit within each task before the shuffle.
    """
    ranked = df.withColumn(
        name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(name) <= limit)
