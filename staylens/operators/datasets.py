"""Validation, train/test splitting and class balance statistics for labelled reviews."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.sources.workspace import stage_table

# The valid ratings; None allows any non-negative rating.
RatingScale = Sequence[int] | None

DEFAULT_RATING_SCALE = (1, 2, 3, 4, 5)
TEST_FRACTION = 0.2
SEED = 42
COPIES_PER_TASK = 1 << 16

# Number of low-order bits of the 64-bit hash to discard in each radix selection pass.
_RADIX_SHIFTS = (52, 40, 28, 16, 4, 0)


def has_valid_rating(scale: RatingScale = DEFAULT_RATING_SCALE) -> Column:
    """Return whether ``rating`` is on the scale. The result is never null."""
    return F.coalesce(
        F.col("rating").isin(*scale) if scale else F.col("rating") >= 0, F.lit(False)
    )


def is_usable(scale: RatingScale = DEFAULT_RATING_SCALE) -> Column:
    """Return whether a row has the non-empty review and valid rating needed for training or testing."""
    return (
        F.col("review").isNotNull() & (F.col("review") != "") & has_valid_rating(scale)
    )


def record_status() -> Column:
    """Return the validation status: ``usable``, ``no_review`` or ``bad_rating``."""
    is_review_missing = F.coalesce(F.col("review") == "", F.lit(True))
    return (
        F.when(is_review_missing, "no_review")
        .when(~has_valid_rating(), "bad_rating")
        .otherwise("usable")
    )


def drop_label(df: DataFrame, label_col: str = "rating") -> DataFrame:
    """Drop ``label_col`` and lowercase the remaining column names to match the message format."""
    if label_col not in df.columns:
        raise ValueError(
            f"there is no label column {label_col} among {', '.join(df.columns)}"
        )
    unlabelled_df = df.drop(label_col)
    return unlabelled_df.toDF(*(name.lower() for name in unlabelled_df.columns))


def split_by_hash(
    df: DataFrame, key: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column: 'test' for approximately ``test_fraction`` of the rows and 'train' for the rest.

    The assignment depends only on the seed and the row's ``key``, so it is stable as the table grows.
    """
    hash_threshold = math.floor(_to_fraction(test_fraction) * 2**32)
    return df.withColumn(
        "split",
        _split_name(F.shiftrightunsigned(_draw(seed, key), 32) < hash_threshold),
    )


def split_exact(
    df: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    key: str | None = None,
) -> DataFrame:
    """Add a ``split`` column that is 'test' for exactly ``ceil(test_fraction * row_count)`` pseudo-random rows.

    The assignment does not depend on input ordering or partitioning. Without a unique ``key``,
    duplicate rows are numbered so that each one is sampled independently.
    """
    fraction = _to_fraction(test_fraction)
    # Column names from a file header may contain dots or collide with the columns added here.
    safe_names = {name: f"column_{index}" for index, name in enumerate(df.columns)}
    renamed_df = df.toDF(*safe_names.values())
    if key:
        hashed_df = renamed_df.withColumn("_draw", _draw(seed, safe_names[key]))
    else:
        hashed_df = with_copy_number(renamed_df).withColumn(
            "_draw", _draw(seed, *renamed_df.columns, "copy_no")
        )
    hashed_df = stage_table(hashed_df, "split")
    return hashed_df.select(
        *renamed_df.columns, _split_name(_in_lowest_fraction(hashed_df, fraction))
    ).toDF(*df.columns, "split")


def with_copy_number(
    df: DataFrame, copies_per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Add ``copy_no``, a 1-based index within each group of duplicate rows.

    Duplicates are aggregated to counts before the shuffle and exploded afterwards. Heavily
    duplicated rows are exploded across multiple tasks to avoid skew.
    """
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    is_skewed = F.col("_copies") > copies_per_task
    chunk_starts = F.sequence(F.lit(1), F.col("_copies"), F.lit(copies_per_task))
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    chunks_df = (
        counts_df.filter(is_skewed)
        .withColumn("_first", F.explode(chunk_starts))
        .repartition(num_partitions, *df.columns, "_first")
    )
    copy_numbers = F.sequence(
        "_first", F.least(F.col("_first") + (copies_per_task - 1), "_copies")
    )
    return (
        counts_df.filter(~is_skewed)
        .withColumn("_first", F.lit(1))
        .unionByName(chunks_df)
        .select(*df.columns, F.explode(copy_numbers).alias("copy_no"))
    )


def _in_lowest_fraction(hashed_df: DataFrame, fraction: Fraction) -> Column:
    """Return a predicate for the lowest ``fraction`` of hashes, using radix selection to avoid a global sort.

    Each pass builds a histogram of the next 12 hash bits (at most 4,096 rows), then narrows the
    search to the bucket that contains the cutoff.
    """
    candidates_df = hashed_df
    rows_needed = None
    for shift in _RADIX_SHIFTS:
        prefix = F.shiftright("_draw", shift)
        histogram = sorted(candidates_df.groupBy(prefix).count().collect())
        if rows_needed is None:
            rows_needed = math.ceil(
                fraction * sum(bucket_size for _, bucket_size in histogram)
            )
        if rows_needed == 0:
            return F.lit(False)
        for bucket, bucket_size in histogram:
            if rows_needed <= bucket_size:
                candidates_df = hashed_df.filter(prefix == bucket)
                break
            rows_needed -= bucket_size
        if rows_needed == bucket_size:
            break
    return prefix <= bucket


def _to_fraction(value: float) -> Fraction:
    """Convert a decimal value to an exact fraction, so float rounding error cannot inflate a row count."""
    if not 0 <= value <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not at {value}")
    return Fraction(str(value))


def _draw(seed: int, *columns: str) -> Column:
    return F.xxhash64(F.lit(seed).cast("long"), *columns)


def _split_name(is_test: Column) -> Column:
    return F.when(is_test, "test").otherwise("train")


def compute_class_balance(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row count, share and mean review length per dataset and rating. Invalid ratings go in class 0."""
    tagged_dfs = (
        df.select(F.lit(name).alias("dataset"), "review", "rating")
        for name, df in datasets.items()
    )
    rating_class = F.when(has_valid_rating(), F.col("rating")).otherwise(0)
    class_stats_df = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("dataset", rating_class.alias("rating_class"))
        .agg(
            F.count("*").alias("reviews"),
            F.count_if(F.col("review").isNull()).alias("null_reviews"),
            F.avg(F.length("review")).alias("avg_review_length"),
        )
    )
    share = F.col("reviews") / F.sum("reviews").over(Window.partitionBy("dataset"))
    return class_stats_df.select(
        "dataset",
        "rating_class",
        "reviews",
        share.alias("share"),
        "null_reviews",
        "avg_review_length",
    )
