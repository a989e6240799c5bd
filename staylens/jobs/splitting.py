"""Split raw input files into training and test sets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.datasets import SEED, TEST_FRACTION, split_exact, drop_label
from staylens.sources.text_files import (
    read_csv_as_text,
    read_labelled_csv,
    read_raw_csv,
    write_csv,
    write_jsonl,
)


@dataclass(frozen=True)
class SplitPaths:
    """Output directories of a train/test split."""

    train: str
    test: str
    unlabelled: str


def split_dataset(
    spark: SparkSession,
    raw_path: str,
    output_path: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    label: str | None = None,
) -> SplitPaths:
    """Split raw CSV files into training and test CSV files, and export the test reviews without labels.

    By default, the review and rating columns are read by position. If ``label`` names the label column,
    all columns are kept, with names taken from the header and types inferred.
    """
    raw_df = (
        read_raw_csv(spark, raw_path)
        if label
        else read_labelled_csv(spark, raw_path).select("review", "rating")
    )
    return _write_splits(raw_df, output_path, label or "rating", test_share, seed)


def split_by_header(
    spark: SparkSession,
    raw_path: str,
    output_path: str,
    label: str = "rating",
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> SplitPaths:
    """Like :func:`split_dataset`, for files whose columns differ in order, case or number. Values remain strings."""
    raw_df = read_csv_as_text(spark, raw_path)
    label = label.lower()
    if label not in raw_df.columns and raw_df.isEmpty():
        raw_df = raw_df.withColumn(label, F.lit(""))
    return _write_splits(raw_df, output_path, label, test_share, seed)


def _write_splits(
    raw_df: DataFrame, output_path: str, label: str, test_share: float, seed: int
) -> SplitPaths:
    paths = SplitPaths(
        f"{output_path}/train", f"{output_path}/test", f"{output_path}/unlabelled"
    )
    # Rename columns by position, since the input may already have a column named "split".
    split_df = split_exact(raw_df, test_share, seed).toDF(
        *map(str, range(len(raw_df.columns))), "side"
    )
    train_df, test_df = (
        split_df.filter(F.col("side") == split).drop("side").toDF(*raw_df.columns)
        for split in ("train", "test")
    )
    unlabelled_df = drop_label(test_df, label)
    write_csv(train_df, paths.train)
    write_csv(test_df, paths.test)
    write_jsonl(unlabelled_df, paths.unlabelled)
    return paths
