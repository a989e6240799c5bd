"""Queries on raw CSV files and labelled reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.jobs.splitting import split_by_header, split_dataset
from staylens.operators.csv_profile import profile_columns
from staylens.operators.datasets import (
    compute_class_balance,
    record_status,
    split_by_hash,
)
from staylens.plans.support import stage_csv_files
from staylens.sources import text_files
from staylens.sources.dataset import load, load_repartitioned
from staylens.sources.workspace import new_workspace_path


def dataset_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw files 80/20 into train and test CSV directories and return the records of both."""
    split_paths = split_dataset(
        spark, stage_csv_files(spark, data_dir), new_workspace_path(spark, "dataset")
    )
    train_df, test_df = (
        text_files.read_labelled_csv(spark, path).select(
            F.lit(split).alias("split"), "review", "rating"
        )
        for split, path in (("train", split_paths.train), ("test", split_paths.test))
    )
    return train_df.unionByName(test_df)


def header_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw files 80/20 using their headers and return each record's non-empty fields for both splits."""
    split_paths = split_by_header(
        spark, stage_csv_files(spark, data_dir), new_workspace_path(spark, "dataset")
    )

    def read_split(split: str, path: str) -> DataFrame:
        fields = F.sort_array(
            F.filter(F.arrays_zip("header", "fields"), lambda field: field.fields != "")
        )
        field_names = F.transform(
            fields.header, lambda name: F.coalesce(name, F.lit(""))
        ).alias("field_names")
        records = text_files.read_csv_records(spark, path).filter(~F.col("is_header"))
        return records.select(
            F.lit(split).alias("split"),
            field_names,
            fields.fields.alias("field_values"),
        )

    return read_split("train", split_paths.train).unionByName(
        read_split("test", split_paths.test)
    )


def read_labelled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw CSV record with a status indicating whether it is usable for training."""
    records = text_files.read_labelled_files(
        spark, stage_csv_files(spark, data_dir, keep_names=True)
    )
    return records.withColumn("status", record_status())


def infer_raw_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each raw CSV file."""
    return profile_columns(load_repartitioned(spark, data_dir, "review_files"))


def stable_seeded_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 20% of the training reviews by hash, so split assignments stay stable as the table grows."""
    return split_by_hash(load(spark, data_dir, "train_reviews"), "review_id").select(
        "review_id", "rating", "split"
    )


def rating_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution and review lengths for the training and test sets."""
    return compute_class_balance(
        {
            split: load(spark, data_dir, f"{split}_reviews")
            for split in ("train", "test")
        }
    )
