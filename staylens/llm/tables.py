"""Readers for the corpus tables in a dataset directory.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``embeddings`` has ``vec_id`` and
``embedding``; ``pages`` has ``page_id`` and ``url``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.sources.dataset import spread, get_table_path


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with all its stored columns."""
    return spark.read.parquet(get_table_path(data_dir, name))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it has too few files to use all cores."""
    return spread(
        load(spark, data_dir, "documents"), get_table_path(data_dir, "documents")
    )
