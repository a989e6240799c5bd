"""Queries for review tokenization and text feature extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import text
from staylens.plans.support import (
    run_stream_to_table,
    load_test_reviews,
    open_table_as_topic,
    load_training_reviews,
)
from staylens.sources.tables import read_table
from staylens.streaming.model_watch import start_frequent_terms, start_unseen_terms


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each training review into lowercase tokens."""
    tokens_df = text.with_tokens(load_training_reviews(spark, data_dir))
    return tokens_df.select(
        "review_id", "tokens", F.size("tokens").alias("token_count")
    )


def review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens of each training review with stop words removed."""
    terms_df = text.with_terms(load_training_reviews(spark, data_dir))
    return terms_df.select(
        "review_id", "terms", (F.size("tokens") - F.size("terms")).alias("removed")
    )


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sparse term counts per hash bucket for each training review."""
    return text.with_bucket_counts(load_training_reviews(spark, data_dir)).select(
        "review_id", "buckets", "counts"
    )


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and IDF of each hash bucket in the training reviews."""
    return text.compute_idf_weights(load_training_reviews(spark, data_dir))


def tf_idf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF features for the test reviews, with IDF weights fitted on the training reviews only."""
    return text.tf_idf(
        load_test_reviews(spark, data_dir),
        load_training_reviews(spark, data_dir),
        "review_id",
    )


def bucket_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each training term to its hash bucket and count hash collisions."""
    return text.count_bucket_collisions(load_training_reviews(spark, data_dir))


def top_terms_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 terms by total TF-IDF weight for each rating."""
    return text.get_top_terms_by_rating(load_training_reviews(spark, data_dir))


def unseen_term_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly share of terms in the review stream that are not in the training vocabulary."""
    review_topic = open_table_as_topic(spark, data_dir, "review_topic")
    training_df = load_training_reviews(spark, data_dir)
    return read_table(
        spark, run_stream_to_table(spark, start_unseen_terms, review_topic, training_df)
    )


def frequent_terms_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent terms per served rating in the rating stream, using bounded memory."""
    return read_table(
        spark,
        run_stream_to_table(
            spark,
            start_frequent_terms,
            open_table_as_topic(spark, data_dir, "rating_topic"),
        ),
    )
