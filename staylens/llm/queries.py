"""Predefined queries, each applying one corpus operator to a full table in a dataset directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import (
    baseline,
    context_mixing,
    mixing,
    neighbours,
    pieces,
    quality,
    sharding,
    simhash,
    substrings,
)
from staylens.llm.tables import documents, load
from staylens.sources.workspace import new_workspace_path, stage_table


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word spans, and return each document's word counts and remaining text's SHA-256."""
    deduplicated = substrings.remove_repeats(documents(spark, data_dir), window=20)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a SentencePiece segmentation of each document, with a round-trip decoding check."""
    encoded = pieces.encode(documents(spark, data_dir), pieces.load_vocabulary())
    return encoded.select(
        "doc_id", F.array_size("piece_ids").alias("n_pieces"), "piece_ids", "lossless"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a context-mixing model and a word-frequency baseline, trained on six of seven folds."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 7
    docs = documents(spark, data_dir).select(
        "doc_id", "text", fold.eqNullSafe(2).alias("held_out")
    )
    train_docs = docs.filter(~F.col("held_out"))
    token_counts = baseline.count_tokens(train_docs)
    scored = baseline.compute_baseline_scores(
        context_mixing.with_scores(docs, context_mixing.train(train_docs)), token_counts
    )
    train_tokens = F.lit(token_counts.total).cast("bigint").alias("train_tokens")
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "bits_per_byte",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = load(spark, data_dir, "embeddings")
    index = stage_table(neighbours.build_index(embeddings), "index")
    return neighbours.search(index, embeddings.filter(F.col("vec_id") % 50 == 0), k=5)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 40 shards balanced by byte size."""
    docs = documents(spark, data_dir).withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")))
    )
    return sharding.assign_shards(
        docs, new_workspace_path(spark, "slot-map"), shard_count=40
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component, at Hamming distance up to 4."""
    config = simhash.SimHashConfig(shingle_words=4, max_distance=4)
    groups = simhash.find_near_duplicate_groups(documents(spark, data_dir), config)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a fair interleaving, with source weights capped at three times the mean."""
    docs = load(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.interleave(
        docs, mixing.compute_capped_weights(docs, max_times_mean=3)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality checks for its language and source."""
    return quality.evaluate_quality(documents(spark, data_dir))
