"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous one. Results are
materialized as Parquet in shared storage, so losing an executor only recomputes tasks of the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import mixing, pieces, quality, secret_scan, simhash
from staylens.llm.tables import documents
from staylens.sources.workspace import stage_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out null, short or repetitive texts, and outliers per language and source."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest id in each cluster linked by a Hamming distance of at most 4."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashConfig(shingle_words=4, max_distance=4)
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` (null for null text). No rows are dropped."""
    return secret_scan.redact(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources weighted by size, capped at three times the mean. Null counts as its own source."""
    return mixing.mix(docs, mixing.compute_capped_weights(docs, max_times_mean=3))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each row's ``position`` in the mix and replace ``text`` with ``piece_ids`` (null for null text)."""
    return pieces.encode(
        mixing.with_stored_position(docs), pieces.load_vocabulary()
    ).drop("text")


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a dataset directory.

    Extra columns are passed through regardless of their names. An empty table produces an empty result.
    """
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name)
    return docs
