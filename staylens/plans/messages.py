"""Queries that publish, decode and audit messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.jobs.publishing import publish_lines, republish_rated
from staylens.operators import audits, messages
from staylens.operators.messages import RATED_FIELDS, REVIEW_FIELDS
from staylens.plans.support import (
    run_stream_to_table,
    create_progress,
    create_topic,
    open_table_as_topic,
)
from staylens.sources.dataset import load, load_repartitioned, load_stream
from staylens.sources.tables import read_table
from staylens.sources.text_files import write_jsonl
from staylens.sources.topics import RATING_TOPIC, REVIEW_TOPIC
from staylens.sources.workspace import new_workspace_path
from staylens.streaming.ingest import (
    start_chat_ingest,
    start_quarantine,
    start_recovery,
)
from staylens.streaming.rated_tables import (
    read_archive,
    read_reconciliation,
    start_archive,
    start_reconciliation,
)

_POSITION = ("msg_partition", "msg_offset")


def _cast_key_value_to_string(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {name: F.col(name).cast("string") for name in ("msg_key", "msg_value")}
    )


def review_bulk_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the test reviews as JSON Lines, publish them to the review topic, and return its records."""
    jsonl_path = new_workspace_path(spark, "unlabelled")
    topic = create_topic(spark, REVIEW_TOPIC)
    write_jsonl(load(spark, data_dir, "test_reviews").select("review"), jsonl_path)
    publish_lines(spark, jsonl_path, topic)
    records = _cast_key_value_to_string(messages.decode(topic.read(), REVIEW_FIELDS))
    return records.select("topic", *_POSITION, "msg_key", "msg_value", "review")


def chat_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream guest chat messages into the review topic and return its records."""
    topic = create_topic(spark, REVIEW_TOPIC)
    start_chat_ingest(
        load_stream(spark, data_dir, "chat_messages"), topic, create_progress(spark)
    ).awaitTermination()
    records = _cast_key_value_to_string(
        messages.decode(topic.read("update_id bigint"), REVIEW_FIELDS)
    )
    return records.select("update_id", "topic", "msg_time", "review", "msg_value")


def decode_review_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text and arrival time of each valid review message."""
    return messages.decode_reviews(
        load_repartitioned(spark, data_dir, "review_topic")
    ).drop("topic")


def rejected_review_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the review messages that scoring would drop and return them with their rejection reasons."""
    quarantine_path = run_stream_to_table(
        spark, start_quarantine, open_table_as_topic(spark, data_dir, "review_topic")
    )
    return read_table(spark, quarantine_path).select(
        *_POSITION, "msg_time", "reason", "payload_bytes"
    )


def review_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover and republish reviews embedded in JSON without escaping, and return each invalid record's status."""
    target_topic = create_topic(spark, REVIEW_TOPIC)
    quarantine_path = run_stream_to_table(
        spark,
        start_recovery,
        open_table_as_topic(spark, data_dir, "review_topic"),
        target_topic,
    )
    recovered_df = messages.decode(
        target_topic.read("source_partition int", "source_offset bigint"), REVIEW_FIELDS
    ).select(
        F.col("source_partition").alias("msg_partition"),
        F.col("source_offset").alias("msg_offset"),
        "msg_time",
        F.lit("recovered").alias("status"),
        "review",
        F.col("msg_value").cast("string").alias("new_value"),
    )
    unrecoverable_df = read_table(spark, quarantine_path).select(
        *_POSITION, "msg_time", F.lit("lost").alias("status")
    )
    return recovered_df.unionByName(unrecoverable_df, allowMissingColumns=True)


def scoring_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the review and rating streams to find reviews with missing or duplicate ratings."""
    review_topic, rating_topic = (
        open_table_as_topic(spark, data_dir, table)
        for table in ("review_topic", "rating_topic")
    )
    return read_reconciliation(
        spark,
        run_stream_to_table(spark, start_reconciliation, review_topic, rating_topic),
    )


def decode_rated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated record with its review length and scoring latency."""
    rated_df = messages.decode_rated(
        load_repartitioned(spark, data_dir, "rating_topic")
    )
    return rated_df.select(
        *_POSITION,
        *RATED_FIELDS,
        F.col("msg_time").alias("processing_time"),
        "review_length",
        "time_diff_ms",
    )


def republish_rated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the rated reviews to a new topic as normalised JSON and return its records."""
    target_topic = create_topic(spark, f"{RATING_TOPIC}-replay")
    republish_rated(open_table_as_topic(spark, data_dir, "rating_topic"), target_topic)
    records = _cast_key_value_to_string(
        messages.decode(target_topic.read(), RATED_FIELDS)
    )
    field_names = F.array_join(F.json_object_keys("msg_value"), ",")
    return records.select(
        "msg_key", "msg_value", field_names.alias("field_names"), *RATED_FIELDS
    )


def rated_review_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rated reviews into an archive, deduplicating retried and replayed records."""
    return read_archive(
        spark,
        run_stream_to_table(
            spark, start_archive, open_table_as_topic(spark, data_dir, "rating_topic")
        ),
    )


def decode_statistics_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every published revision of each window into typed columns."""
    return messages.decode_statistics(
        load_repartitioned(spark, data_dir, "statistics_topic")
    )


def lost_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the review, rating and statistics topics."""
    tables = ("review_topic", "rating_topic", "statistics_topic")
    return audits.find_offset_gaps(
        {table: load(spark, data_dir, table) for table in tables}
    )


def late_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rated records that arrived out of order and the windows they would miss as a result."""
    return audits.late_records(load(spark, data_dir, "rating_topic"))


def scoring_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of reviews awaiting scoring and their wait time at 30-second intervals."""
    return audits.compute_scoring_backlog(
        messages.decode_rated(load_repartitioned(spark, data_dir, "rating_topic"))
    )
