"""Ingestion, quarantine and recovery streams for the review topic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.functions.clock import DAY
from staylens.functions.payloads import to_json_payload
from staylens.operators import messages
from staylens.sources.commits import BatchId
from staylens.sources.tables import ResultTable, append_idempotent
from staylens.sources.topics import Topic
from staylens.sources.workspace import materialize
from staylens.streaming.runner import (
    Progress,
    start_parquet_append,
    start_foreach_batch,
)


def start_chat_ingest(
    chat_df: DataFrame, reviews: Topic, progress: Progress, period: timedelta = DAY
) -> StreamingQuery:
    """Deduplicate chat messages and publish each as a keyless review message.

    Published IDs are appended to a table partitioned by ``period``. Duplicates share a timestamp,
    so each batch is only checked against the time range it covers.
    """
    published_table = ResultTable(
        chat_df.sparkSession, f"{progress.path}/published", "msg_time", period
    )

    def publish_batch(batch_df: DataFrame, batch: BatchId) -> None:
        new_df = materialize(batch_df.distinct())
        if published_table.exists():
            new_df = materialize(
                new_df.join(
                    published_table.parts_around(new_df), "update_id", "left_anti"
                )
            )
        reviews.publish(
            messages.build_keyless_messages(
                new_df, to_json_payload("review"), "msg_time", "update_id"
            ),
            batch,
        )
        published_table.append(new_df.select("update_id", "msg_time"), batch)

    reviews.create()
    return start_foreach_batch(
        messages.extract_chat_reviews(chat_df), publish_batch, progress
    )


def start_quarantine(
    reviews: Topic, table_path: str, progress: Progress
) -> StreamingQuery:
    """Append the records that scoring would drop to a quarantine table, unmodified and with the rejection reason."""
    return start_parquet_append(
        messages.get_rejected_reviews(reviews.stream()), table_path, progress
    )


def start_recovery(
    source: Topic, target: Topic, quarantine_path: str, progress: Progress
) -> StreamingQuery:
    """Republish reviews that the chat client serialized without escaping as valid keyless messages.

    All other invalid records are unrecoverable and are written to the quarantine table unmodified. Valid
    records are skipped, so ``target`` may be the same topic as ``source``.
    """

    def recover_batch(batch_df: DataFrame, batch: BatchId) -> None:
        batch_df = materialize(batch_df)
        is_unrecoverable = F.col("review").isNull()
        extra_columns = ("msg_time", *messages.source_position_columns())
        target.publish(
            messages.build_keyless_messages(
                batch_df.filter(~is_unrecoverable),
                to_json_payload("review"),
                *extra_columns,
            ),
            batch,
        )
        append_idempotent(
            batch_df.filter(is_unrecoverable).drop("review"), quarantine_path, batch
        )

    target.create()
    rejected_df = messages.get_rejected_reviews(source.stream()).withColumn(
        "review", messages.extract_unescaped_review()
    )
    return start_foreach_batch(rejected_df, recover_batch, progress)
