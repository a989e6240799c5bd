"""Helpers for starting checkpointed streaming queries that restart without data loss or duplicates."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from staylens.functions.clock import format_interval
from staylens.session import WRITE_SETTINGS
from staylens.sources.commits import BatchId
from staylens.sources.files import FileSystem
from staylens.sources.tables import ResultTable
from staylens.sources.workspace import materialize

Transform = Callable[[DataFrame], DataFrame]
BatchHandler = Callable[[DataFrame, BatchId], None]


@dataclass(frozen=True)
class Progress:
    """Checkpoint and trigger settings for a streaming query.

    ``path`` is the directory on shared storage that holds the query's offsets and state. With ``follow``,
    the query keeps running and triggers at most one micro-batch per ``interval``; otherwise it processes
    the available input and stops.
    """

    path: str
    follow: bool = False
    interval: timedelta = timedelta(0)

    def writer_id(self, spark: SparkSession) -> str:
        """Return the persistent ID that identifies this stream to its sinks.

        Batch numbers restart in a new checkpoint directory, so each directory gets its own ID.
        """
        fs = FileSystem(spark, self.path)
        path = f"{self.path}/writer.json"
        if not fs.exists(path):
            temp_path = f"{path}.{uuid.uuid4().hex}"
            fs.write_json(temp_path, uuid.uuid4().hex)
            fs.rename(temp_path, path)
        return fs.read_json(path)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if one exists."""
        trigger = (
            {"processingTime": format_interval(self.interval)}
            if self.follow
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{self.path}/spark")
            .trigger(**trigger)
            .start()
        )


def start_parquet_append(
    stream_df: DataFrame, path: str, config: Progress
) -> StreamingQuery:
    """Append every row exactly once to a Parquet table."""
    return config.start(stream_df.writeStream.format("parquet").option("path", path))


def start_foreach_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    config: Progress,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch. Delivery is at-least-once: a batch may be replayed after a failure."""
    writer_id = config.writer_id(stream_df.sparkSession)

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # The query runs in a clone of the caller's session, so these settings do not affect the caller.
        for name, value in WRITE_SETTINGS.items():
            batch_df.sparkSession.conf.set(name, value)
        handler(batch_df, BatchId(writer_id, batch_number))

    return config.start(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    )


def start_aggregation(
    aggregated_df: DataFrame,
    handler: BatchHandler,
    config: Progress,
    output_mode: str = "complete",
) -> StreamingQuery:
    """Call ``handler`` with the result of a streaming aggregation after each micro-batch."""
    # State is only committed when the batch is evaluated, so materialize it even if ``handler`` skips it.
    return start_foreach_batch(
        aggregated_df,
        lambda batch_df, batch_id: handler(materialize(batch_df), batch_id),
        config,
        output_mode,
    )


def start_summary_append(
    stream_df: DataFrame, summarise: Transform, table: ResultTable, config: Progress
) -> StreamingQuery:
    """Aggregate each micro-batch with ``summarise`` and append the result to a summary table.

    Late records are never dropped, and the cost of a batch is independent of the table size.
    """
    return start_foreach_batch(
        stream_df,
        lambda batch_df, batch_id: table.append(summarise(batch_df), batch_id),
        config,
    )


def start_summary_merge(
    stream_df: DataFrame,
    summarise: Transform,
    combine: Transform,
    table: ResultTable,
    config: Progress,
) -> StreamingQuery:
    """Aggregate each micro-batch with ``summarise`` and merge the result into ``table`` with ``combine``.

    Each batch rewrites the time partitions it changes, so use this for tables with one row per window.
    """
    return start_foreach_batch(
        stream_df,
        lambda batch_df, batch_id: table.merge(summarise(batch_df), combine, batch_id),
        config,
    )
