"""Message topics backed by Kafka or by a directory of Parquet files.

Both implementations return message envelopes (``schemas.ENVELOPE_SCHEMA``) and publish DataFrames
with the binary columns ``msg_key`` and ``msg_value``.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Protocol, Self
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.sources.commits import BatchId, Commit, CommitFolder, CommitMetadata
from staylens.sources.dataset import spread, stream_parquet
from staylens.sources.schemas import ENVELOPE_SCHEMA

REVIEW_TOPIC = "hotel-reviews"
RATING_TOPIC = "hotel-reviews-ratings"
STATISTICS_TOPIC = "statistics"

_CREATE_TIME_TYPE = 0
# monotonically_increasing_id stores the row index within a partition in the lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


class Topic(Protocol):
    """Interface for reading from and publishing to a topic."""

    spark: SparkSession
    name: str
    # Whether a published ``msg_time`` is used as the record timestamp.
    keeps_record_time: bool

    def create(self) -> Self:
        """Initialize the topic so that a consumer can start before anything is published."""

    def read(self) -> DataFrame:
        """Read all records currently in the topic."""

    def stream(self) -> DataFrame:
        """Stream all records from the earliest offset, skipping offsets that are no longer available."""

    def publish(self, messages: DataFrame, batch: BatchId | None = None) -> None:
        """Append one record for each message."""


class FolderTopic:
    """A topic stored as Parquet files. Each batch is published atomically and exactly once.

    Each task writes to the topic partition matching its Spark partition ID, so publishing needs no shuffle
    and offsets are consecutive within a partition. ``msg_time`` is preserved if present and otherwise
    defaults to the write time. Extra columns are stored alongside the envelope.
    """

    keeps_record_time = True

    def __init__(
        self, spark: SparkSession, path: str, max_batch_bytes: int | None = None
    ) -> None:
        self.spark = spark
        self._folder = CommitFolder(spark, path)
        self._max_batch_bytes = max_batch_bytes
        self.path = self._folder.path
        self.name = self.path.rpartition("/")[2]

    def create(self) -> Self:
        """Create the topic directory if it does not exist."""
        self._folder.files.make_folder(self.path)
        return self

    def read(self, *extra_columns: str) -> DataFrame:
        """Read all records. ``extra_columns`` extends the schema, e.g. ``commit int`` for the commit number."""
        return spread(
            self.spark.read.schema(
                ", ".join([ENVELOPE_SCHEMA, *extra_columns])
            ).parquet(self.path),
            self.path,
        )

    def read_last_publication(self) -> DataFrame:
        """Read the records of the most recently published batch."""
        latest = self._folder.latest()
        return self.spark.read.schema(ENVELOPE_SCHEMA).parquet(
            *([latest.path] if latest else [])
        )

    def stream(self) -> DataFrame:
        records_df = stream_parquet(
            self.spark, self.path, ENVELOPE_SCHEMA, self._max_batch_bytes
        )
        # Only repartition a single file: a directory's current contents do not predict future batch sizes.
        return (
            spread(records_df, self.path)
            if self._folder.files.is_file(self.path)
            else records_df
        )

    def publish(self, messages: DataFrame, batch: BatchId | None = None) -> None:
        def write(staging_path: str, previous: Commit | None) -> CommitMetadata:
            start_offsets = self._end_offsets(previous) if previous else []
            self._envelopes(messages, start_offsets).write.parquet(staging_path)
            return {"start_offsets": start_offsets}

        self._folder.commit(write, batch)

    def _envelopes(self, messages: DataFrame, start_offsets: list[int]) -> DataFrame:
        offsets_array = F.from_json(F.lit(str(start_offsets)), "array<bigint>")
        base_offset = F.coalesce(F.get(offsets_array, F.spark_partition_id()), F.lit(0))
        return messages.withColumns(
            {
                "msg_offset": base_offset
                + F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
                "msg_partition": F.spark_partition_id(),
                "topic": F.lit(self.name),
                "msg_time": (
                    F.col("msg_time")
                    if "msg_time" in messages.columns
                    else _row_write_timestamp()
                ),
                "msg_time_type": F.lit(_CREATE_TIME_TYPE),
            }
        )

    def _end_offsets(self, commit: Commit) -> list[int]:
        """Return the next offset for each partition. Only the latest commit's records need to be counted."""
        counts = dict(
            self.spark.read.schema(ENVELOPE_SCHEMA)
            .parquet(commit.path)
            .groupBy("msg_partition")
            .count()
            .collect()
        )
        start_offsets = dict(enumerate(commit.notes["start_offsets"]))
        num_partitions = max([*start_offsets, *counts], default=-1) + 1
        return [
            start_offsets.get(partition, 0) + counts.get(partition, 0)
            for partition in range(num_partitions)
        ]


def _row_write_timestamp() -> Column:
    """Return the wall-clock time evaluated per row; ``current_timestamp`` would return the batch start time."""
    return F.timestamp_millis(
        F.reflect(F.lit("java.lang.System"), F.lit("currentTimeMillis")).cast("long")
    )


class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package.

    Delivery is at-least-once, and the producer sets each record's timestamp. Extra columns, including
    ``msg_time``, are sent as headers. ``options`` are passed to Spark's Kafka connector, for example
    ``minPartitions``, ``maxOffsetsPerTrigger`` or ``kafka.*``.
    """

    keeps_record_time = False

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.name = name
        common_options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }
        self.read_options = {
            "subscribe": name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            **common_options,
        }
        self.write_options = {"topic": name, **common_options}

    def create(self) -> Self:
        """Do nothing; topic creation is left to the broker."""
        return self

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self.read_options).load()
        )

    def stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**self.read_options).load()
        )

    def publish(self, messages: DataFrame, batch: BatchId | None = None) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self.write_options
        ).save()


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema. Extra columns become headers, with timestamps in epoch milliseconds."""

    def build_header(name: str, dtype: str) -> Column:
        value = F.unix_millis(name) if dtype == "timestamp" else F.col(name)
        return F.struct(
            F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )

    headers = F.array(
        *(
            build_header(*column)
            for column in messages.drop("msg_key", "msg_value").dtypes
        )
    )
    return messages.select(
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        headers.cast("array<struct<key: string, value: binary>>").alias("headers"),
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the envelope schema."""
    return records_df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        "topic",
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("msg_time"),
        F.col("timestampType").alias("msg_time_type"),
    )


def open_topic(
    spark: SparkSession, uri: str, max_batch_bytes: int | None = None
) -> Topic:
    """Open a Kafka topic for ``kafka://host:port[,host:port]/name[?option=value]``; treat any other URI as a directory."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme == "kafka":
        return KafkaTopic(
            spark,
            parsed_uri.netloc,
            parsed_uri.path.strip("/"),
            dict(parse_qsl(parsed_uri.query)),
        )
    return FolderTopic(spark, uri, max_batch_bytes)
