"""Streaming job that predicts a rating for each review."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.functions.payloads import message_key, record_coordinates
from staylens.operators import messages
from staylens.sources.models import load_model
from staylens.sources.topics import Topic
from staylens.streaming.runner import Progress, start_foreach_batch

# Lineage metadata published alongside the payload of each rated message.
PROVENANCE_FIELDS = (
    "source_partition int",
    "source_offset bigint",
    "model_version int",
)


def start_scoring(
    model_path: str,
    reviews_topic: Topic,
    ratings_topic: Topic,
    config: Progress,
    model_version: int | None = None,
    keep_record_time: bool = False,
    random_keys: bool = False,
) -> StreamingQuery:
    """Score every valid review and publish it with its arrival time. The query is stateless and does not shuffle.

    The model (the latest version by default) is loaded once; to deploy another, restart the query
    with the same checkpoint directory. Message keys are derived from the source partition and offset
    unless ``random_keys`` is set. ``keep_record_time`` preserves the review's original timestamp, for replays.
    """
    if keep_record_time and not ratings_topic.keeps_record_time:
        raise ValueError(
            f"the topic {ratings_topic.name} sets the time of each record itself"
        )
    model = load_model(reviews_topic.spark, model_path, model_version)
    rated_df = model.rate(
        messages.decode_reviews(reviews_topic.stream())
    ).withColumnRenamed("prediction", "rating")
    metadata_cols = [
        *messages.source_position_columns(),
        F.lit(model.version).alias("model_version"),
    ]
    if keep_record_time:
        metadata_cols.append(F.col("sensor_time").alias("msg_time"))
    key = message_key(None if random_keys else record_coordinates())
    return start_foreach_batch(
        messages.encode_rated(rated_df, key, *metadata_cols),
        ratings_topic.create().publish,
        config,
    )
