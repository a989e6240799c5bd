"""Publish stored messages to topics."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from staylens.operators.messages import build_keyless_messages, normalise_rated_messages
from staylens.sources.topics import Topic


def publish_lines(spark: SparkSession, path: str, topic: Topic) -> None:
    """Publish each line of the text files at ``path`` unchanged, as a keyless message."""
    topic.publish(build_keyless_messages(spark.read.text(path), F.col("value")))


def republish_rated(source: Topic, target: Topic) -> None:
    """Replay rated reviews as normalised JSON, with deterministic keys that are stable across replays."""
    target.publish(normalise_rated_messages(source.read()))
