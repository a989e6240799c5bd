"""Decode and encode messages for the review, rated and statistics topics. All functions also support streaming."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.clock import millis_between
from staylens.functions.payloads import (
    parse_iso_timestamp,
    to_json_payload,
    message_key,
    parse_payload,
    extract_payload_struct,
    record_coordinates,
)
from staylens.operators.columns import with_columns_once

# Payload schemas of the three topics, with fields in serialization order.
REVIEW_FIELDS = {"review": "string"}
RATED_FIELDS = {"review": "string", "rating": "double", "sensor_time": "timestamp"}
STATISTICS_FIELDS = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "count": "bigint",
    "min_review_length": "int",
    "max_review_length": "int",
    "avg_review_length": "double",
    "stddev_review_length": "double",
    "min_rating": "double",
    "max_rating": "double",
    "avg_rating": "double",
    "stddev_rating": "double",
    "min_time_diff_ms": "bigint",
    "max_time_diff_ms": "bigint",
    "avg_time_diff_ms": "double",
    "stddev_time_diff_ms": "double",
}

# Matches commands that the chat client handles itself; these are not reviews.
CHAT_COMMAND_PATTERN = r"\A/(start|help)(\s|@|\z)"
# Matches the chat client's payload template, which wraps the unescaped text plus a trailing space.
CHAT_PAYLOAD_PATTERN = r'(?s)\A\{"review": "(.* )"\}\z'


def decode(envelopes_df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add the parsed payload fields and ``is_object``, which is true if the payload is a UTF-8 JSON object.

    A field that is missing or cannot be parsed as its type becomes null without affecting the others.
    """
    raw_schema = {
        name: "string" if data_type == "timestamp" else data_type
        for name, data_type in fields.items()
    }
    parsed_df = with_columns_once(
        envelopes_df, _parsed=parse_payload(F.col("msg_value"), raw_schema)
    )
    payload = extract_payload_struct(F.col("_parsed"), F.col("msg_value"))
    field_cols = {
        name: (
            parse_iso_timestamp(payload[name])
            if data_type == "timestamp"
            else payload[name]
        )
        for name, data_type in fields.items()
    }
    return parsed_df.withColumns({**field_cols, "is_object": payload.isNotNull()}).drop(
        "_parsed"
    )


def decode_reviews(envelopes_df: DataFrame) -> DataFrame:
    """Return records with a non-null ``review``, using the message timestamp as ``sensor_time``."""
    reviews_df = decode(envelopes_df, REVIEW_FIELDS).filter(F.col("review").isNotNull())
    return reviews_df.select(
        "topic",
        "msg_partition",
        "msg_offset",
        "review",
        F.col("msg_time").alias("sensor_time"),
    )


def get_rejected_reviews(envelopes_df: DataFrame) -> DataFrame:
    """Return the raw records that :func:`decode_reviews` drops, adding ``reason`` and ``payload_bytes``."""
    payload_bytes = F.coalesce(F.octet_length("msg_value"), F.lit(0))
    reason = (
        F.when(payload_bytes == 0, "empty")
        .when(F.col("is_object"), "no_review")
        .otherwise("not_an_object")
    )
    rejected_df = decode(envelopes_df, REVIEW_FIELDS).filter(F.col("review").isNull())
    return rejected_df.select(
        *envelopes_df.columns,
        reason.alias("reason"),
        payload_bytes.alias("payload_bytes"),
    )


def extract_unescaped_review() -> Column:
    """Extract the raw text captured by ``CHAT_PAYLOAD_PATTERN``; null if the payload does not match or is not UTF-8."""
    return F.nullif(
        F.regexp_extract(
            F.try_validate_utf8(F.col("msg_value").cast("string")),
            CHAT_PAYLOAD_PATTERN,
            1,
        ),
        F.lit(""),
    )


def source_position_columns() -> list[Column]:
    """Return the source record's partition and offset, to be published alongside a derived message."""
    return [
        F.col("msg_partition").alias("source_partition"),
        F.col("msg_offset").alias("source_offset"),
    ]


def decode_rated(envelopes_df: DataFrame) -> DataFrame:
    """Decode rated records, keeping malformed ones, and add ``review_length`` and scoring latency ``time_diff_ms``."""
    return decode(envelopes_df, RATED_FIELDS).withColumns(
        {
            "review_length": F.length("review"),
            "time_diff_ms": millis_between("sensor_time", "msg_time"),
        }
    )


def decode_statistics(
    envelopes_df: DataFrame, fields: Mapping[str, str] = STATISTICS_FIELDS
) -> DataFrame:
    """Return the partition, offset, timestamp and fields of records whose payload is a JSON object."""
    return (
        decode(envelopes_df, fields)
        .filter("is_object")
        .select("msg_partition", "msg_offset", "msg_time", *fields)
    )


def publication_order() -> Column:
    """Return a sort key for a topic's records that is independent of read order."""
    return F.struct("msg_time", "msg_partition", "msg_offset")


def build_keyless_messages(
    df: DataFrame, value: Column, *extra_cols: Column | str
) -> DataFrame:
    """Build one message per row, with ``value`` as the payload and a null key."""
    return df.select(
        F.lit(None).cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
        *extra_cols,
    )


def extract_chat_reviews(chat_df: DataFrame) -> DataFrame:
    """Return non-command text messages as reviews. Redelivered messages are not deduplicated."""
    text_messages_df = chat_df.filter(
        (F.col("content_type") == "text") & ~F.col("body").rlike(CHAT_COMMAND_PATTERN)
    )
    # The trailing space lets the tokenizer strip punctuation from the last word.
    return text_messages_df.select(
        "update_id",
        F.col("sent_at").alias("msg_time"),
        F.concat("body", F.lit(" ")).alias("review"),
    )


def encode_rated(
    rated_df: DataFrame, key: Column, *extra_cols: Column | str
) -> DataFrame:
    """Encode each rated review as a message, passing ``extra_cols`` through."""
    return rated_df.select(
        key.cast("binary").alias("msg_key"),
        to_json_payload(*RATED_FIELDS).alias("msg_value"),
        *extra_cols,
    )


def normalise_rated_messages(envelopes_df: DataFrame) -> DataFrame:
    """Re-encode the parseable fields of each rated record as canonical JSON, keyed by source position."""
    parsed_df = decode(envelopes_df, RATED_FIELDS).dropna(
        "all", subset=list(RATED_FIELDS)
    )
    return encode_rated(parsed_df, record_coordinates(), "msg_time")


def encode_statistics(statistics_df: DataFrame) -> DataFrame:
    """Encode one message per window. Revisions of a window share a key, so the broker preserves their order."""
    key = message_key(F.unix_micros("window_start"))
    return statistics_df.select(
        key.alias("msg_key"), to_json_payload(*STATISTICS_FIELDS).alias("msg_value")
    )
