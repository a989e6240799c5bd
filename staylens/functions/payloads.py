"""Expressions for JSON message payloads and message keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def parse_payload(payload: Column, fields: Mapping[str, str]) -> Column:
    """Parse a binary payload for :func:`extract_payload_struct`; ``fields`` maps names to SQL types.

    ``from_json`` ignores trailing content after the first value and returns the same result for
    malformed input as for ``{}``. To detect both, the payload is wrapped in an array and followed by a
    sentinel element. The sentinel holds the payload's hash, so a payload that closes the array
    early cannot forge it.
    """
    schema = ", ".join(
        f"`{name}`: {data_type}"
        for name, data_type in {**fields, _SENTINEL_FIELD: "string"}.items()
    )
    text = F.try_validate_utf8(payload.cast("string"))
    wrapped_json = F.concat(
        F.lit("["),
        text,
        F.lit(f',{{"{_SENTINEL_FIELD}":"'),
        _seal(payload),
        F.lit('"}]'),
    )
    return F.from_json(wrapped_json, f"array<struct<{schema}>>", _STRICT_JSON_OPTIONS)


def extract_payload_struct(parsed: Column, payload: Column) -> Column:
    """Return the parsed fields as a struct, or null if the payload was not a valid UTF-8 JSON object."""
    return F.when(
        (F.size(parsed) == 2) & (F.get(parsed, 1)[_SENTINEL_FIELD] == _seal(payload)),
        parsed[0],
    )


def _seal(payload: Column) -> Column:
    return F.xxhash64(payload).cast("string")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a zone offset, returning null for any other input."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def to_json_payload(*fields: Column | str) -> Column:
    """Serialize the non-null fields, in order, to a binary JSON object with millisecond-precision UTC timestamps."""
    return F.to_json(
        F.struct(*fields), {"timeZone": "UTC", "ignoreNullFields": "true"}
    ).cast("binary")


def record_coordinates() -> Column:
    """Return ``topic:partition:offset``, a stable unique identifier for a record."""
    return F.concat_ws(":", "topic", "msg_partition", "msg_offset")


def message_key(name: Column | None = None) -> Column:
    """Generate a binary UUID message key: version 3 derived from ``name``, or random if ``name`` is omitted.

    Derived keys are deterministic across retries and replays, so consumers can deduplicate on them.
    """
    if name is None:
        return F.uuid().cast("binary")
    digest = F.md5(name.cast("string"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    ).cast("binary")
