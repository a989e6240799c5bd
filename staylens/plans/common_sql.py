"""CTEs and expression builders shared by the DuckDB SQL modules."""


def _json_objects_sql(table: str) -> str:
    """Build a subquery that adds ``doc``: the payload if it is a UTF-8 JSON object, otherwise null."""
    return f"""(
        SELECT * EXCLUDE (body), CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS doc
        FROM (SELECT *, try(decode(msg_value)) AS body FROM {table}))"""


def number_field(name: str) -> str:
    """Return SQL that extracts a field of ``doc`` as a double, or null if it is not numeric."""
    return f"CASE WHEN json_type(doc, '{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (doc->>'{name}')::DOUBLE END"


def _integer_field(name: str, sql_type: str) -> str:
    return f"CASE WHEN json_type(doc, '{name}') IN ('BIGINT', 'UBIGINT') THEN try_cast(doc->>'{name}' AS {sql_type}) END"


def _time_field(name: str) -> str:
    return f"try_cast(doc->>'{name}' AS TIMESTAMPTZ)"


def floor_epoch_millis(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to epoch milliseconds; ``epoch_ms`` would round to the nearest."""
    return f"(epoch_us({timestamp}) // 1000)"


def ceil_tick(timestamp: str, interval_seconds: int) -> str:
    """Return SQL for the index of the first ``interval_seconds`` boundary at or after a timestamp."""
    return f"((epoch_us({timestamp}) - 1) // {interval_seconds * 1_000_000} + 1)"


def millis_to_timestamp(epoch_ms: str) -> str:
    """Return SQL that converts epoch milliseconds to a timestamp."""
    return f"make_timestamptz((({epoch_ms}) * 1000)::BIGINT)"


REVIEWS_CTE = f"""
review_records AS (
    SELECT *, list_reverse(doc->>'$.*')[list_position(list_reverse(json_keys(doc)), 'review')] AS review
    FROM {_json_objects_sql("review_topic")}),
reviews AS (SELECT * FROM review_records WHERE review IS NOT NULL)"""

RATED_CTE = f"""
rated AS (
    SELECT topic, msg_partition, msg_offset, msg_time, doc->>'review' AS review,
           {number_field("rating")} AS rating, {_time_field("sensor_time")} AS sensor_time,
           length(review)::INT AS review_length, {floor_epoch_millis("msg_time")} - {floor_epoch_millis("sensor_time")} AS time_diff_ms
    FROM {_json_objects_sql("rating_topic")})"""

# Explode each rated record into its ten sliding windows.
WINDOWED_CTE = f"""{RATED_CTE},
windowed AS (
    SELECT *, {millis_to_timestamp("start_ms")} AS window_start, {millis_to_timestamp("start_ms + 300000")} AS window_end
    FROM (SELECT *, ({floor_epoch_millis("msg_time")} // 30000 - unnest(range(10))) * 30000 AS start_ms FROM rated))"""

STATISTICS_CTE = f"""
statistics_objects AS (SELECT * FROM {_json_objects_sql("statistics_topic")} WHERE doc IS NOT NULL),
messages AS (
    SELECT msg_partition, msg_offset, msg_time,
           {_time_field("window_start")} AS window_start,
           {_time_field("window_end")} AS window_end,
           {_integer_field("count", "BIGINT")} AS count,
           {_integer_field("min_review_length", "INT")} AS min_review_length,
           {_integer_field("max_review_length", "INT")} AS max_review_length,
           {number_field("avg_review_length")} AS avg_review_length,
           {number_field("stddev_review_length")} AS stddev_review_length,
           {number_field("min_rating")} AS min_rating,
           {number_field("max_rating")} AS max_rating,
           {number_field("avg_rating")} AS avg_rating,
           {number_field("stddev_rating")} AS stddev_rating,
           {_integer_field("min_time_diff_ms", "BIGINT")} AS min_time_diff_ms,
           {_integer_field("max_time_diff_ms", "BIGINT")} AS max_time_diff_ms,
           {number_field("avg_time_diff_ms")} AS avg_time_diff_ms,
           {number_field("stddev_time_diff_ms")} AS stddev_time_diff_ms
    FROM statistics_objects)"""


def label(name: str) -> str:
    """Return SQL for a sample's label value, defaulting to the empty string."""
    return f"coalesce(labels['{name}'], '')"


def label_text(entries: str) -> str:
    """Return SQL that formats a list of label entries as ``name=value,name=value``."""
    return f"coalesce(array_to_string([e.key || '=' || e.value FOR e IN {entries}], ','), '')"


def samples(condition: str = "true", table: str = "metric_samples") -> str:
    """Build the ``samples`` CTE, deduplicated to one finite value per selected series and timestamp."""
    return f"""
samples AS (
    SELECT metric, job, instance, map_from_entries(entries) AS labels, {label_text("entries")} AS label_text,
           ts, epoch_us(ts) AS us, val
    FROM (
        SELECT metric, job, instance, ts, max(val) AS val,
               coalesce(list_sort([e FOR e IN map_entries(labels) IF e.value <> '']), []) AS entries
        FROM {table} WHERE isfinite(val) AND ({condition}) GROUP BY ALL))"""


def lookback_samples_cte(condition: str = "true", table: str = "metric_samples") -> str:
    """Build the ``sightings`` CTE: one row per sample and step ``at_ms`` whose five-minute lookback contains it."""
    return f"""{samples(condition, table)},
sightings AS (SELECT *, ({ceil_tick("ts", 15)} + unnest(range(20))) * 15000 AS at_ms FROM samples)"""


def grid_cte(condition: str = "true", table: str = "metric_samples") -> str:
    """Build the ``grid`` CTE: the latest value of each selected series at each 15-second step."""
    return f"""{lookback_samples_cte(condition, table)},
grid AS (
    SELECT metric, job, instance, label_text, any_value(labels) AS labels, at_ms, {millis_to_timestamp("at_ms")} AS ts,
           arg_max(val, us) AS val, max(sightings.ts) AS sample_ts
    FROM sightings GROUP BY metric, job, instance, label_text, at_ms)"""
