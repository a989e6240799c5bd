"""DuckDB SQL equivalents of the ``gauges`` queries."""

from staylens.plans.common_sql import STATISTICS_CTE, ceil_tick, millis_to_timestamp

_LATEST_FIRST_ORDER = "msg_time DESC, msg_partition DESC, msg_offset DESC"

_GAUGE_UPDATES_CTE = f"""{STATISTICS_CTE},
gauges (metric, field) AS (VALUES
    ('hotel_review_min_review_length', 'min_review_length'),
    ('hotel_review_max_review_length', 'max_review_length'),
    ('hotel_review_avg_review_length', 'avg_review_length'),
    ('hotel_review_avg_review_rating', 'avg_rating'),
    ('hotel_review_min_processing_time_ms', 'min_time_diff_ms'),
    ('hotel_review_max_processing_time_ms', 'max_time_diff_ms'),
    ('hotel_review_avg_processing_time_ms', 'avg_time_diff_ms')),
settings AS (
    SELECT msg_partition, msg_offset, msg_time, try_cast(doc->>'window_start' AS TIMESTAMPTZ) AS window_start,
           metric, field, (doc->>field)::DOUBLE AS val
    FROM statistics_objects JOIN gauges ON json_type(doc, field) IN ('DOUBLE', 'BIGINT', 'UBIGINT'))"""

GAUGE_DISPATCH_JOB = f"""
WITH {_GAUGE_UPDATES_CTE}
SELECT metric, coalesce(first(val ORDER BY {_LATEST_FIRST_ORDER}), 0) AS val
FROM gauges LEFT JOIN settings USING (metric) GROUP BY metric
UNION ALL SELECT 'hotel_reviews_ratings_processed_total', count(*) FROM messages
"""

LATEST_WINDOW_UPSERT = f"""
WITH {STATISTICS_CTE}
SELECT * EXCLUDE (msg_partition, msg_offset, msg_time), msg_time AS published_at,
       count(*) OVER (PARTITION BY window_start) AS revisions
FROM messages WHERE window_start IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY {_LATEST_FIRST_ORDER}) = 1
"""

HOURLY_STATISTICS_ROLLUP = f"""
SELECT {millis_to_timestamp("epoch_us(window_start) // 3600000000 * 3600000")} AS hour_start,
       count(*)::INT AS window_count, sum(count)::BIGINT AS reviews,
       min(min_time_diff_ms) AS min_time_diff_ms, max(max_time_diff_ms) AS max_time_diff_ms,
       weighted_avg(avg_review_length, count) AS avg_review_length,
       weighted_avg(avg_rating, count) AS avg_rating,
       weighted_avg(avg_time_diff_ms, count) AS avg_time_diff_ms
FROM ({LATEST_WINDOW_UPSERT}) WHERE epoch_us(window_start) % 300000000 = 0 AND count > 0 GROUP BY hour_start
"""

STATISTICS_TO_GAUGE_SAMPLES = f"""
WITH {_GAUGE_UPDATES_CTE}
SELECT msg_partition, msg_offset, metric, msg_time AS ts, val FROM settings
"""

NEWEST_WINDOW_GAUGES = f"""
WITH {_GAUGE_UPDATES_CTE}
SELECT metric, val, window_start, msg_time AS published_at FROM settings WHERE window_start IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY window_start DESC, {_LATEST_FIRST_ORDER}) = 1
"""

MESSAGE_COUNTER = f"""
WITH {STATISTICS_CTE}
SELECT ts, count(*) AS messages, (sum(count(*)) OVER (ORDER BY ts))::BIGINT AS running_total
FROM (SELECT {millis_to_timestamp(ceil_tick("msg_time", 5) + " * 5000")} AS ts FROM messages) GROUP BY ts
"""

_SCRAPES_CTE = f"""{_GAUGE_UPDATES_CTE},
changes AS (SELECT field, msg_time, first(val ORDER BY {_LATEST_FIRST_ORDER}) AS val FROM settings GROUP BY ALL),
scrapes AS (
    SELECT {millis_to_timestamp("unnest(generate_series(first_tick, last_tick)) * 5000")} AS ts
    FROM (SELECT {ceil_tick("min(msg_time)", 5)} AS first_tick,
                 {ceil_tick("max(msg_time)", 5)} AS last_tick FROM messages))"""

SCRAPED_GAUGE_HISTORY = f"""
WITH {_SCRAPES_CTE}
SELECT ts, coalesce(r.val, 0) AS avg_rating, coalesce(l.val, 0) AS avg_review_length,
       coalesce(t.val, 0) / 1000 AS avg_processing_seconds
FROM scrapes
ASOF LEFT JOIN (FROM changes WHERE field = 'avg_rating') AS r ON ts >= r.msg_time
ASOF LEFT JOIN (FROM changes WHERE field = 'avg_review_length') AS l ON ts >= l.msg_time
ASOF LEFT JOIN (FROM changes WHERE field = 'avg_time_diff_ms') AS t ON ts >= t.msg_time
"""

GAUGE_SCRAPE_JOB = f"""
WITH {_SCRAPES_CTE},
totals AS (SELECT msg_time, sum(count(*)) OVER (ORDER BY msg_time) AS total FROM messages GROUP BY msg_time)
SELECT metric, 'hotel-reviews' AS job, 'gauges' AS instance, ts, coalesce(val, 0) AS val
FROM (
    SELECT metric, ts, val FROM (FROM scrapes, gauges) AS wanted
    ASOF LEFT JOIN changes ON wanted.field = changes.field AND ts >= msg_time
    UNION ALL
    SELECT 'hotel_reviews_ratings_processed_total', ts, total::DOUBLE FROM scrapes ASOF JOIN totals ON ts >= msg_time)
"""
