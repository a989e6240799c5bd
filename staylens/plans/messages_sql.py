"""DuckDB SQL equivalents of the queries in ``messages``."""

from staylens.plans.common_sql import (
    RATED_CTE,
    REVIEWS_CTE,
    STATISTICS_CTE,
    ceil_tick,
    millis_to_timestamp,
    floor_epoch_millis,
)

DECODE_REVIEW_MESSAGES = f"""
WITH {REVIEWS_CTE}
SELECT msg_partition, msg_offset, review, msg_time AS sensor_time FROM reviews
"""

REJECTED_REVIEW_MESSAGES = f"""
WITH {REVIEWS_CTE}
SELECT msg_partition, msg_offset, msg_time,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN doc IS NOT NULL THEN 'no_review' ELSE 'not_an_object' END AS reason,
       coalesce(octet_length(msg_value), 0)::INT AS payload_bytes
FROM review_records WHERE review IS NULL
"""

DECODE_RATED_MESSAGES = f"""
WITH {RATED_CTE}
SELECT msg_partition, msg_offset, review, rating, sensor_time, msg_time AS processing_time,
       review_length, time_diff_ms
FROM rated
"""

RATED_REVIEW_ARCHIVE_STREAM = f"""
WITH {RATED_CTE}
SELECT review, sensor_time, first(rating ORDER BY msg_time, msg_partition, msg_offset) AS rating,
       min(msg_time) AS processing_time, count(*) AS deliveries
FROM rated WHERE review IS NOT NULL AND rating IS NOT NULL AND sensor_time IS NOT NULL
GROUP BY review, sensor_time
"""

SCORING_RECONCILIATION_JOB = f"""
WITH arrivals AS (WITH {REVIEWS_CTE} SELECT review, count(*) AS n, max(msg_time) AS last_received FROM reviews GROUP BY 1),
ratings AS (
    WITH {REVIEWS_CTE.replace("review_topic", "rating_topic")}
    SELECT review, count(*) AS n, max(msg_time) AS last_rated FROM reviews GROUP BY 1)
SELECT review, coalesce(arrivals.n, 0) AS received, coalesce(ratings.n, 0) AS rated, last_received, last_rated,
       CASE WHEN rated = 0 THEN 'never_rated' WHEN received = 0 THEN 'never_received'
            WHEN rated < received THEN 'under_rated' WHEN rated = received THEN 'matched'
            ELSE 'over_rated' END AS status
FROM arrivals FULL JOIN ratings USING (review)
"""

DECODE_STATISTICS_MESSAGES = f"WITH {STATISTICS_CTE} SELECT * FROM messages"

LOST_OFFSET_RANGES = """
WITH records AS (
    SELECT 'review_topic' AS source_table, * FROM review_topic
    UNION ALL SELECT 'rating_topic', * FROM rating_topic
    UNION ALL SELECT 'statistics_topic', * FROM statistics_topic)
SELECT source_table, msg_partition,
       lag(msg_offset) OVER (PARTITION BY source_table, msg_partition ORDER BY msg_offset) + 1 AS first_missing,
       msg_offset - 1 AS last_missing, msg_offset - first_missing AS lost, msg_time AS resumed_at
FROM records QUALIFY lost > 0
"""

LATE_RECORD_AUDIT = f"""
WITH records AS (
    SELECT msg_partition, msg_offset, msg_time,
           max(msg_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM rating_topic)
SELECT *, {floor_epoch_millis("newest_before")} - {floor_epoch_millis("msg_time")} AS late_ms,
       len([k FOR k IN range(1, 11)
            IF ({floor_epoch_millis("msg_time")} // 30000 + k) * 30000 <= {floor_epoch_millis("newest_before")} - 60000])::INT AS missed_windows
FROM records WHERE msg_time < newest_before
"""

SCORING_BACKLOG = f"""
WITH {RATED_CTE},
instants AS (
    SELECT {millis_to_timestamp("unnest(generate_series(first_tick, last_tick)) * 30000")} AS ts
    FROM (SELECT {ceil_tick("min(msg_time)", 30)} AS first_tick,
                 {floor_epoch_millis("max(msg_time)")} // 30000 AS last_tick FROM rated))
SELECT ts, count(msg_time) AS waiting, {floor_epoch_millis("ts")} - {floor_epoch_millis("min(sensor_time)")} AS longest_wait_ms
FROM instants LEFT JOIN rated ON sensor_time <= ts AND ts < msg_time GROUP BY ts
"""
