"""DuckDB SQL equivalents of the queries in ``statistics``."""

from staylens.plans.common_sql import RATED_CTE, WINDOWED_CTE
from staylens.plans.statistics import ARRIVAL_BATCHES


def _aggregates_sql(condition: str = "true") -> str:
    aggregates = (
        f"{agg_func}({measure}) FILTER ({condition}) AS {agg_func}_{measure}"
        for measure in ("review_length", "rating", "time_diff_ms")
        for agg_func in ("min", "max", "avg", "stddev")
    )
    return f"count(*) FILTER ({condition}) AS count, {', '.join(aggregates)}"


# Defines ``arrived``: the windowed records with their replay batch number.
_ARRIVALS_CTE = f"""{WINDOWED_CTE},
arrivals AS (
    SELECT msg_partition, msg_offset, dense_rank() OVER (ORDER BY slice) AS batch
    FROM (
        SELECT *, (max(us) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - min(us) OVER ())
                  // ((max(us) OVER () - min(us) OVER ()) // {ARRIVAL_BATCHES} + 1) AS slice
        FROM (SELECT *, epoch_us(msg_time) AS us FROM rating_topic))),
arrived AS (SELECT * FROM windowed JOIN arrivals USING (msg_partition, msg_offset))"""

SLIDING_REVIEW_STATISTICS = f"""
WITH {WINDOWED_CTE}
SELECT window_start, window_end, {_aggregates_sql()} FROM windowed GROUP BY window_start, window_end
"""

WINDOW_STATISTICS_JOB = SLIDING_REVIEW_STATISTICS

CHANGED_WINDOW_STATISTICS_STREAM = SLIDING_REVIEW_STATISTICS

CLOSED_WINDOW_STATISTICS_STREAM = f"""
{SLIDING_REVIEW_STATISTICS}
HAVING window_end <= (SELECT max(msg_time) FROM rating_topic) - INTERVAL 1 MINUTE
"""

LATE_DROPPING_STATISTICS_STREAM = f"""
WITH {WINDOWED_CTE},
watermarks AS (
    SELECT msg_partition, msg_offset,
           max(msg_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - INTERVAL 1 MINUTE AS watermark
    FROM rating_topic)
SELECT window_start, window_end, {_aggregates_sql("window_end > watermark")},
       count(*) FILTER (window_end <= watermark) AS late_records
FROM windowed JOIN watermarks USING (msg_partition, msg_offset) GROUP BY window_start, window_end
"""

STATISTICS_REVISION_LOG = f"""
WITH {_ARRIVALS_CTE},
publications AS (SELECT DISTINCT batch::INT AS publication FROM arrivals)
SELECT publication, window_start, window_end, {_aggregates_sql()},
       CASE publication WHEN min(batch) THEN 'new' WHEN max(batch) THEN 'revised' ELSE 'unchanged' END AS change,
       count(*) FILTER (batch = publication) AS added_records
FROM arrived JOIN publications ON batch <= publication GROUP BY publication, window_start, window_end
"""

RATING_MIX_STREAM = f"""
WITH {WINDOWED_CTE}
SELECT window_start, window_end, rating, count(*) AS reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS share, avg(review_length) AS avg_review_length
FROM windowed WHERE rating IS NOT NULL GROUP BY window_start, window_end, rating
"""

DAILY_STATISTICS_MERGE = f"""
WITH {RATED_CTE}
SELECT make_timestamp(epoch_us(msg_time))::DATE AS stat_date, {_aggregates_sql()} FROM rated GROUP BY stat_date
"""

SLOW_SCORING_ALERTS = f"""
WITH {WINDOWED_CTE},
slow AS (
    SELECT window_end, avg(time_diff_ms) AS mean_ms, start_ms // 30000 - row_number() OVER (ORDER BY start_ms) AS run
    FROM windowed GROUP BY start_ms, window_end HAVING mean_ms > 1000)
SELECT min(window_end) AS active_at, min(window_end) + INTERVAL 2 MINUTE AS fired_at,
       max(window_end) AS last_at, max(mean_ms) AS peak_avg_ms
FROM slow GROUP BY run HAVING count(*) >= 5
"""
