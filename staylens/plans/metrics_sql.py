"""DuckDB SQL equivalents of the queries in ``metrics``."""

from staylens.plans.common_sql import (
    grid_cte,
    millis_to_timestamp,
    label,
    floor_epoch_millis,
    samples,
    lookback_samples_cte,
)

_SERIES_COLUMNS = "metric, job, instance, label_text"
_COUNTER_FILTER = "ends_with(metric, '_total')"


def _rates_cte(condition: str) -> str:
    return f"""{lookback_samples_cte(condition)},
ranges AS (
    SELECT {_SERIES_COLUMNS}, at_ms, any_value(labels) AS labels, list(val ORDER BY us) AS vals,
           (max(us) - min(us)) / 1e6 AS span, span / (count(*) - 1) AS gap,
           (min(us) - (at_ms - 300000) * 1000) / 1e6 AS to_start, (at_ms * 1000 - max(us)) / 1e6 AS tail
    FROM sightings GROUP BY {_SERIES_COLUMNS}, at_ms HAVING count(*) >= 2),
rates AS (
    SELECT *, {millis_to_timestamp("at_ms")} AS ts,
           list_sum([if(vals[i + 1] < vals[i], vals[i + 1], vals[i + 1] - vals[i])
                     FOR i IN range(1, len(vals))]) AS increase,
           if(increase > 0 AND vals[1] >= 0, least(to_start, span * vals[1] / increase), to_start) AS head,
           increase * (span + if(head < 1.1 * gap, head, gap / 2) + if(tail < 1.1 * gap, tail, gap / 2))
               / span / 300 AS rate
    FROM ranges)"""


METRIC_STORE_INGEST = f"""
WITH {samples()}
SELECT {_SERIES_COLUMNS}, ts, val, make_timestamp(epoch_us(ts))::DATE AS sample_date FROM samples
"""

RESAMPLE_SERIES = (
    f"WITH {grid_cte()} SELECT {_SERIES_COLUMNS}, ts, val, sample_ts FROM grid"
)

SELECT_SERIES = f"""
WITH {samples("metric = 'kafka_server_broker_topic_metrics_bytesinpersec_rate'")}
SELECT {_SERIES_COLUMNS}, ts, val FROM samples
WHERE {label("env")} = 'prod' AND {label("aggregate")} = 'OneMinute' AND {label("zone")} = ''
  AND ts > (SELECT max(ts) FROM metric_samples) - INTERVAL 1 HOUR
"""

METRIC_TOTALS = f"""
WITH {grid_cte()}
SELECT metric, ts, count(*) AS series_count, sum(val) AS total FROM grid GROUP BY metric, ts
"""

LABEL_VALUES = """
SELECT * FROM (
    SELECT metric, unnest(map_keys(labels)) AS label_name, unnest(map_values(labels)) AS label_value
    FROM metric_samples
    UNION SELECT metric, 'job', job FROM metric_samples
    UNION SELECT metric, 'instance', instance FROM metric_samples)
WHERE label_value <> ''
"""

CURRENT_VALUES = f"""
WITH {samples()},
newest AS (SELECT {_SERIES_COLUMNS}, max(ts) AS ts, arg_max(val, us) AS val FROM samples GROUP BY {_SERIES_COLUMNS})
SELECT *, (row_number() OVER (PARTITION BY metric ORDER BY val DESC, job, instance, label_text))::INT AS val_rank
FROM newest
"""

COUNTER_RATES = (
    f"WITH {_rates_cte(_COUNTER_FILTER)} SELECT {_SERIES_COLUMNS}, ts, rate FROM rates"
)

CPU_RECORDING_RULE_JOB = f"""
WITH {_rates_cte("metric = 'node_cpu_seconds_total'")}
SELECT 'job_instance_mode:node_cpu_seconds:avg_rate5m' AS metric, job, instance, {label("mode")} AS mode, ts,
       avg(rate) AS val
FROM rates GROUP BY job, instance, mode, ts
"""

CPU_RECORDING_RULE_STREAM = (
    f"{CPU_RECORDING_RULE_JOB} HAVING ts < (SELECT max(ts) FROM samples)"
)

COUNTER_INCREASE_STREAM = f"""
WITH {samples(_COUNTER_FILTER)},
steps AS (SELECT *, lag(val, 1, val) OVER (PARTITION BY {_SERIES_COLUMNS} ORDER BY ts) AS previous FROM samples)
SELECT {_SERIES_COLUMNS}, {millis_to_timestamp("us // 300000000 * 300000")} AS period_start, count(*) AS samples,
       count(*) FILTER (val < previous) AS resets, sum(if(val < previous, val, val - previous)) AS increase
FROM steps GROUP BY {_SERIES_COLUMNS}, period_start
"""

TARGET_AVAILABILITY = f"""
WITH targets AS (
    SELECT target_id, job, coalesce(nullif(static_labels['instance'], ''), address) AS instance
    FROM scrape_targets),
attempts AS (
    SELECT job, instance, ts, max(val) AS up,
           {floor_epoch_millis("ts")} - lag({floor_epoch_millis("ts")}) OVER (PARTITION BY job, instance ORDER BY ts) AS gap
    FROM metric_samples WHERE metric = 'up' AND isfinite(val) GROUP BY job, instance, ts)
SELECT target_id, job, instance, count(ts) AS scrapes, count(*) FILTER (up = 0) AS failed,
       1 - failed / nullif(scrapes, 0) AS availability, max(gap) AS longest_gap_ms
FROM targets LEFT JOIN attempts USING (job, instance) GROUP BY target_id, job, instance
"""
