"""DuckDB SQL reference implementations of the ``alerts`` queries."""

from staylens.plans.common_sql import grid_cte

_ALERT_KEY_COLUMNS = "alertname, job, instance, label_text"

_EPISODES_CTE = f"""{grid_cte("metric IN ('up', 'node_load1')")},
holding AS (
    SELECT *, if(metric = 'up', 'service_down', 'high_load') AS alertname,
           at_ms // 15000 - row_number() OVER (PARTITION BY metric, job, instance, label_text ORDER BY ts) AS run
    FROM grid WHERE if(metric = 'up', val = 0, val > 0.5)),
episodes AS (
    SELECT {_ALERT_KEY_COLUMNS}, min(ts) AS active_at, if(count(*) >= 9, min(ts) + INTERVAL 2 MINUTE, NULL) AS fired_at,
           max(ts) + INTERVAL 15 SECOND AS ended_at, max(val) AS peak_val
    FROM holding GROUP BY {_ALERT_KEY_COLUMNS}, run)"""

_ANNOTATION_COLUMNS = """'page' AS severity,
       'Instance ' || instance || if(alertname = 'service_down', ' down', ' under high load') AS summary,
       instance || ' of job ' || job || if(
           alertname = 'service_down', ' has been down for more than 2 minutes.', ' is under high load.'
       ) AS description"""

ALERT_RULES_JOB = f"""
WITH {_EPISODES_CTE}
SELECT {_ALERT_KEY_COLUMNS}, ts, min(ts) OVER (PARTITION BY {_ALERT_KEY_COLUMNS}, run) AS active_at,
       if(ts >= active_at + INTERVAL 2 MINUTE, 'firing', 'pending') AS state, {_ANNOTATION_COLUMNS}
FROM holding
"""

ALERT_EPISODES = f"WITH {_EPISODES_CTE} SELECT * FROM episodes"

ALERT_TRANSITIONS_STREAM = f"""
WITH {_EPISODES_CTE}
SELECT * FROM (
    SELECT {_ALERT_KEY_COLUMNS}, unnest([fired_at, ended_at]) AS ts, unnest(['firing', 'resolved']) AS state, active_at
    FROM episodes WHERE fired_at IS NOT NULL)
WHERE ts < (SELECT max(ts) FROM samples)
"""

ALERT_NOTIFICATION_JOB = f"""
WITH {_EPISODES_CTE},
sendings AS (
    SELECT make_timestamptz(unnest(range(min(us) // 300000000 * 300000000, max(us), 300000000))) AS sent_at
    FROM samples)
SELECT sent_at, {_ALERT_KEY_COLUMNS}, fired_at, if(sent_at < ended_at, 'firing', 'resolved') AS state, {_ANNOTATION_COLUMNS}
FROM sendings JOIN episodes ON fired_at <= sent_at AND sent_at < ended_at + INTERVAL 5 MINUTE
"""
