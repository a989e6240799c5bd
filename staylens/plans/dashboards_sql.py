"""DuckDB SQL equivalents of the ``dashboards`` queries."""

from staylens.plans.common_sql import grid_cte, label


def _metric_matches(pattern: str) -> str:
    return f"regexp_full_match(metric, '{pattern}')"


REVIEW_DASHBOARD = f"""
WITH {grid_cte(_metric_matches("hotel_review_avg_(processing_time_ms|review_rating|review_length)"))}
SELECT CASE metric WHEN 'hotel_review_avg_processing_time_ms' THEN 'processing_seconds'
                   WHEN 'hotel_review_avg_review_rating' THEN 'rating' ELSE 'review_length' END AS panel,
       job, instance, label_text, ts, if(panel = 'processing_seconds', val / 1000, val) AS val
FROM grid
"""

DISK_USAGE_DASHBOARD = f"""
WITH {grid_cte("metric = 'kafka_log_size'")},
sizes AS (
    SELECT 'topic' AS panel, {label("env")} AS env, {label("topic")} AS member, ts, sum(val) AS size_bytes
    FROM grid GROUP BY ALL
    UNION ALL SELECT 'broker', {label("env")}, instance, ts, sum(val) FROM grid GROUP BY ALL)
SELECT *, (row_number() OVER (PARTITION BY panel, env, ts ORDER BY size_bytes DESC, member))::INT AS size_rank
FROM sizes
"""

TOPIC_SIZE_WITHOUT_REPLICATION = f"""
WITH {grid_cte(_metric_matches("kafka_log_size|kafka_cluster_partition_replicascount"))},
sums AS (
    SELECT metric, {label("env")} AS env, {label("topic")} AS topic, {label("partition")} AS part, ts,
           sum(val) AS total
    FROM grid GROUP BY ALL)
SELECT env, topic, ts, sum(sizes.total / nullif(replicas.total, 0)) AS size_bytes
FROM (FROM sums WHERE metric = 'kafka_log_size') AS sizes
JOIN (FROM sums WHERE metric <> 'kafka_log_size') AS replicas USING (env, topic, part, ts)
GROUP BY env, topic, ts
"""

DASHBOARD_VIEW_JOB = f"""
WITH {grid_cte(_metric_matches("kafka_log_size|kafka_cluster_partition_replicascount") + " AND labels['env'] = 'prod'")},
shown AS (
    SELECT *, {label("topic")} AS topic, {label("partition")} AS part, metric = 'kafka_log_size' AS is_size
    FROM grid, (SELECT max(ts) AS newest FROM metric_samples) WHERE ts > newest - INTERVAL 1 HOUR AND ts <= newest),
quotients AS (
    SELECT topic, ts, sum(val) FILTER (is_size) / nullif(sum(val) FILTER (NOT is_size), 0) AS val
    FROM shown GROUP BY topic, part, ts),
sizes AS (
    SELECT 'topic' AS panel, topic AS member, ts, sum(val) AS size_bytes FROM shown WHERE is_size GROUP BY ALL
    UNION ALL SELECT 'broker', instance, ts, sum(val) FROM shown WHERE is_size GROUP BY ALL
    UNION ALL SELECT 'unreplicated', topic, ts, sum(val) FROM quotients WHERE val IS NOT NULL GROUP BY ALL)
SELECT *, arg_max(size_bytes, ts) OVER (PARTITION BY panel, member) AS current_bytes FROM sizes
"""

_TOPIC_TOTAL_FILTER = _metric_matches(
    "kafka_log_size|kafka_cluster_partition_under(minisr|replicated)"
)
_TOPIC_TRAFFIC_FILTER = _metric_matches(
    "kafka_server_broker_topic_metrics_(messagesin|bytesin|bytesout)persec_rate"
)
_TOPIC_SERIES_FILTER = f"""
{_TOPIC_TOTAL_FILTER} OR metric = 'kafka_log_numlogsegments' OR {_TOPIC_TRAFFIC_FILTER} AND labels['aggregate'] = 'OneMinute'"""

TOPIC_LOGS_DASHBOARD = f"""
WITH {grid_cte(_TOPIC_SERIES_FILTER)}
SELECT metric, {label("env")} AS env, {label("topic")} AS topic, if({_TOPIC_TOTAL_FILTER}, '', instance) AS instance,
       if({_TOPIC_TOTAL_FILTER}, '', {label("partition")}) AS topic_partition, ts, sum(val) AS val
FROM grid GROUP BY ALL
"""

SEGMENT_COUNT_VALUES = f"""
WITH {grid_cte("metric = 'kafka_log_numlogsegments'")}
SELECT {label("topic")} AS topic, ts, val AS segments, count(*) AS replicas FROM grid GROUP BY ALL
"""

_CONSUMER_METRICS = (
    "records_lag",
    "fetch_size_avg",
    "bytes_consumed_rate",
    "records_consumed_rate",
)
_CONSUMER_SUMS = ", ".join(
    f"sum(val) FILTER (ends_with(metric, '{name}')) AS {name}"
    for name in _CONSUMER_METRICS
)

CONSUMER_LAG_DASHBOARD = f"""
WITH {grid_cte(_metric_matches(f"kafka_consumer_fetch_manager_metrics_({'|'.join(_CONSUMER_METRICS)})"))}
SELECT {label("env")} AS env, {label("topic")} AS topic, {label("client_id")} AS client_id, instance, ts,
       {_CONSUMER_SUMS}
FROM grid GROUP BY ALL
"""

_RUNTIME_SERIES_FILTER = f"""
{_metric_matches("kafka_jvm_(non_)?heap_usage")} AND labels['type'] = 'used'
OR metric = 'kafka_jvm_gc_collection_time'
OR {_metric_matches("kafka_jvm_os_((system|process)cpuload|openfiledescriptorcount)")}
OR {_metric_matches("kafka_jvm_os_(freephysical|committedvirtual)memorysize")}"""

BROKER_RUNTIME_DASHBOARD = f"""
WITH {grid_cte(_RUNTIME_SERIES_FILTER)}
SELECT replace(metric, 'kafka_jvm_', '') AS panel, {label("env")} AS env, job, instance, label_text, ts, val
FROM grid
"""

_DRIVER_METRIC_PREFIX = "metrics_spark_app_driver_"
_HEARTBEAT_METRIC_PREFIX = (
    "LiveListenerBus_listenerProcessingTime_org_apache_spark_HeartbeatReceiver_"
)
_CLUSTER_SERIES_FILTER = f"""
labels['group'] = 'spark' AND (
    job = 'spark-master' AND metric = 'metrics_master_workers_Number'
    OR job = 'spark-worker' AND {_metric_matches("metrics_worker_(cores(Free|Used)|mem(Free|Used)_MB)_Number")}
    OR job = 'spark-driver' AND (
        {_metric_matches(_DRIVER_METRIC_PREFIX + "DAGScheduler_job_(all|active)Jobs_Number")}
        OR {_metric_matches(_DRIVER_METRIC_PREFIX + "DAGScheduler_stage_(running|waiting|failed)Stages_Number")}
        OR {_metric_matches(_DRIVER_METRIC_PREFIX + "DAGScheduler_messageProcessingTime_(Max|Min|Mean|StdDev)")}
        OR {_metric_matches(_DRIVER_METRIC_PREFIX + "BlockManager_memory_max(OnHeap|OffHeap)?Mem_MB_Number")}
        OR {_metric_matches(_DRIVER_METRIC_PREFIX + "BlockManager_disk_diskSpaceUsed_MB_Number")}
        OR {_metric_matches(_DRIVER_METRIC_PREFIX + _HEARTBEAT_METRIC_PREFIX + "(Count|Max|Mean|Min)")} AND labels['type'] = 'timers'))"""

COMPUTE_CLUSTER_DASHBOARD = f"""
WITH {grid_cte(_CLUSTER_SERIES_FILTER)}
SELECT metric, job, instance, label_text, ts, val,
       ts = max(ts) OVER (PARTITION BY metric, job, instance, label_text) AS is_current
FROM grid
"""
