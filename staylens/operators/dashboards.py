"""Dashboard queries. Each query filters its series first, so only the series it needs are resampled."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators import series
from staylens.operators.ranking import rank_within_groups
from staylens.operators.series import (
    DEFAULT_GRID,
    SERIES_DISPLAY_COLUMNS,
    TimeGrid,
    label,
    build_series_filter,
)

# Metric names, grouped by dashboard.
REVIEW_PANELS = {
    "processing_seconds": "hotel_review_avg_processing_time_ms",
    "rating": "hotel_review_avg_review_rating",
    "review_length": "hotel_review_avg_review_length",
}

LOG_SIZE = "kafka_log_size"
LOG_SEGMENTS = "kafka_log_numlogsegments"
REPLICA_COUNT = "kafka_cluster_partition_replicascount"
TOPIC_TOTAL_METRICS = (
    LOG_SIZE,
    "kafka_cluster_partition_underminisr",
    "kafka_cluster_partition_underreplicated",
)
TOPIC_TRAFFIC_METRICS = tuple(
    f"kafka_server_broker_topic_metrics_{flow}persec_rate"
    for flow in ("messagesin", "bytesin", "bytesout")
)

CONSUMER_COLUMNS = {
    name: f"kafka_consumer_fetch_manager_metrics_{name}"
    for name in (
        "records_lag",
        "fetch_size_avg",
        "bytes_consumed_rate",
        "records_consumed_rate",
    )
}

JVM_METRIC_PREFIX = "kafka_jvm_"
MEMORY_PANELS = ("heap_usage", "non_heap_usage")
PROCESS_PANELS = (
    "gc_collection_time",
    "os_systemcpuload",
    "os_processcpuload",
    "os_openfiledescriptorcount",
    "os_freephysicalmemorysize",
    "os_committedvirtualmemorysize",
)

MASTER_METRICS = ("metrics_master_workers_Number",)
WORKER_METRICS = tuple(
    f"metrics_worker_{stat}_Number"
    for stat in ("coresFree", "coresUsed", "memFree_MB", "memUsed_MB")
)
APPLICATION_PREFIX = "metrics_spark_app_driver_"
APPLICATION_METRICS = (
    *(f"DAGScheduler_job_{state}Jobs_Number" for state in ("all", "active")),
    *(
        f"DAGScheduler_stage_{state}Stages_Number"
        for state in ("running", "waiting", "failed")
    ),
    *(
        f"DAGScheduler_messageProcessingTime_{stat}"
        for stat in ("Max", "Min", "Mean", "StdDev")
    ),
    *(
        f"BlockManager_memory_{area}Mem_MB_Number"
        for area in ("max", "maxOnHeap", "maxOffHeap")
    ),
    "BlockManager_disk_diskSpaceUsed_MB_Number",
)
APPLICATION_TIMERS = tuple(
    f"LiveListenerBus_listenerProcessingTime_org_apache_spark_HeartbeatReceiver_{stat}"
    for stat in ("Count", "Max", "Mean", "Min")
)


def _resample_selected(
    samples: DataFrame, grid: TimeGrid, *series_filters: Column
) -> DataFrame:
    return series.resample(samples.filter(reduce(operator.or_, series_filters)), grid)


def reviews(samples: DataFrame, grid: TimeGrid = DEFAULT_GRID) -> DataFrame:
    """Return the mean scoring time in seconds, mean rating and mean review length."""
    panel = F.coalesce(
        *(
            F.when(build_series_filter(metric), panel)
            for panel, metric in REVIEW_PANELS.items()
        )
    )
    resampled_df = _resample_selected(
        samples, grid, build_series_filter(*REVIEW_PANELS.values())
    )
    scaled_df = series.scale(
        resampled_df,
        build_series_filter(REVIEW_PANELS["processing_seconds"]),
        divisor=1000,
    )
    return scaled_df.select(
        panel.alias("panel"), "job", "instance", "label_text", "ts", "val"
    )


def disk_usage(samples: DataFrame, grid: TimeGrid = DEFAULT_GRID) -> DataFrame:
    """Return log size including replicas, by topic and by broker, ranked per environment and timestamp."""
    stacked_panels = F.stack(
        F.lit(2), F.lit("topic"), label("topic"), F.lit("broker"), label("instance")
    )
    sizes_df = (
        _resample_selected(samples, grid, build_series_filter(LOG_SIZE))
        .select(
            stacked_panels.alias("panel", "member"),
            label("env").alias("env"),
            "ts",
            "val",
        )
        .groupBy("panel", "env", "member", "ts")
        .agg(F.sum("val").alias("size_bytes"))
    )
    return rank_within_groups(
        sizes_df, ["ts", "panel", "env"], [F.desc("size_bytes"), "member"], "size_rank"
    )


def unreplicated_topic_sizes(
    samples: DataFrame, grid: TimeGrid = DEFAULT_GRID
) -> DataFrame:
    """Return each topic's size, dividing each partition's log size by its replica count."""
    resampled_df = _resample_selected(
        samples, grid, build_series_filter(LOG_SIZE, REPLICA_COUNT)
    )
    sizes_df = series.compute_metric_ratio(
        resampled_df,
        LOG_SIZE,
        REPLICA_COUNT,
        on=["env", "topic", "partition"],
        by=["env", "topic"],
    )
    return sizes_df.withColumnRenamed("val", "size_bytes")


def disk_panels(samples: DataFrame, grid: TimeGrid = DEFAULT_GRID) -> DataFrame:
    """Compute the per-topic, per-broker and unreplicated disk panels in one pass.

    Expects samples from a single environment. ``current_bytes`` is the member's latest size, shown in the legend.
    """
    # Emit each value once per panel. Only the size/replica ratio is computed per topic partition.
    stacked_panels = F.stack(
        F.lit(3),
        *(F.lit("topic"), label("topic"), F.lit("")),
        *(F.lit("broker"), label("instance"), F.lit("")),
        *(F.lit("unreplicated"), label("topic"), label("partition")),
    )
    size, replicas = (
        F.sum(F.when(build_series_filter(metric), F.col("val")))
        for metric in (LOG_SIZE, REPLICA_COUNT)
    )
    return (
        _resample_selected(samples, grid, build_series_filter(LOG_SIZE, REPLICA_COUNT))
        .select(stacked_panels.alias("panel", "member", "part"), "metric", "ts", "val")
        .groupBy("panel", "member", "part", "ts")
        .agg(
            F.when(F.col("panel") == "unreplicated", F.try_divide(size, replicas))
            .otherwise(size)
            .alias("val")
        )
        .filter(F.col("val").isNotNull())
        .groupBy("panel", "member", "ts")
        .agg(F.sum("val").alias("size_bytes"))
        .withColumn(
            "current_bytes",
            F.max_by("size_bytes", "ts").over(Window.partitionBy("panel", "member")),
        )
    )


def topic_sizes(
    samples: DataFrame,
    size_metric: str = LOG_SIZE,
    replica_metric: str = REPLICA_COUNT,
    grid: TimeGrid = DEFAULT_GRID,
) -> DataFrame:
    """Return each topic's size with and without replication.

    Partitions that report no replicas are excluded from ``unreplicated_bytes`` and counted in
    ``partitions_without_replicas``.
    """
    resampled_df = _resample_selected(
        samples, grid, build_series_filter(size_metric, replica_metric)
    )
    partition_totals_df = series.sum_metrics_by_labels(
        resampled_df,
        ["env", "topic", "partition"],
        {"size": size_metric, "replicas": replica_metric},
    )
    size_per_replica = F.try_divide("size", "replicas")
    return (
        partition_totals_df.filter(F.col("size").isNotNull())
        .groupBy("env", "topic", "ts")
        .agg(
            F.count("*").alias("partitions"),
            F.count_if(size_per_replica.isNull()).alias("partitions_without_replicas"),
            F.sum("size").alias("size_bytes"),
            F.sum(size_per_replica).alias("unreplicated_bytes"),
        )
    )


def topic_logs(samples: DataFrame, grid: TimeGrid = DEFAULT_GRID) -> DataFrame:
    """Return each topic's size and unhealthy partition counts, plus segment counts and traffic by broker."""
    resampled_df = _resample_selected(
        samples,
        grid,
        build_series_filter(*TOPIC_TOTAL_METRICS, LOG_SEGMENTS),
        build_series_filter(*TOPIC_TRAFFIC_METRICS, aggregate="OneMinute"),
    )

    def get_grouping_label(name: str) -> Column:
        return F.when(build_series_filter(*TOPIC_TOTAL_METRICS), "").otherwise(
            label(name)
        )

    return resampled_df.groupBy(
        "metric",
        label("env").alias("env"),
        label("topic").alias("topic"),
        get_grouping_label("instance").alias("instance"),
        get_grouping_label("partition").alias("topic_partition"),
        "ts",
    ).agg(F.sum("val").alias("val"))


def segment_counts(samples: DataFrame, grid: TimeGrid = DEFAULT_GRID) -> DataFrame:
    """Count each topic's partition ``replicas`` by the number of log ``segments`` they report."""
    counts_df = series.count_values(
        _resample_selected(samples, grid, build_series_filter(LOG_SEGMENTS)), ["topic"]
    )
    return counts_df.withColumnsRenamed({"val": "segments", "series_count": "replicas"})


def consumer_lag(samples: DataFrame, grid: TimeGrid = DEFAULT_GRID) -> DataFrame:
    """Return each client's lag, fetch size and consumption rates, summed over a topic's partitions."""
    resampled_df = _resample_selected(
        samples, grid, build_series_filter(*CONSUMER_COLUMNS.values())
    )
    return series.sum_metrics_by_labels(
        resampled_df, ["env", "topic", "client_id", "instance"], CONSUMER_COLUMNS
    )


def broker_runtime(samples: DataFrame, grid: TimeGrid = DEFAULT_GRID) -> DataFrame:
    """Return broker memory usage, garbage collection time, CPU load and open file descriptor counts."""
    resampled_df = _resample_selected(
        samples,
        grid,
        build_series_filter(
            *(JVM_METRIC_PREFIX + panel for panel in MEMORY_PANELS), type="used"
        ),
        build_series_filter(*(JVM_METRIC_PREFIX + panel for panel in PROCESS_PANELS)),
    )
    panel = F.substr("metric", F.lit(len(JVM_METRIC_PREFIX) + 1))
    return resampled_df.select(
        panel.alias("panel"),
        label("env").alias("env"),
        "job",
        "instance",
        "label_text",
        "ts",
        "val",
    )


def compute_cluster(samples: DataFrame, grid: TimeGrid = DEFAULT_GRID) -> DataFrame:
    """Return Spark cluster job, stage, worker, core and memory metrics, flagging each series' latest value."""
    driver_labels = {"group": "spark", "job": "spark-driver"}
    resampled_df = _resample_selected(
        samples,
        grid,
        build_series_filter(*MASTER_METRICS, group="spark", job="spark-master"),
        build_series_filter(*WORKER_METRICS, group="spark", job="spark-worker"),
        build_series_filter(
            *(APPLICATION_PREFIX + name for name in APPLICATION_METRICS),
            **driver_labels,
        ),
        build_series_filter(
            *(APPLICATION_PREFIX + name for name in APPLICATION_TIMERS),
            **driver_labels,
            type="timers",
        ),
    )
    return resampled_df.select(*SERIES_DISPLAY_COLUMNS, "ts", "val", "is_current")


DASHBOARDS = {
    "reviews": reviews,
    "disk": disk_panels,
    "disk-usage": disk_usage,
    "topic-sizes": unreplicated_topic_sizes,
    "topic-logs": topic_logs,
    "segment-counts": segment_counts,
    "consumer-lag": consumer_lag,
    "broker-runtime": broker_runtime,
    "compute-cluster": compute_cluster,
}
