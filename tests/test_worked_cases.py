"""Tests for dashboard and report queries on a small synthetic dataset with hand-computed expected results."""

import pytest

from staylens.plans import dashboards, gauges, statistics
from tests.support import (
    at,
    make_envelope,
    rated,
    records,
    parametrize_query,
    to_sorted_tuples,
    write_dataset,
)

CONSUMER_METRIC_PREFIX = "kafka_consumer_fetch_manager_metrics_"
BYTES_IN_METRIC = "kafka_server_broker_topic_metrics_bytesinpersec_rate"
REPLICAS_METRIC = "kafka_cluster_partition_replicascount"
SEGMENTS_METRIC = "kafka_log_numlogsegments"
UNDER_REPLICATED_METRIC = "kafka_cluster_partition_underreplicated"


def make_sample(metric, instance, value, seconds=0, job="kafka", **labels):
    return (metric, job, instance, list(labels.items()), at(seconds), float(value))


def make_partition_sample(
    metric, instance, topic, partition, value, seconds=0, env="prod"
):
    return make_sample(
        metric, instance, value, seconds, env=env, topic=topic, partition=str(partition)
    )


def window(offset, published_at, window_start, **fields):
    return make_envelope(
        offset, {"window_start": at(window_start).isoformat(), **fields}, published_at
    )


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory):
    consumer_labels = {"env": "prod", "topic": "reviews", "client_id": "scorer"}
    samples = [
        make_sample("hotel_review_avg_processing_time_ms", "app", 1500, job="reviews"),
        make_sample("hotel_review_avg_review_rating", "app", 4.25, job="reviews"),
        make_sample("hotel_review_max_review_length", "app", 900, job="reviews"),
        make_partition_sample("kafka_log_size", "b1", "reviews", 0, 100),
        make_partition_sample("kafka_log_size", "b2", "reviews", 0, 80),
        make_partition_sample("kafka_log_size", "b2", "reviews", 1, 30),
        make_partition_sample("kafka_log_size", "b1", "ratings", 0, 10),
        make_partition_sample("kafka_log_size", "b1", "ratings", 0, 16, seconds=60),
        make_partition_sample("kafka_log_size", "b9", "reviews", 0, 7, env="test"),
        make_partition_sample(REPLICAS_METRIC, "b1", "reviews", 0, 2),
        make_partition_sample(REPLICAS_METRIC, "b2", "reviews", 0, 0),
        make_partition_sample(REPLICAS_METRIC, "b2", "reviews", 1, 1),
        make_partition_sample(REPLICAS_METRIC, "b1", "ratings", 0, 0),
        make_partition_sample(SEGMENTS_METRIC, "b1", "reviews", 0, 3),
        make_partition_sample(SEGMENTS_METRIC, "b2", "reviews", 0, 3),
        make_partition_sample(SEGMENTS_METRIC, "b2", "reviews", 1, 1),
        make_partition_sample(UNDER_REPLICATED_METRIC, "b1", "reviews", 0, 1),
        make_partition_sample(UNDER_REPLICATED_METRIC, "b2", "reviews", 1, 1),
        make_sample(
            BYTES_IN_METRIC,
            "b1",
            50,
            env="prod",
            topic="reviews",
            aggregate="OneMinute",
        ),
        make_sample(
            BYTES_IN_METRIC,
            "b1",
            44,
            env="prod",
            topic="reviews",
            aggregate="FiveMinute",
        ),
        make_sample(
            f"{CONSUMER_METRIC_PREFIX}records_lag",
            "c1",
            5,
            partition="0",
            **consumer_labels,
        ),
        make_sample(
            f"{CONSUMER_METRIC_PREFIX}records_lag",
            "c1",
            7,
            partition="1",
            **consumer_labels,
        ),
        make_sample(
            f"{CONSUMER_METRIC_PREFIX}fetch_size_avg", "c1", 512, **consumer_labels
        ),
        make_sample("kafka_jvm_heap_usage", "b1", 300, env="prod", type="used"),
        make_sample("kafka_jvm_heap_usage", "b1", 999, env="prod", type="max"),
        make_sample("kafka_jvm_os_processcpuload", "b1", 0.25),
        make_sample(
            "metrics_worker_coresFree_Number",
            "w1",
            6,
            job="spark-worker",
            group="spark",
        ),
        make_sample(
            "metrics_worker_coresFree_Number",
            "w2",
            2,
            seconds=-285,
            job="spark-worker",
            group="spark",
        ),
        make_sample(
            "metrics_worker_coresFree_Number",
            "w3",
            8,
            job="spark-master",
            group="spark",
        ),
        *(
            make_sample("up", "b1", is_up, seconds)
            for seconds, is_up in [(-60, 1), (-30, 0), (-30, 1), (45, 0), (60, 1)]
        ),
    ]
    return write_dataset(
        tmp_path_factory.mktemp("worked"),
        metric_samples=samples,
        scrape_targets=[
            (1, "kafka", "10.0.0.1:7071", 30, [("instance", "b1")]),
            (2, "kafka", "b2", 30, None),
        ],
        statistics_topic=[
            window(0, 1, 0, count=1, avg_rating=1, min_time_diff_ms=1),
            window(
                1,
                2,
                300,
                count=6,
                avg_rating=5,
                avg_time_diff_ms=500,
                max_time_diff_ms=900,
            ),
            window(2, 7, 330, count=99, avg_review_length=40),
            window(
                3,
                14,
                0,
                count=2,
                avg_rating=3,
                avg_review_length=10,
                min_time_diff_ms=20,
                max_time_diff_ms=70,
            ),
        ],
        rating_topic=[
            rated(0, 0, latency_ms=1900),
            rated(1, 150, latency_ms=100),
            rated(2, 3600, latency_ms=1000),
        ],
    )


def get_rows_at_midnight(outcome):
    rows = (row for row in records(outcome.rows) if row.pop("ts") == at(0))
    return {tuple(row.values()) for row in rows}


@parametrize_query(dashboards.review_dashboard, "worked_dir")
def test_processing_time_is_converted_to_seconds(outcome):
    assert get_rows_at_midnight(outcome) == {
        ("processing_seconds", "reviews", "app", "", 1.5),
        ("rating", "reviews", "app", "", 4.25),
    }


@parametrize_query(dashboards.disk_usage_dashboard, "worked_dir")
def test_disk_usage_is_ranked_within_each_environment(outcome):
    assert get_rows_at_midnight(outcome) == {
        ("topic", "prod", "reviews", 210, 1),
        ("topic", "prod", "ratings", 10, 2),
        ("topic", "test", "reviews", 7, 1),
        ("broker", "prod", "b1", 110, 1),
        ("broker", "prod", "b2", 110, 2),
        ("broker", "test", "b9", 7, 1),
    }


@parametrize_query(dashboards.topic_size_without_replication, "worked_dir")
def test_partition_size_is_divided_by_its_replica_count(outcome):
    assert get_rows_at_midnight(outcome) == {
        ("prod", "reviews", 180 / 2 + 30),
        ("prod", "ratings", None),
    }


@parametrize_query(dashboards.dashboard_view_job, "worked_dir")
def test_dashboard_view_returns_three_panels_with_current_values(outcome):
    assert get_rows_at_midnight(outcome) == {
        *[("topic", "reviews", 210, 210), ("topic", "ratings", 10, 16)],
        *[("broker", "b1", 110, 116), ("broker", "b2", 110, 110)],
        ("unreplicated", "reviews", 120, 120),
    }


@parametrize_query(dashboards.topic_logs_dashboard, "worked_dir")
def test_log_size_is_summed_per_topic_and_segments_and_traffic_stay_per_broker(outcome):
    assert get_rows_at_midnight(outcome) == {
        ("kafka_log_size", "prod", "reviews", "", "", 210),
        ("kafka_log_size", "prod", "ratings", "", "", 10),
        ("kafka_log_size", "test", "reviews", "", "", 7),
        (UNDER_REPLICATED_METRIC, "prod", "reviews", "", "", 2),
        (SEGMENTS_METRIC, "prod", "reviews", "b1", "0", 3),
        (SEGMENTS_METRIC, "prod", "reviews", "b2", "0", 3),
        (SEGMENTS_METRIC, "prod", "reviews", "b2", "1", 1),
        (BYTES_IN_METRIC, "prod", "reviews", "b1", "", 50),
    }


@parametrize_query(dashboards.segment_count_values, "worked_dir")
def test_replicas_are_grouped_by_segment_count(outcome):
    assert get_rows_at_midnight(outcome) == {("reviews", 3, 2), ("reviews", 1, 1)}


@parametrize_query(dashboards.consumer_lag_dashboard, "worked_dir")
def test_lag_is_summed_over_partitions(outcome):
    assert get_rows_at_midnight(outcome) == {
        ("prod", "reviews", "scorer", "c1", 12, 512, None, None)
    }


@parametrize_query(dashboards.broker_runtime_dashboard, "worked_dir")
def test_heap_usage_includes_only_used_memory(outcome):
    assert get_rows_at_midnight(outcome) == {
        ("heap_usage", "prod", "kafka", "b1", "env=prod,type=used", 300),
        ("os_processcpuload", "", "kafka", "b1", "", 0.25),
    }


@parametrize_query(dashboards.compute_cluster_dashboard, "worked_dir")
def test_series_is_flagged_current_at_its_last_timestamp(outcome):
    actual = {row[2:] for row in get_rows_at_midnight(outcome)}
    assert actual == {("w1", "group=spark", 6, False), ("w2", "group=spark", 2, True)}


@parametrize_query(gauges.hourly_statistics_rollup, "worked_dir")
def test_hourly_rollup_weights_latest_revisions_of_non_overlapping_windows(outcome):
    assert to_sorted_tuples(outcome.rows) == [
        (at(0), 2, 8, 20, 900, 10, (2 * 3 + 6 * 5) / 8, 500)
    ]


@parametrize_query(gauges.newest_window_gauges, "worked_dir")
def test_each_gauge_uses_latest_window_with_non_null_value(outcome):
    assert to_sorted_tuples(outcome.rows) == [
        ("hotel_review_avg_processing_time_ms", 500, at(300), at(2)),
        ("hotel_review_avg_review_length", 40, at(330), at(7)),
        ("hotel_review_avg_review_rating", 5, at(300), at(2)),
        ("hotel_review_max_processing_time_ms", 900, at(300), at(2)),
        ("hotel_review_min_processing_time_ms", 20, at(0), at(14)),
    ]


@parametrize_query(gauges.scraped_gauge_history, "worked_dir")
def test_scrapes_forward_fill_last_gauge_value(outcome):
    assert to_sorted_tuples(outcome.rows) == [
        (at(5), 5, 0, 0.5),
        (at(10), 5, 40, 0.5),
        (at(15), 3, 10, 0.5),
    ]


@parametrize_query(statistics.slow_scoring_alerts, "worked_dir")
def test_alert_fires_after_five_windows_with_mean_latency_strictly_above_one_second(
    outcome,
):
    assert to_sorted_tuples(outcome.rows) == [(at(30), at(150), at(150), 1900)]
