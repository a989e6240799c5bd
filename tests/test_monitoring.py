"""Tests for time series, rates, alerts and the exporter, using hand-computed cases and non-default settings."""

import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from staylens.functions.labels import LABEL_MAP_TYPE, merge_labels
from staylens.jobs.monitoring import (
    evaluate_alerts,
    export_metrics,
    record_rule,
    query_dashboard,
)
from staylens.operators import alerts, exporter, series
from staylens.operators.alerts import AlertRule
from staylens.operators.dashboards import disk_panels
from staylens.operators.series import SERIES_DISPLAY_COLUMNS, TimeGrid
from staylens.plans import dashboards, exporter_sql
from staylens.sources.dataset import load
from staylens.sources.schemas import TABLE_SCHEMAS
from staylens.sources.tables import read_table
from tests.awkward import START_OFFSET_SECONDS
from tests.support import (
    MIDNIGHT,
    assert_same_rows,
    at,
    make_df,
    get_physical_plan,
    run_sql,
    sample,
    samples,
    to_sorted_tuples,
)


@pytest.mark.parametrize(
    "origin", [0, -MIDNIGHT.timestamp() - 150], ids=["today", "across the epoch"]
)
def test_resample_forward_fills_within_five_minute_lookback(spark, origin):
    rows = [
        sample(origin, 1),
        sample(origin, 2),
        sample(origin + 20, float("nan")),
        sample(origin + 331, 3),
    ]
    values = to_sorted_tuples(series.resample(samples(spark, rows)).select("ts", "val"))
    assert values == [
        *((at(origin + s), 2) for s in range(0, 300, 15)),
        *((at(origin + s), 3) for s in range(345, 631, 15)),
    ]


def test_series_are_identified_by_normalized_labels(spark):
    label_variants = [
        [("a", "1"), ("b", "2")],
        [("b", "2"), ("c", ""), ("a", "1")],
        [("a", "1,b=2")],
        None,
        [],
    ]
    totals_df = series.compute_metric_totals(
        series.resample(
            samples(spark, [sample(0, 1, labels=labels) for labels in label_variants])
        )
    )
    assert totals_df.first().series_count == 3


@pytest.mark.parametrize("evaluate", [series.resample])
def test_range_values_match_full_history(spark, awkward_dir, evaluate):
    samples_df = load(spark, awkward_dir, "metric_samples")
    start = at(START_OFFSET_SECONDS + 450)
    end = at(START_OFFSET_SECONDS + 901)
    range_df = evaluate(samples_df, TimeGrid(start=start, end=end)).select(
        *SERIES_DISPLAY_COLUMNS, "ts", "val"
    )
    full_df = evaluate(samples_df).select(*range_df.columns)
    assert not range_df.isEmpty()
    assert_same_rows(
        range_df, full_df.filter((F.col("ts") >= start) & (F.col("ts") < end))
    )
    assert "GreaterThanOrEqual(ts," in get_physical_plan(range_df)


def test_range_alerts_match_full_history(spark, awkward_dir):
    samples_df = load(spark, awkward_dir, "metric_samples")
    start = at(START_OFFSET_SECONDS + 450)
    end = at(START_OFFSET_SECONDS + 901)
    range_df = alerts.compute_alert_states(
        samples_df, grid=TimeGrid(start=start, end=end)
    )
    assert not range_df.filter(F.col("active_at") < start).isEmpty()
    assert_same_rows(
        range_df,
        alerts.compute_alert_states(samples_df).filter(
            (F.col("ts") >= start) & (F.col("ts") < end)
        ),
    )


@pytest.mark.parametrize("began", [0, -3600, -3615, -10 * 3600])
def test_range_query_finds_alert_start_with_bounded_lookback(spark, tmp_path, began):
    old_sample_seconds = -100 * 3600
    scrapes = [
        sample(seconds, 0, "up")
        for seconds in [old_sample_seconds, *range(began, 61, 60)]
    ]
    samples(spark, scrapes).write.parquet(str(tmp_path / "samples"))
    guarded_val = F.when(
        F.col("ts") == at(old_sample_seconds), F.raise_error("read too far back")
    ).otherwise(F.col("val"))
    samples_df = spark.read.parquet(str(tmp_path / "samples")).withColumn(
        "val", guarded_val
    )
    states_df = alerts.compute_alert_states(
        samples_df, grid=TimeGrid(start=at(0), end=at(15))
    )
    assert to_sorted_tuples(states_df.select("ts", "active_at", "state")) == [
        (at(0), at(began), "firing" if began else "pending")
    ]


def test_long_running_alert_does_not_extend_lookback_for_other_series(spark, tmp_path):
    alert_starts = {
        ("up", "a"): -10 * 3600,
        ("up", "b"): -600,
        ("node_load1", "a"): -300,
    }
    scrapes = [
        sample(seconds, (seconds >= start) != (metric == "up"), metric, instance)
        for (metric, instance), start in alert_starts.items()
        for seconds in range(-11 * 3600, 61, 60)
    ]
    samples(spark, scrapes).write.parquet(str(tmp_path / "samples"))
    is_required = series.build_series_filter("up", instance="a") | (
        F.col("ts") > at(-2 * 3600)
    )
    guarded_val = F.when(is_required, F.col("val")).otherwise(
        F.raise_error("read too far back")
    )
    samples_df = spark.read.parquet(str(tmp_path / "samples")).withColumn(
        "val", guarded_val
    )
    states_df = alerts.compute_alert_states(
        samples_df, grid=TimeGrid(start=at(0), end=at(15))
    )
    assert to_sorted_tuples(states_df.select("alertname", "instance", "active_at")) == [
        ("high_load", "a", at(-300)),
        ("service_down", "a", at(-10 * 3600)),
        ("service_down", "b", at(-600)),
    ]


def test_reevaluation_overwrites_only_alerts_in_range(spark, tmp_path):
    def evaluate(is_up, **bounds):
        scrapes_df = samples(
            spark, [sample(seconds, is_up, "up") for seconds in range(0, 1201, 60)]
        )
        evaluate_alerts(scrapes_df, table_path, grid=TimeGrid(**bounds))
        return to_sorted_tuples(
            read_table(spark, table_path).select("ts", "active_at", "state")
        )

    table_path = str(tmp_path / "alerts")
    history = evaluate(0)
    assert len(history) == 100 and history[40] == (at(600), at(0), "firing")
    assert evaluate(0, start=at(600), end=at(900)) == history
    assert evaluate(1, start=at(600), end=at(900)) == history[:40] + history[60:]
    assert evaluate(1) == []


def test_dashboard_disk_sizes_match_full_history(spark, data_dir):
    dashboard_df = query_dashboard(
        spark,
        f"{data_dir}/metric_samples.parquet",
        "disk",
        "prod",
        timedelta(minutes=2),
        at(60),
    )
    full_df = disk_panels(
        load(spark, data_dir, "metric_samples").filter(
            series.build_series_filter(env="prod")
        )
    )
    assert dashboard_df.select("panel", "ts").distinct().count() == 3 * 8
    expected_df = full_df.filter(F.col("ts").between(at(-45), at(60)))
    assert_same_rows(
        dashboard_df.drop("current_bytes"), expected_df.drop("current_bytes")
    )


@pytest.mark.parametrize("query", [dashboards.review_dashboard])
def test_series_are_evaluated_with_a_single_shuffle(spark, data_dir, query):
    assert get_physical_plan(query(spark, data_dir)).count("Exchange (") == 1


def test_ratio_sums_both_operands_and_skips_zero_denominators(spark):
    def make_partition_samples(partition_id, metric, *values):
        return [
            sample(0, value, metric, f"broker{n}", [("partition", partition_id)])
            for n, value in enumerate(values)
        ]

    rows = [
        *make_partition_samples("0", "size", 100, 100),
        *make_partition_samples("0", "copies", 2, 2),
        *make_partition_samples("1", "size", 7),
        *make_partition_samples("1", "copies", 0),
        *make_partition_samples("2", "size", 9),
    ]
    assert to_sorted_tuples(
        series.compute_metric_ratio(
            samples(spark, rows), "size", "copies", on=["partition"], by=[]
        )
    ) == [(at(0), 50)]


def test_recording_rule_preserves_other_recorded_series(spark, tmp_path):
    table_path = str(tmp_path / "recorded")
    for instance, mode, slope in [
        ("a", "idle", 1),
        ("b", "idle", 2),
        ("a", "user", 3),
        ("a", "idle", 4),
    ]:
        series_key = ("node_cpu_seconds_total", instance, [("mode", mode)])
        record_rule(
            samples(
                spark,
                [sample(s, 1000 + slope * s, *series_key) for s in range(0, 301, 30)],
            ),
            table_path,
        )
    recorded_df = series.format_samples(read_table(spark, table_path)).filter(
        F.col("ts") == at(300)
    )
    expected = [("a", "mode=idle", 4), ("a", "mode=user", 3), ("b", "mode=idle", 2)]
    assert (
        to_sorted_tuples(recorded_df.select("instance", "label_text", "val"))
        == expected
    )


def test_empty_static_label_overrides_rule_label_and_is_dropped(spark):
    labels_df = make_df(
        spark,
        [([("a", "1"), ("b", "2")], [("a", ""), ("c", "3")])],
        f"ruled {LABEL_MAP_TYPE}, static {LABEL_MAP_TYPE}",
    )
    assert labels_df.select(merge_labels(labels_df.ruled, labels_df.static)).first()[
        0
    ] == {"b": "2", "c": "3"}


def test_alert_rules_are_configurable(spark):
    rules = [
        AlertRule.from_config(
            {
                "name": "warm",
                "metric": "load",
                "comparison": ">=",
                "bound": 1,
                "hold_seconds": 20,
                "texts": {"note": "{{{rack}}} on {instance}"},
            }
        ),
        AlertRule(
            "hot",
            "load",
            ">",
            1,
            timedelta(0),
            matchers={"rack": "r1"},
            labels={"team": "ops"},
        ),
    ]
    rows = [
        sample(seconds, value, labels=[("rack", "r1")])
        for seconds, value in [(0, 1), (30, 2), (45, 0)]
    ]
    states_df = alerts.compute_alert_states(samples(spark, rows), rules).select(
        "alertname", "ts", "state", "note", "team"
    )
    assert to_sorted_tuples(states_df) == [
        ("hot", at(30), "firing", None, "ops"),
        ("warm", at(0), "pending", "{r1} on a", None),
        ("warm", at(15), "pending", "{r1} on a", None),
        ("warm", at(30), "firing", "{r1} on a", None),
    ]


def test_invalid_alert_rules_are_rejected():
    with pytest.raises(ValueError, match="comparison"):
        AlertRule("odd", "load", "=>", 1)
    with pytest.raises(ValueError, match="same name"):
        alerts.matches_any_rule([AlertRule("twice", "load", ">", 1)] * 2)


def test_rewrite_rules_substitute_capture_groups_in_names_and_labels(spark):
    rules = [
        (
            2,
            r"pool<name=(\w+)(, zone=(\w+))?><(\w*)>(\w+)",
            "Pool.$4--$5",
            [
                ("Name", "$1"),
                ("name", "second"),
                ("zone", "$3"),
                ("price", "$0$9"),
                ("is_$1", "yes"),
            ],
            True,
        ),
        (1, "name=old", "retired", None, None),
    ]
    attributes = [
        ("pool:name=eden", "Usage", "PeakCPUTime"),
        ("pool:name=old", None, "x"),
        ("other:name=eden", None, "x"),
    ]
    rewritten_df = exporter.apply_rewrite_rules(
        make_df(spark, attributes, "bean string, attr_group string, attr_name string"),
        make_df(spark, rules, TABLE_SCHEMAS["relabel_rules"]),
    )
    assert to_sorted_tuples(rewritten_df.select("metric", "rule_labels")) == [
        (
            "pool_usage_peak_cputime",
            [("name", "eden"), ("price", "$0"), ("is_eden", "yes")],
        ),
        ("retired", []),
    ]


@pytest.mark.parametrize("rules_per_pass", [1, 3])
def test_results_are_independent_of_rule_batch_size(spark, awkward_dir, rules_per_pass):
    readings_df = load(spark, awkward_dir, "bean_readings")
    rules_df = load(spark, awkward_dir, "relabel_rules")
    assert_same_rows(
        exporter.compute_rule_coverage(readings_df, rules_df, rules_per_pass),
        run_sql(awkward_dir, exporter_sql.RELABEL_RULE_COVERAGE),
    )
    attributes_df = readings_df.select(*exporter.ATTRIBUTE_KEY_COLUMNS).distinct()
    assert_same_rows(
        exporter.apply_rewrite_rules(attributes_df, rules_df, rules_per_pass),
        exporter.apply_rewrite_rules(attributes_df, rules_df),
    )


def test_exporter_loads_config_from_json_files(spark, tmp_path):
    rule = {
        "rule_regex": "topic=(.+)><>(.+)",
        "name_template": "shard_$2",
        "label_templates": {"topic": "$1"},
    }
    config = {
        "bean_filters": {
            "filter_id": 1,
            "effect": "allow",
            "bean_glob": "store:type=Shard,*",
        },
        "relabel_rules": {"rule_id": 1, **rule},
        "scrape_targets": {
            "target_id": 1,
            "job": "kafka",
            "address": "broker:7071",
            "static_labels": {"env": "prod"},
        },
    }
    for name, row in config.items():
        (tmp_path / f"{name}.json").write_text(json.dumps([row], indent=2))
    readings = [
        (1, f"store:type={bean_type},topic=reviews", None, "Bytes", at(0), 7.0)
        for bean_type in ("Shard", "Cache")
    ]
    export_metrics(
        make_df(spark, readings, TABLE_SCHEMAS["bean_readings"]),
        str(tmp_path),
        f"{tmp_path}/samples",
    )
    exported_df = series.format_samples(read_table(spark, f"{tmp_path}/samples"))
    assert to_sorted_tuples(exported_df) == [
        ("shard_bytes", "kafka", "broker:7071", "env=prod,topic=reviews", at(0), 7)
    ]
