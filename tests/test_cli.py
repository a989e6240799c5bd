"""End-to-end CLI tests that run each command and chain outputs into downstream commands."""

import json
import shlex
from statistics import fmean

import pytest

from staylens.cli import build_parser, main
from staylens.operators.gauges import MESSAGE_COUNTER_METRIC
from staylens.operators.messages import decode_rated, decode_reviews, decode_statistics
from staylens.sources.models import load_model
from staylens.sources.tables import read_table
from staylens.sources.topics import FolderTopic
from tests import brute_force
from tests.support import at, records, read_table_rows, to_sorted_tuples


@pytest.fixture
def run(spark, small_data_dir, tmp_path, monkeypatch):
    """Return a CLI runner that expands ``{data}`` to the dataset path and ``{out}`` to a temp directory."""
    monkeypatch.setattr("staylens.cli.arguments.build_session", lambda *_: spark)
    (tmp_path / "raw").mkdir()
    for file in read_table_rows(small_data_dir, "review_files"):
        (tmp_path / "raw" / file["file_name"]).write_bytes(file["csv_text"].encode())
    return lambda command: main(
        [arg.format(data=small_data_dir, out=tmp_path) for arg in shlex.split(command)]
    )


def test_review_pipeline_from_raw_files_and_chat_to_dashboard(
    spark, small_data_dir, tmp_path, run, capsys
):
    run("split {out}/raw {out}/data --test-share 0.25 --seed 7")
    run("train {out}/data/train {out}/data/test {out}/model --max-iterations 5")
    run("publish {out}/data/unlabelled {out}/reviews")
    run("ingest-chat {data}/chat_messages.parquet {out}/reviews --progress {out}/p1")
    run(
        "score {out}/model {out}/reviews {out}/ratings --progress {out}/p2 --random-keys --max-batch-bytes 1"
    )
    run(
        "window-statistics {out}/ratings {out}/statistics --progress {out}/p3 --window 60 --slide 20"
    )
    run("dispatch-gauges {out}/statistics {out}/gauges --progress {out}/p4")
    run("show {out}/gauges")
    run("scrape-gauges {out}/statistics {out}/samples")
    run("dashboard reviews {out}/samples {out}/charts")

    stdout = capsys.readouterr().out
    assert "weighted_f1" in stdout and MESSAGE_COUNTER_METRIC in stdout
    sent_count = spark.read.text(f"{tmp_path}/data/unlabelled").count() + len(
        brute_force.expected_chat_reviews(small_data_dir)
    )
    rated = records(
        load_model(spark, f"{tmp_path}/model").rate(
            decode_rated(FolderTopic(spark, f"{tmp_path}/ratings").read())
        )
    )
    assert len(rated) == sent_count and all(
        row["rating"] == row["prediction"] for row in rated
    )
    windows = records(
        decode_statistics(FolderTopic(spark, f"{tmp_path}/statistics").read())
    )
    assert sum(window["count"] for window in windows) == 3 * sent_count
    assert dict(to_sorted_tuples(read_table(spark, f"{tmp_path}/gauges")))[
        MESSAGE_COUNTER_METRIC
    ] == len(windows)
    charts_df = read_table(spark, f"{tmp_path}/charts")
    assert {row["panel"] for row in records(charts_df)} == {
        "processing_seconds",
        "rating",
        "review_length",
    }


def test_tuned_model_rescores_history(spark, tmp_path, run, capsys):
    run("tune {out}/raw {out}/model --strengths 0.1 0.5")
    run("rescore {out}/model {data}/rating_topic.parquet {out}/table")
    run(
        "predict {out}/model {data}/test_reviews.parquet {out}/predictions --model-version 1"
    )
    assert capsys.readouterr().out.count("(chosen)") == 1
    assert read_table(spark, f"{tmp_path}/predictions").columns[-2:] == [
        "prediction",
        "probabilities",
    ]
    assert not read_table(spark, f"{tmp_path}/table").isEmpty()


def test_stored_metrics_trigger_configured_alerts(spark, tmp_path, run):
    (tmp_path / "rules.json").write_text(
        json.dumps(
            [
                {
                    "name": "in_use",
                    "metric": "mq_shard_bytes",
                    "comparison": ">",
                    "bound": 0,
                }
            ]
        )
    )
    run("export-metrics {data}/bean_readings.parquet {data} {out}/exported")
    run("store-metrics {out}/exported {out}/store --progress {out}/progress")
    run("evaluate-alerts {out}/store {out}/alerts --rules {out}/rules.json")
    assert to_sorted_tuples(
        read_table(spark, f"{tmp_path}/alerts").select("alertname", "state").distinct()
    ) == [
        ("in_use", "firing"),
        ("in_use", "pending"),
    ]


def test_dashboard_filters_by_time_range_and_label(spark, tmp_path, run):
    run(
        "store-metrics {data}/metric_samples.parquet {out}/store --progress {out}/progress --period 120"
    )
    run(
        "dashboard disk-usage {out}/store {out}/sizes"
        " --label env=prod --start 2024-06-15 --end 2024-06-15T02:02+02:00 --step 60"
    )
    points_df = read_table(spark, f"{tmp_path}/sizes").select("env", "ts").distinct()
    assert to_sorted_tuples(points_df) == [("prod", at(0)), ("prod", at(60))]


@pytest.mark.parametrize(
    "line",
    [
        "quarantine {data}/review_topic.parquet {out}/table --progress {out}/progress",
        "unseen-terms {data}/review_topic.parquet {out}/raw {out}/table --progress {out}/progress",
        "republish {data}/rating_topic.parquet {out}/table",
        "closed-windows {data}/rating_topic.parquet {out}/table --progress {out}/progress --lateness 5",
        "late-dropping {data}/rating_topic.parquet {out}/table --progress {out}/progress",
        "rating-mix {data}/rating_topic.parquet {out}/table --progress {out}/progress",
        "distinct-reviews {data}/rating_topic.parquet {out}/table --progress {out}/progress",
        "archive {data}/rating_topic.parquet {out}/table --progress {out}/progress",
        "frequent-terms {data}/rating_topic.parquet {out}/table --progress {out}/progress",
        "served-accuracy {data}/rating_topic.parquet {data}/test_reviews.parquet {out}/table --progress {out}/p",
        "merge-daily {data}/rating_topic.parquet monday {out}/table",
        "latest-windows {data}/statistics_topic.parquet {out}/table --progress {out}/progress",
        "counter-increases {data}/metric_samples.parquet {out}/table --progress {out}/progress",
        "notify-alerts {data}/metric_samples.parquet {out}/table --progress {out}/progress",
        "record-live {data}/metric_samples.parquet {out}/table --progress {out}/progress --by mode",
        "send-alerts {data}/metric_samples.parquet {out}/table --progress {out}/progress --every 60",
        "view disk {data}/metric_samples.parquet {out}/table --last 300",
        "recover {data}/review_topic.parquet {out}/recovered {out}/table --progress {out}/progress",
        "reconcile {data}/review_topic.parquet {data}/rating_topic.parquet {out}/table --progress {out}/progress",
        "record-rule {data}/metric_samples.parquet {out}/table --name cpu --by job",
        "dashboard consumer-lag {data}/metric_samples.parquet {out}/table",
        "profile {out}/raw --output {out}/table",
        "query rating_class_balance {data} --output {out}/table",
    ],
    ids=lambda line: line.split()[0],
)
def test_command_writes_non_empty_table(spark, tmp_path, run, line):
    run(line)
    assert not read_table(spark, f"{tmp_path}/table").isEmpty()


def test_review_and_monitoring_pipelines_run_end_to_end(
    spark, small_data_dir, tmp_path, run
):
    run("run-reviews {out}/raw {data}/review_topic.parquet {out}/reviews")
    run(
        "run-monitoring {data}/bean_readings.parquet {data} {out}/monitoring --size-metric mq_shard_bytes"
    )
    gauges = dict(to_sorted_tuples(read_table(spark, f"{tmp_path}/reviews/gauges")))
    published = records(
        decode_statistics(FolderTopic(spark, f"{tmp_path}/reviews/statistics").read())
    )
    latest = max(
        published,
        key=lambda row: (row["msg_time"], row["msg_partition"], row["msg_offset"]),
    )
    reviews_df = decode_reviews(
        FolderTopic(spark, f"{small_data_dir}/review_topic.parquet").read()
    )
    rated = records(load_model(spark, f"{tmp_path}/reviews/model").rate(reviews_df))
    rated = [
        row
        for row in rated
        if latest["window_start"] <= row["sensor_time"] < latest["window_end"]
    ]
    lengths = [len(row["review"]) for row in rated]
    assert gauges == {
        MESSAGE_COUNTER_METRIC: len(published),
        "hotel_review_min_review_length": min(lengths),
        "hotel_review_max_review_length": max(lengths),
        "hotel_review_avg_review_length": pytest.approx(fmean(lengths)),
        "hotel_review_avg_review_rating": pytest.approx(
            fmean(row["prediction"] for row in rated)
        ),
        **{
            f"hotel_review_{stat}_processing_time_ms": 0
            for stat in ("min", "max", "avg")
        },
    }
    assert not read_table(spark, f"{tmp_path}/monitoring/topic_sizes").isEmpty()


def test_lists_superseded_partitions_after_rerun(tmp_path, run, capsys):
    run("merge-daily {data}/rating_topic.parquet monday {out}/table")
    run("merge-daily {data}/rating_topic.parquet tuesday {out}/table")
    run("superseded {out}/table")
    assert capsys.readouterr().out == f"{tmp_path}/table/commit=1/period=0\n"


def test_show_and_compact_merge_partial_aggregates(spark, tmp_path, run):
    for attempt in ("first", "second"):
        run(
            f"archive {{data}}/rating_topic.parquet {{out}}/table --progress {{out}}/{attempt}"
        )
    run("show {out}/table --output {out}/shown")
    run("compact {out}/table")
    assert to_sorted_tuples(read_table(spark, f"{tmp_path}/table")) == to_sorted_tuples(
        read_table(spark, f"{tmp_path}/shown")
    )
    assert {
        row["deliveries"] % 2 for row in records(read_table(spark, f"{tmp_path}/table"))
    } == {0}


def test_train_infers_rating_scale_from_header_split_files(spark, tmp_path, run):
    run("split-by-header {out}/raw {out}/data")
    run(
        "train {out}/data/train {out}/data/test {out}/model --max-iterations 2 --columns review rating --scale"
    )
    assert set(load_model(spark, f"{tmp_path}/model").classes) >= {4, 5}


def test_score_exits_with_error_when_model_is_missing(run):
    with pytest.raises(
        SystemExit, match="there is no rating model at .*; train one first"
    ):
        run(
            "score {out}/model {data}/review_topic.parquet {out}/ratings --progress {out}/progress"
        )


def test_help_lists_commands_and_queries(capsys):
    assert "window-statistics" in build_parser().format_help()
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "alert_episodes" in capsys.readouterr().out
