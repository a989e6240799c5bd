"""Tests for topics, result tables and the shared workspace directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from staylens.functions.clock import HOUR
from staylens.operators.traffic import sum_by_keys
from staylens.sources import tables
from staylens.sources.commits import BatchId, CommitFolder
from staylens.sources.dataset import spread
from staylens.sources.schemas import ENVELOPE_SCHEMA
from staylens.sources.tables import (
    ResultTable,
    SummarySpec,
    append_idempotent,
    read_table,
)
from staylens.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
    open_topic,
)
from staylens.sources.workspace import new_workspace_path, get_shared_dir
from staylens.streaming.runner import Progress
from staylens.streaming.scoring import start_scoring
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    get_physical_plan,
    to_sorted_tuples,
)

COUNTS_SCHEMA = "ts timestamp, n bigint"


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "reviews")


def counts(spark, *hours):
    return make_df(spark, [(at(3600 * hour), 1) for hour in hours], COUNTS_SCHEMA)


def add_counts(rows):
    return sum_by_keys(rows, ["ts"], ["n"])


def messages(spark, count, tasks):
    return spark.range(count, numPartitions=tasks).select(
        F.lit(b"k").alias("msg_key"), F.lit(b"v").alias("msg_value")
    )


def test_offsets_stay_consecutive_across_producers_and_replayed_batches(spark, path):
    FolderTopic(spark, path).publish(messages(spark, 6, tasks=3), BatchId("chat", 0))
    FolderTopic(spark, path).publish(messages(spark, 0, tasks=1))
    FolderTopic(spark, path).publish(messages(spark, 3, tasks=1))
    FolderTopic(spark, path).publish(messages(spark, 6, tasks=3), BatchId("chat", 0))
    FolderTopic(spark, path).publish(messages(spark, 4, tasks=4), BatchId("chat", 1))
    partition_offsets = to_sorted_tuples(
        FolderTopic(spark, path).read().select("msg_partition", "msg_offset")
    )
    assert partition_offsets == [
        (partition, offset)
        for partition, size in enumerate([6, 3, 3, 1])
        for offset in range(size)
    ]


def test_commit_conflict_retries_on_top_of_latest_commit(spark, path):
    observed_notes = []

    def write_with_conflict(staging_path, previous):
        observed_notes.append(previous and previous.notes)
        if previous is None:
            CommitFolder(spark, path).commit(
                lambda *_: {"by": "winner"}, BatchId("winner")
            )
        return {"by": "loser"}

    commit = CommitFolder(spark, path).commit(write_with_conflict, BatchId("loser"))
    assert observed_notes == [None, {"by": "winner"}]
    assert (commit.number, commit.applied) == (2, {"winner": 0, "loser": 0})
    assert CommitFolder(spark, path).latest() == commit
    assert list(Path(path).rglob("_draft*")) == []


def test_latest_commit_is_found_for_any_commit_count(spark, path):
    for commit_number in range(1, 12):
        CommitFolder(spark, path).commit(lambda *_: None)
        assert CommitFolder(spark, path).latest().number == commit_number


def test_merge_rewrites_only_affected_partitions(spark, path):
    table = ResultTable(spark, path, "ts", HOUR)
    table.merge(counts(spark, -1, 0, 1), add_counts, BatchId("job", 0))
    for _ in range(2):
        table.merge(counts(spark, 1, 30), add_counts, BatchId("job", 1))
    assert to_sorted_tuples(read_table(spark, path)) == [
        (at(-3600), 1),
        (at(0), 1),
        (at(3600), 2),
        (at(108_000), 1),
    ]
    assert len(list(Path(path).glob("commit=2/period=*"))) == 2

    day_df = ResultTable(spark, path).read_day(date(2024, 6, 15))
    assert to_sorted_tuples(day_df) == [(at(0), 1), (at(3600), 2)]
    assert len({Path(file).parent for file in day_df.inputFiles()}) == 2


def test_appended_parts_are_merged_on_read_until_compacted(spark, path):
    table = ResultTable(
        spark, path, "ts", HOUR, summary=SummarySpec("counts", add_counts)
    )
    for batch_number, hours in [(0, (0, 1, 2)), (1, (1, 2)), (1, (1, 2)), (2, (2,))]:
        table.append(counts(spark, *hours), BatchId("job", batch_number))
    expected = [(at(0), 1), (at(3600), 2), (at(7200), 3)]
    assert to_sorted_tuples(table.read()) == expected
    assert "Exchange" not in get_physical_plan(table.read(end=at(3600)))
    assert to_sorted_tuples(table.parts_around(counts(spark, 1))) == [(at(3600), 1)] * 2

    table.compact(end=at(7200))
    with pytest.raises(ValueError, match="of the kind counts"):
        read_table(spark, path)
    table.compact()
    table.append(counts(spark, 2), BatchId("job", 2))
    assert to_sorted_tuples(read_table(spark, path)) == expected
    assert len(table.superseded_paths()) == 5


def test_upsert_updates_matching_rows_and_replace_overwrites_table(spark, path):
    table = ResultTable(spark, path, "ts")
    table.upsert(counts(spark, 0, 1), ["ts"])
    table.upsert(counts(spark, 1, 2).withColumn("n", F.col("n") * 5), ["ts"])
    assert to_sorted_tuples(table.read()) == [(at(0), 1), (at(3600), 5), (at(7200), 5)]
    table.replace(counts(spark))
    assert_same_rows(table.read(), counts(spark))


@pytest.mark.parametrize(("gather", "files"), [(False, 12), (True, 3)])
def test_gather_option_writes_one_file_per_small_partition(spark, path, gather, files):
    df = spark.range(120, numPartitions=4).select(
        F.timestamp_seconds(F.col("id") % 3 * 3600).alias("ts"), "id"
    )
    ResultTable(spark, path, "ts", HOUR, gather).replace(df)
    assert_same_rows(read_table(spark, path), df)
    assert len(read_table(spark, path).inputFiles()) == files


def test_failed_write_is_not_visible_to_readers(spark, path):
    table = ResultTable(spark, path, "ts")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(counts(spark, 0))
    failing_df = spark.range(1).select(
        F.lit(at(0)).alias("ts"), F.raise_error("failed").cast("long").alias("n")
    )
    with pytest.raises(PySparkException):
        table.replace(counts(spark, 1).unionByName(failing_df))
    assert to_sorted_tuples(table.read()) == [(at(0), 1)]


def test_table_instance_deletes_only_superseded_files_it_wrote(
    spark, path, monkeypatch
):
    monkeypatch.setattr(tables, "READER_GRACE_COMMITS", 1)
    ResultTable(spark, path).replace(counts(spark, 0))
    table = ResultTable(spark, path)
    for hour in range(1, 5):
        table.replace(counts(spark, hour))
    retained_paths = [
        f"{path}/commit={commit_number}/period=0" for commit_number in (1, 4, 5)
    ]
    assert sorted(map(str, Path(path).glob("*/period=0"))) == retained_paths
    assert table.superseded_paths() == retained_paths[:2]
    assert to_sorted_tuples(read_table(spark, path)) == [(at(4 * 3600), 1)]


def test_batch_append_is_idempotent(spark, path):
    for batch_number in (0, 1, 1):
        append_idempotent(
            counts(spark, batch_number), path, BatchId("job", batch_number)
        )
    assert_same_rows(read_table(spark, path), counts(spark, 0, 1))


def test_kafka_topic_reads_from_earliest_offset_and_tolerates_data_loss(spark):
    topic = open_topic(
        spark, "kafka://a.invalid:9092,b.invalid:9092/statistics?minPartitions=64"
    )
    assert isinstance(topic, KafkaTopic)
    assert topic.read_options == {
        "kafka.bootstrap.servers": "a.invalid:9092,b.invalid:9092",
        "subscribe": "statistics",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": "64",
    }
    assert topic.write_options["topic"] == "statistics"


def test_kafka_records_convert_to_envelope_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    kafka_df = make_df(
        spark, [(b"k", b"v", "statistics", 1, 7, at(0), 0)], kafka_schema
    )
    assert_same_rows(
        from_kafka_records(kafka_df),
        make_df(spark, [(7, 1, "statistics", b"k", b"v", at(0), 0)], ENVELOPE_SCHEMA),
    )


def test_extra_columns_become_kafka_headers(spark):
    messages_df = messages(spark, 1, tasks=1)
    assert to_sorted_tuples(to_kafka_records(messages_df)) == [(b"k", b"v", [])]
    headers = (
        to_kafka_records(
            messages_df.withColumns(
                {"model_version": F.lit(3), "msg_time": F.lit(at(0))}
            )
        )
        .first()
        .headers
    )
    assert dict(headers) == {"model_version": b"3", "msg_time": b"1718409600000"}


def test_kafka_sink_rejects_keep_record_time(spark, path):
    ratings_topic = open_topic(spark, "kafka://a.invalid:9092/ratings")
    with pytest.raises(ValueError, match="sets the time of each record itself"):
        start_scoring(
            path,
            FolderTopic(spark, path),
            ratings_topic,
            Progress(path),
            keep_record_time=True,
        )


def test_workspace_path_is_under_session_checkpoint_dir(spark):
    assert new_workspace_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("files", "bytes_per_task", "tasks"),
    [(1, 100, 4), (1, 10**6, None), (2, 100, None)],
)
def test_input_is_repartitioned_only_if_it_can_use_idle_cores(
    spark, path, files, bytes_per_task, tasks
):
    spark.range(1000, numPartitions=files).write.parquet(path)
    input_df = spark.read.parquet(path)
    result_df = spread(input_df, path, bytes_per_task=bytes_per_task)
    assert_same_rows(result_df, input_df)
    if tasks:
        assert result_df.select(F.spark_partition_id()).distinct().count() == tasks
    else:
        assert result_df is input_df
