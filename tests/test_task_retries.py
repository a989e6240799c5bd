"""Tests that retrying a partially completed task leaves no duplicate or partial output."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from staylens.operators.traffic import sum_by_keys
from staylens.sources.tables import ResultTable
from staylens.sources.topics import FolderTopic
from staylens.sources.workspace import materialize
from tests.support import at, to_sorted_tuples

NUM_ROWS = 90_000


@pytest.fixture
def flaky_rows(spark):
    """A three-partition DataFrame whose tasks each fail on the first attempt after emitting some rows."""

    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("simulated loss of an executor")
            yield batch

    return spark.range(NUM_ROWS, numPartitions=3).mapInArrow(
        fail_first_attempt, "id bigint"
    )


def test_messages_are_published_exactly_once_with_consecutive_offsets(
    spark, flaky_rows, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    topic.publish(
        flaky_rows.select(
            F.lit(b"k").alias("msg_key"),
            F.encode(F.col("id"), "UTF-8").alias("msg_value"),
        )
    )
    published = to_sorted_tuples(
        topic.read().select("msg_partition", "msg_offset", "msg_value")
    )
    assert published == [
        (*divmod(row_id, NUM_ROWS // 3), str(row_id).encode())
        for row_id in range(NUM_ROWS)
    ]


def test_rows_are_merged_exactly_once(spark, flaky_rows, tmp_path):
    table = ResultTable(spark, str(tmp_path / "table"), "ts")
    counts_df = flaky_rows.select(
        "id", F.lit(at(0)).alias("ts"), F.lit(1).cast("long").alias("n")
    )
    for _ in range(2):
        table.merge(
            counts_df, lambda combined_df: sum_by_keys(combined_df, ["id", "ts"], ["n"])
        )
    assert to_sorted_tuples(table.read().groupBy("n").count()) == [(2, NUM_ROWS)]


def test_materialized_rows_survive_source_overwrite_and_cache_eviction(spark, tmp_path):
    source_path = tmp_path / "source.txt"
    source_path.write_text("kept\n")
    materialized_df = materialize(spark.read.text(str(source_path)))
    source_path.write_text("lost\n")
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert to_sorted_tuples(materialized_df) == [("kept",)]
