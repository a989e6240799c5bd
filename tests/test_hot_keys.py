"""Tests that operators which split large groups to handle data skew match their naive equivalents."""

import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from staylens.operators import scans
from staylens.operators.lookups import lookup_join
from staylens.operators.ranking import rank_within_groups, top_n_per_group
from staylens.operators.runs import merge_adjacent_spans
from tests.support import assert_same_rows, make_df, get_physical_plan, to_sorted_tuples


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which about two thirds of the rows have key 0."""
    return spark.range(-1500, 1500, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, F.abs("id") % 7).otherwise(0).alias("key"),
        (F.col("id") * F.abs("id")).alias("position"),
        F.nullif(F.xxhash64("id") % 4, F.lit(1)).alias("value"),
    )


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable AQE partition coalescing and auto-broadcast joins so small test inputs are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("include_current", [True, False])
def test_blockwise_running_aggregates_match_single_window(rows, keys, include_current):
    aggs = {
        "total": scans.total("value"),
        "most": scans.max_aggregate("value"),
        "least": scans.minimum("position"),
    }
    window = (
        Window.partitionBy(*keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, include_current - 1)
    )
    expected_df = rows.withColumns(
        {name: agg.aggregate(agg.column).over(window) for name, agg in aggs.items()}
    )
    assert_same_rows(
        scans.running(
            rows, F.col("position"), aggs, keys, include_current, block_size=1000
        ),
        expected_df,
    )


def test_range_partitioned_ranks_match_single_window(rows):
    order_by = [F.desc("value"), "position"]
    expected_df = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert_same_rows(rank_within_groups(rows, ["key"], order_by, "rank"), expected_df)

    top_df = top_n_per_group(rows, ["key"], order_by, "rank", limit=3)
    assert "Partial" in get_physical_plan(top_df)
    assert_same_rows(top_df, expected_df.filter("rank <= 3"))


def test_lookup_join_salts_large_table_and_broadcasts_small_table(spark, rows):
    lookup_df = spark.range(5).select(
        F.col("id").alias("key"), (F.col("id") * 10).alias("name")
    )
    broadcast_df = lookup_join(rows, lookup_df, "key")
    salted_df = lookup_join(
        rows, lookup_df, "key", broadcast_bytes=10, rows_per_task=200
    )
    assert "SortMergeJoin" not in get_physical_plan(broadcast_df)
    assert "SortMergeJoin" in get_physical_plan(salted_df)
    assert_same_rows(broadcast_df, rows.join(lookup_df, "key"))
    assert_same_rows(salted_df, broadcast_df)
    assert (
        len(
            {
                partition_id
                for key, partition_id in to_sorted_tuples(
                    salted_df.select("key", F.spark_partition_id())
                )
                if key == 0
            }
        )
        > 2
    )


@pytest.mark.parametrize("chunk_ticks", [1, 16, 10**6])
def test_merges_adjacent_spans_across_chunk_boundaries(spark, chunk_ticks):
    rng, spans, expected = random.Random(5), [], []
    for key in range(2):
        tick, peak_by_tick = -100, {}
        for _ in range(200):
            first_tick = tick + rng.choice([1, 1, 1, 2, 40])
            tick, peak = first_tick + rng.choice([0, 0, 0, 2, 35]), rng.random()
            spans.append((key, first_tick, tick, peak))
            peak_by_tick |= dict.fromkeys(range(first_tick, tick + 1), peak)
        for _, run in groupby(enumerate(peak_by_tick), lambda pair: pair[1] - pair[0]):
            ticks = [tick for _, tick in run]
            expected.append(
                (key, ticks[0], ticks[-1], max(map(peak_by_tick.get, ticks)))
            )
    spans_df = make_df(
        spark, spans, "key int, first_tick bigint, last_tick bigint, peak double"
    )
    assert (
        to_sorted_tuples(merge_adjacent_spans(spans_df, ["key"], chunk_ticks))
        == expected
    )
