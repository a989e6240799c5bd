"""Tests that packing retains the correct samples regardless of task buffer size or series skew."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from staylens.functions.clock import EPOCH, HOUR, MICROSECOND, floor_tick
from staylens.operators import packs, series
from tests.support import (
    assert_same_rows,
    at,
    get_physical_plan,
    sample,
    samples,
    to_sorted_tuples,
)


@pytest.fixture
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("buffer_bytes", [1, 5000, packs.BUFFER_BYTES])
@pytest.mark.parametrize("step", [MICROSECOND, timedelta(minutes=10)])
def test_produces_one_downsampled_pack_per_series_and_chunk(
    spark, small_batches, step, buffer_bytes
):
    rng = random.Random(4)
    rows = [
        sample(
            rng.randrange(-90, 90) * 60,
            rng.randrange(-5, 5),
            instance=rng.choice("aaaaabcdefghij"),
        )
        for _ in range(1500)
    ]
    latest_samples = defaultdict(dict)
    for _, _, instance, _, ts, value in sorted(rows, key=lambda row: row[4:]):
        latest_samples[instance, (ts - EPOCH) // HOUR][(EPOCH - ts) // step] = (
            ts,
            value,
        )
    expected = [
        (*key, *map(list, zip(*by_step.values(), strict=True)))
        for key, by_step in sorted(latest_samples.items())
    ]

    chunked_df = (
        samples(spark, rows).repartition(5).withColumn("chunk", floor_tick("ts", HOUR))
    )
    assert (
        to_sorted_tuples(
            packs.pack_samples(chunked_df, step, buffer_bytes).select(
                "instance", "chunk", "times", "vals"
            )
        )
        == expected
    )


def test_names_and_labels_round_trip(spark):
    labels = [
        ("", "no name"),
        ("a=b,c", "\x00\x1f"),
        ("ÿ", "\N{REPLACEMENT CHARACTER} 😍"),
    ]
    samples_df = samples(
        spark,
        [sample(0, 1, "", "ÿ", labels[::-1]), sample(0, 2, "", "ÿ", [("gone", None)])],
    )
    deduplicated_df = series.deduplicate_samples(samples_df).select(
        "metric", "instance", "labels", "val"
    )
    assert to_sorted_tuples(deduplicated_df) == [("", "ÿ", [], 2), ("", "ÿ", labels, 1)]


def test_hot_series_is_downsampled_to_one_sample_per_step(spark):
    hot_series_df = spark.range(600_000, numPartitions=4).select(
        *(F.lit(name).alias(name) for name in ("metric", "job", "instance")),
        F.create_map(F.lit("copy"), F.lit("")).alias("labels"),
        F.timestamp_millis(F.col("id") % 60_000 + 1).alias("ts"),
        F.col("id").cast("double").alias("val"),
    )
    packed_df = series.DEFAULT_GRID.packs(hot_series_df)
    assert to_sorted_tuples(packed_df.select("vals")) == [
        ([554_999, 569_999, 584_999, 599_999],)
    ]


def test_salting_a_hot_series_does_not_change_its_packs(spark):
    samples_df = spark.range(30_000, numPartitions=6).select(
        *(F.lit(name).alias(name) for name in ("metric", "job")),
        F.when(F.col("id") % 3 > 0, F.col("id") % 50)
        .otherwise(-1)
        .cast("string")
        .alias("instance"),
        F.create_map(F.lit("cpu"), F.lit("0")).alias("labels"),
        F.timestamp_millis(F.xxhash64("id") % 2000).alias("ts"),
        F.col("id").cast("double").alias("val"),
        F.lit(0).alias("chunk"),
    )
    expected_df = samples_df.groupBy("instance", "ts").agg(F.max("val").alias("val"))
    salted_df = packs.pack_samples(samples_df, salts=3)
    assert get_physical_plan(salted_df).count("Exchange (") == 2
    assert salted_df.count() == 51
    assert_same_rows(
        packs.unpack_samples(salted_df).select(*expected_df.columns), expected_df
    )


def test_merging_packs_equals_packing_all_their_samples(spark):
    def make_pack(*points):
        return packs.pack_samples(
            samples(spark, [sample(*point) for point in points]).withColumn(
                "chunk", F.lit(0)
            )
        )

    merged_df = packs.merge(
        make_pack((0, 1), (10, 7)).unionByName(make_pack((5, 2), (10, 3)))
    )
    assert to_sorted_tuples(merged_df.select("times", "vals")) == [
        ([at(0), at(5), at(10)], [1, 2, 7])
    ]


@pytest.fixture
def dense_counter(spark):
    """A counter sampled every millisecond for 150 seconds, duplicated and out of order, with a reset at 100 seconds."""
    millis = F.col("id") * 7919 % 150_000 + 1
    return spark.range(300_000, numPartitions=5).select(
        *(F.lit(name).alias(name) for name in ("metric", "job", "instance")),
        F.create_map(F.lit("cpu"), F.lit("0")).alias("labels"),
        F.timestamp_millis(millis).alias("ts"),
        (2.0 * ((millis - 1) % 100_000 + 1)).alias("val"),
        F.lit(0).alias("chunk"),
    )
