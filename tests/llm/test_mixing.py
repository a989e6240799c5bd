"""Tests for proportionally fair interleaving of weighted sources."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylens.llm import mixing, queries
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import records, to_sorted_tuples

WEIGHTS = {"a": 0.5, "b": 0.35, "c": 0.15}


def assert_within_one_block(order, weights):
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in weights.items()
    }
    total_weight = sum(exact_weights.values())
    block_counts = Counter()
    for slot_count, source in enumerate(order, 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - slot_count * weight / total_weight) < 1
            for name, weight in exact_weights.items()
        )


def sources_by_slot(rows):
    blocks = sorted({(row["slot"], row["source"]) for row in rows if row["on_target"]})
    assert [slot for slot, _ in blocks] == list(range(len(blocks)))
    return [source for _, source in blocks]


@pytest.fixture
def docs(spark):
    return documents(spark, ["text"] * 1000, "aabccccccd")


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=7))
def test_schedule_stays_within_one_block_of_weights_at_every_slot(quotas):
    assert_within_one_block(mixing.schedule_period(quotas) * 2, dict(enumerate(quotas)))


def test_blocks_are_scheduled_between_release_and_deadline_until_source_is_exhausted(
    docs,
):
    rows = records(mixing.interleave(docs, WEIGHTS, block_size=4))
    assert_within_one_block(sources_by_slot(rows), WEIGHTS)
    scheduled_rows = [row for row in rows if row["source"] != "d"]
    assert all(
        row["release"] <= row["slot"] < row["deadline"] for row in scheduled_rows
    )
    assert (
        len({row["position"] for row in scheduled_rows}) == len(scheduled_rows) == 900
    )
    assert Counter(row["source"] for row in rows if row["on_target"]) == {
        "a": 148,
        "b": 100,
        "c": 44,
    }
    assert {(row["block"], row["slot"]) for row in rows if row["source"] == "d"} == {
        (None, None)
    }


def test_order_depends_on_seed_not_partitioning(docs):
    order = [row["doc_id"] for row in records(mixing.mix(docs.repartition(5), WEIGHTS))]
    on_target_df = mixing.interleave(docs, WEIGHTS).filter("on_target")
    assert order == [
        doc_id
        for _, doc_id in to_sorted_tuples(on_target_df.select("position", "doc_id"))
    ]
    assert order != [
        row["doc_id"] for row in records(mixing.mix(docs, WEIGHTS, seed=1))
    ]


@pytest.mark.parametrize("extra", ["text", "map('copy', text)"])
def test_order_is_independent_of_partitioning_with_null_or_duplicate_ids(spark, extra):
    df = spark.range(300).selectExpr(
        "nullif(id % 3, 0) as doc_id", "string(id) as text", "'a' as source"
    )
    df = df.withColumn("extra", F.expr(extra))
    input_dfs = df, df.repartition(1).sortWithinPartitions(F.desc("text"))
    first, second = (records(mixing.mix(input_df, {"a": 1})) for input_df in input_dfs)
    assert first == second and len({row["text"] for row in first}) == 300


def test_null_id_rows_are_evenly_distributed(spark):
    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, null, id) as doc_id", "string(id) as text", "'a' as source"
    )
    rows = records(mixing.mix(df, {"a": 1}))
    null_id_counts = Counter(
        position // 100 for position, row in enumerate(rows) if row["doc_id"] is None
    )
    assert all(15 < null_id_counts[bucket] < 50 for bucket in range(9))


def test_block_size_can_be_measured_in_tokens(docs):
    sized_df = docs.withColumn(
        "tokens", F.when(F.col("source") == "a", 50).otherwise(5)
    )
    tokens_by_source = dict(
        to_sorted_tuples(
            mixing.mix(sized_df, {"a": 1, "c": 1}, 100, size_col="tokens")
            .groupBy("source")
            .sum("tokens")
        )
    )
    assert tokens_by_source == {"a": 3100, "c": 3000}


def test_caps_weight_of_large_source(docs):
    assert mixing.compute_capped_weights(docs, 1.2, block_size=1) == {
        "a": 200,
        "b": 100,
        "c": 300,
        "d": 100,
        None: 0,
    }


def test_large_mix_keeps_all_rows_of_uncapped_sources(spark):
    source_expr = "case when id = 0 then 'one' when id < 4 then 'three' when id > 4 then string(id % 2) end"
    df = spark.range(140_004).selectExpr("id as doc_id", f"{source_expr} as source")
    expected_counts = {"0": 69_999, "1": 70_000, "one": 1, "three": 3, None: 1}
    weights = mixing.compute_capped_weights(df, block_size=1)
    order = mixing.mix(df, weights, block_size=1).toArrow()["source"].to_pylist()
    assert dict(Counter(order)) == expected_counts == weights
    assert_within_one_block(order, expected_counts)


def test_large_mix_stays_within_one_block_of_target_weights(spark):
    weights = {"large": 0.99997, "small": 0.00003}
    df = spark.range(210_020).selectExpr(
        "id as doc_id", "if(id < 20, 'small', 'large') as source"
    )
    rows = mixing.interleave(df, weights, block_size=1).toArrow().to_pylist()
    order = sources_by_slot(rows)
    assert len(order) > 2 * 100_000
    assert_within_one_block(order, weights)
    assert {(row["source"], row["target_share"]) for row in rows} == set(
        weights.items()
    )


@pytest.mark.parametrize(
    "weights",
    [{"a": 1, "b": 1e-9}, {"a": 1 / 3, "b": 1e-7 / 7, "c": 0.5}, {"a": 1, "c": 2}],
)
def test_releases_and_deadlines_match_exact_weights(docs, weights):
    rows = records(
        mixing.interleave(docs, weights, block_size=1).filter(
            F.col("source").isin(*weights)
        )
    )
    assert_within_one_block(sources_by_slot(rows), weights)
    assert sum(row["on_target"] for row in rows if row["source"] == "a") == 200
    assert len({row["slot"] for row in rows}) == len(rows)
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in weights.items()
    }
    for row in rows:
        share = exact_weights[row["source"]] / sum(exact_weights.values())
        assert row["block"] // share == row["release"] <= row["slot"]
        assert row["slot"] < row["deadline"] == -(-(row["block"] + 1) // share)


@pytest.mark.parametrize("weights", [{"a": -1}, {"a": 1, "b": 1e-30}])
def test_rejects_invalid_weights(docs, weights):
    with pytest.raises(ValueError, match="weight"):
        mixing.interleave(docs, weights)


def test_edge_case_rows_get_unique_positions(odd_docs, no_docs):
    rows = records(
        mixing.interleave(
            odd_docs,
            mixing.compute_capped_weights(odd_docs, block_size=1),
            block_size=1,
        )
    )
    assert sorted(row["position"] for row in rows) == list(range(len(EDGE_CASE_ROWS)))
    assert all(row["on_target"] and row["Size"] == row["row"] == "own" for row in rows)
    assert (
        to_sorted_tuples(
            mixing.interleave(no_docs, mixing.compute_capped_weights(no_docs))
        )
        == []
    )


def test_source_mix_query_schedules_all_documents_by_capped_weight(
    spark, data_dir, stored_docs
):
    rows = records(queries.source_mix(spark, data_dir))
    assert sorted(row["doc_id"] for row in rows) == [
        doc["doc_id"] for doc in stored_docs
    ]
    block_counts = {
        source: -(-doc_count // 8)
        for source, doc_count in Counter(doc["source"] for doc in stored_docs).items()
    }
    weights = {
        source: min(count, -(-3 * sum(block_counts.values()) // len(block_counts)))
        for source, count in block_counts.items()
    }
    assert_within_one_block(sources_by_slot(rows), weights)
    assert Counter(sources_by_slot(rows)) == weights
    assert all(
        row["target_share"] == weights[row["source"]] / sum(weights.values())
        for row in rows
    )
