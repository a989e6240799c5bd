"""Tests for the corpus pipeline: the output of each stage and the handling of edge-case rows."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from staylens.llm import pieces
from staylens.llm.tables import load
from staylens.sources.workspace import stage_table
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, words
from tests.support import records, to_sorted_tuples


def test_each_stage_transforms_previous_stage_output(spark, data_dir):
    skewed_source = F.when(F.col("doc_id") % 3 == 0, "crawl").otherwise(F.col("source"))
    stage_dfs = [load(spark, data_dir, "documents").withColumn("source", skewed_source)]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stage_table(stage(spark, stage_dfs[-1], data_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduplicated, masked, mixed = (
        {row["doc_id"]: row for row in records(df)} for df in stage_dfs[:-1]
    )
    assert (
        raw.keys()
        > filtered.keys()
        > deduplicated.keys()
        == masked.keys()
        > mixed.keys()
    )

    assert len(filtered) > 0.75 * len(raw) and all(
        len(words(row["text"])) >= 20 for row in filtered.values()
    )
    assert (
        len({row["text"] for row in deduplicated.values()})
        == len(deduplicated)
        > 0.8 * len(filtered)
    )
    ids_with_secrets = {
        doc_id
        for doc_id, row in deduplicated.items()
        if re.search("[0-9a-f]{24}|AKIA[A-Z0-9]{16}", row["text"])
    }
    assert ids_with_secrets and ids_with_secrets <= {
        doc_id for doc_id, row in masked.items() if "SECRET>" in row["text"]
    }
    assert all(
        row == deduplicated[doc_id]
        for doc_id, row in masked.items()
        if "SECRET>" not in row["text"]
    )
    assert all(row["n_chars"] == len(row["text"]) for row in masked.values())
    counts_before, counts_after = (
        Counter(row["source"] for row in rows.values()) for rows in (masked, mixed)
    )
    assert {**counts_after, "crawl": counts_before["crawl"]} == counts_before
    block_counts = [math.ceil(doc_count / 8) for doc_count in counts_before.values()]
    cap = math.ceil(3 * sum(block_counts) / len(block_counts))
    other_blocks = sum(block_counts) - max(block_counts)
    assert (
        abs(
            counts_after["crawl"] / 8
            - (counts_after["crawl"] / 8 + other_blocks) * cap / (cap + other_blocks)
        )
        < 1
    )
    decoded_df = pieces.decode(stage_dfs[-1], pieces.load_vocabulary())
    assert dict(to_sorted_tuples(decoded_df.select("doc_id", "text"))) == {
        doc_id: row["text"] for doc_id, row in mixed.items()
    }
    expected_order = [
        row["doc_id"]
        for row in records(corpus_pipeline.mix_sources(spark, stage_dfs[3], data_dir))
    ]
    assert to_sorted_tuples(decoded_df.select("position", "doc_id")) == list(
        enumerate(expected_order)
    )


@pytest.mark.parametrize(
    ("stage", "rows_left"),
    list(
        zip(
            dict(corpus_pipeline.STAGES).values(),
            [7, 8, *[len(EDGE_CASE_ROWS)] * 3],
            strict=True,
        )
    ),
    ids=list(dict(corpus_pipeline.STAGES)),
)
def test_stage_handles_edge_case_rows_and_preserves_columns(
    spark, odd_docs, stage, rows_left
):
    rows = records(stage(spark, odd_docs, ""))
    assert len(rows) == rows_left and all(
        row[name] == "own" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def test_pipeline_handles_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert to_sorted_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
