"""Test substring deduplication against a brute-force sliding-window reference."""

import heapq
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staylens.llm import queries, queries_sql
from staylens.llm.buffers import TokenizedTexts
from staylens.llm.fm_index import FmIndex, WaveletTree, huffman_code_lengths
from staylens.llm.substrings import remove_repeats
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, words
from tests.support import assert_same_rows, records, run_sql, to_sorted_tuples


def reference_substring_dedup(texts, window):
    """Yield the deduplicated text, original word count and removed word positions for each text, in order."""
    seen = set()
    for text in texts:
        tokens, removed = words(text), set()
        for start in range(len(tokens) - window + 1):
            if tuple(tokens[start : start + window]) in seen:
                removed.update(range(start, start + window))
            seen.add(tuple(tokens[start : start + window]))
        yield " ".join(
            word for position, word in enumerate(tokens) if position not in removed
        ), len(tokens), removed


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab\x00é \t\n\r\x0b\x1c\u00a0", max_size=40)))
def test_tokenization_splits_and_hashes_whole_words(texts):
    tokenized = TokenizedTexts.of(pa.array([None, *texts], pa.string())[1:])
    expected = [word for text in texts for word in words(text)]
    assert tokenized.counts().tolist() == [len(words(text)) for text in texts]
    assert [word.decode()[:-1] for word in tokenized.array().to_pylist()] == expected
    assert (
        len(set(zip(tokenized.hashes(), expected, strict=True)))
        == len(set(tokenized.hashes()))
        == len(set(expected))
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 5) | st.integers(1, 10**6), min_size=1, max_size=60).map(
        sorted
    )
)
def test_huffman_code_cost_matches_heap_based_reference(counts):
    lengths = huffman_code_lengths(np.array(counts))
    heap = list(counts)
    cost = 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert (np.dot(lengths, counts), (0.5**lengths).sum()) == (cost, 1)


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.integers(1, 200), min_size=1, max_size=20).map(sorted))
def test_wavelet_tree_lf_mapping_is_correct_for_every_symbol_and_row(counts):
    sequence = np.random.default_rng(0).permutation(
        np.repeat(np.arange(len(counts)), counts)
    )
    symbols, rows = np.indices((len(counts), len(sequence) + 1)).reshape(2, -1)
    expected = [
        sum(counts[:symbol]) + np.cumsum([0, *(sequence == symbol)])
        for symbol in range(len(counts))
    ]
    assert (
        WaveletTree(sequence).last_to_first(symbols, rows) == np.concatenate(expected)
    ).all()


def test_wavelet_tree_size_is_close_to_entropy_bound():
    counts = 50_000 // np.arange(5000, 0, -1)
    tree = WaveletTree(
        np.random.default_rng(0).permutation(np.repeat(np.arange(len(counts)), counts))
    )
    entropy = counts @ np.log2(counts.sum() / counts)
    assert (
        entropy
        <= tree.bit_count
        < 1.01 * entropy
        < 0.7 * len(counts).bit_length() * counts.sum()
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("abc", min_size=1, max_size=30), min_size=1, max_size=8))
def test_matching_statistics_equal_longest_previously_seen_suffix_lengths(passages):
    symbols = np.frombuffer("".join(passages).encode(), np.uint8)
    positions = np.arange(len(symbols))
    sizes = np.array([len(passage) for passage in passages])
    starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
    actual = FmIndex(symbols, positions, sizes).matching_statistics(
        symbols, positions, starts, positions + 1
    )
    expected = []
    for i, current_passage in enumerate(passages):
        for stop in range(1, len(current_passage) + 1):
            preceding_text = "|".join([*passages[:i], current_passage[: stop - 1]])
            expected.append(
                max(
                    size
                    for size in range(stop + 1)
                    if current_passage[stop - size : stop] in preceding_text
                )
            )
    assert actual.tolist() == expected


@pytest.mark.parametrize(
    ("window", "shape"),
    [
        (20, {}),
        (20, {"shard_size": 9, "passages_per_salt": 3}),
        (3, {"shard_size": 50}),
        (1, {}),
    ],
    ids=["standard", "tiny shards and salts", "short windows", "single words"],
)
def test_removes_exactly_the_words_in_previously_seen_windows(spark, window, shape):
    rng = random.Random(1)
    passage = words(generate_text(0, 70))
    texts = [
        *(
            f"{generate_text(seed, 25)} {' '.join(passage[seed : 2 * seed + 5])}\n{generate_text(-seed, 9)}"
            for seed in range(1, 30)
        ),
        *[generate_text(99, 45)] * 12,
        *(" ".join(rng.choices("ab", [9, 1], k=80)) for _ in range(5)),
        *("same " * count for count in (19, 20, 21)),
        "one two three " * 30,
        "once " * 21,
        generate_text(99, 45).upper(),
    ]
    actual = records(
        remove_repeats(documents(spark, texts).repartition(3), window, **shape).orderBy(
            "doc_id"
        )
    )
    for row, (expected_text, n_words, removed) in zip(
        actual, reference_substring_dedup(texts, window), strict=True
    ):
        assert (row["text"], row["n_words"], row["n_removed"]) == (
            expected_text,
            n_words,
            len(removed),
        )
        assert [
            position
            for span in row["removed"]
            for position in range(span["start"], span["stop"])
        ] == sorted(removed)


def test_edge_case_rows_remove_only_duplicate_text_with_higher_id(odd_docs):
    actual = to_sorted_tuples(remove_repeats(odd_docs).select("doc_id", "text"))
    expected = [
        (doc_id, "" if doc_id == 8 else " ".join(words(text)))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_null_doc_id_is_ordered_last(spark):
    df = spark.createDataFrame(
        [(None, generate_text(1, 30)), (7, generate_text(1, 30))],
        "doc_id bigint, text string",
    )
    assert to_sorted_tuples(remove_repeats(df).select("doc_id", "n_removed")) == [
        (None, 30),
        (7, 0),
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert to_sorted_tuples(remove_repeats(no_docs)) == []


def test_substring_dedup_query_matches_reference_sql(spark, data_dir):
    statement = f"WITH documents AS (FROM '{data_dir}/documents.parquet') FROM ({queries_sql.SUBSTRING_DEDUP_SQL})"
    assert_same_rows(
        queries.substring_dedup(spark, data_dir), run_sql(data_dir, statement)
    )
