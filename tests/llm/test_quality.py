"""Test quality filtering against a pure-Python reference and labelled documents. Low-quality texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm import mcd, quality, queries
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, words
from tests.support import make_df, records, read_table_rows, to_sorted_tuples

POINT_SCHEMA = "group int, number int, vector array<double>"


def reference_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_statistics_match_reference(spark):
    rng = random.Random(2)
    texts = [
        *(
            "".join(
                rng.choices(
                    ["a ", "b\t", "#\n", "\n \n", "😍\r\n"], [20, 3, 2, 1, 1], k=size
                )
            )
            for size in range(60)
        ),
        *("same " * count for count in (8, 9)),
        "one\x0btwo\x0cno\xa0break\x85or\u2003wide\u2028space\x1cparts\x1fa\u3000word\n\xa0\n\xa0",
        "#" * 200_000 + "Ä" * 200_000 + "😍" * 200_000,
        f"{generate_text(1, 9)} {generate_text(2, 42)} {generate_text(1, 9)}",
        f"{generate_text(1, 9)} {generate_text(2, 41)} {generate_text(1, 9)}",
    ]
    actual = to_sorted_tuples(quality.evaluate_quality(documents(spark, texts)))
    assert [row[1:7] for row in actual] == [
        reference_statistics(text) for text in texts
    ]
    assert [row[6] for row in actual[-2:]] == [False, True]


def test_invert_matrix_matches_numpy(spark):
    factor = np.random.default_rng(1).normal(size=(4, 4))
    matrix = factor @ factor.T
    actual = (
        spark.range(1)
        .select(mcd.invert_matrix(F.lit(matrix.ravel().tolist()), 4))
        .first()[0]
    )
    assert actual.precision == pytest.approx(np.linalg.inv(matrix).ravel())
    assert actual.log_determinant == pytest.approx(np.linalg.slogdet(matrix)[1])


@pytest.mark.parametrize(
    "broadcast_numbers", [mcd.MAX_BROADCAST_VALUES, 0], ids=["broadcast", "salted"]
)
def test_robust_distance_detects_correlation_outliers_without_masking(
    spark, broadcast_numbers
):
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.98], [0.98, 1]])
    inliers = rng.multivariate_normal([0, 0], covariance, 3000)
    contaminated = np.vstack([inliers[:800], rng.normal([1.5, -1.5], 0.1, (200, 2))])
    rows = [
        (group, *point)
        for group, points in enumerate([inliers, contaminated])
        for point in enumerate(points.tolist())
    ]
    distances_df = mcd.with_robust_distance(
        make_df(spark, rows, POINT_SCHEMA),
        [0.01] * 2,
        broadcast_numbers=broadcast_numbers,
    )
    distances = np.array([row[-1] for row in to_sorted_tuples(distances_df)])
    expected = np.sqrt(
        np.einsum("ni,ij,nj->n", inliers, np.linalg.inv(covariance), inliers)
    )
    assert distances[:3000] == pytest.approx(expected, rel=0.2, abs=0.2)
    assert distances[3000:3800].max() < 5 and distances[3800:].min() > 8


def test_rejects_low_quality_text_unless_typical_of_its_source(spark):
    def make_table_text(seed):
        return " | ".join(words(generate_text(seed, 150)))

    low_quality = [
        make_table_text(1),
        generate_text(2, 200).upper(),
        "### ".join(words(generate_text(3, 200))),
        " ".join(map(str, range(300))),
    ]
    articles = [generate_text(seed, 25 + 9 * seed) for seed in range(30)] + low_quality
    texts = [
        text
        for pair in zip(articles, map(make_table_text, range(34)), strict=True)
        for text in pair
    ]
    kept_ids = {
        doc_id
        for doc_id, *_ in to_sorted_tuples(
            quality.filter_by_quality(documents(spark, texts, ["articles", "tables"]))
        )
    }
    assert set(range(68)) - kept_ids == {60, 62, 64, 66}


def test_edge_case_rows_are_evaluated_independently(odd_docs):
    expected = [
        (doc_id, *reference_statistics(text), not reference_statistics(text)[-1])
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert Counter(
        row[:8] for row in to_sorted_tuples(quality.evaluate_quality(odd_docs))
    ) == Counter(expected)


def test_empty_input_returns_no_rows(no_docs):
    assert to_sorted_tuples(quality.evaluate_quality(no_docs)) == []


def test_quality_query_agrees_with_labels(spark, data_dir, stored_docs):
    result = queries.quality_verdicts(spark, data_dir).toArrow()
    assert [row[1:7] for row in to_sorted_tuples(result)] == [
        reference_statistics(doc["text"]) for doc in stored_docs
    ]
    rows_by_id = {row["doc_id"]: row for row in records(result)}
    assert not any(row["kept"] for row in rows_by_id.values() if row["base_failed"])
    labels = [
        label
        for label in read_table_rows(data_dir, "labels")
        if not rows_by_id[label["doc_id"]]["base_failed"]
    ]
    keep_rates = [
        np.mean(
            [
                rows_by_id[label["doc_id"]]["kept"]
                for label in labels
                if label["quality"] == is_good
            ]
        )
        for is_good in (0, 1)
    ]
    assert keep_rates[0] < 0.2 and keep_rates[1] > 0.98
