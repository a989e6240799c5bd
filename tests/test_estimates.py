"""Tests that approximate aggregates stay within their error bounds, even when the input exceeds sketch capacity."""

import random
from bisect import bisect_left, bisect_right

import pytest

from staylens.plans import statistics, text
from staylens.plans.common_sql import WINDOWED_CTE
from tests import brute_force
from tests.support import rated, run_sql, sample, to_sorted_tuples, write_dataset


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write a synthetic burst whose term, review, latency and series cardinalities far exceed sketch capacity."""
    rng = random.Random(3)

    def generate_review():
        return f"common{int(rng.paretovariate(0.4))} rare{rng.randrange(10**6)}"

    return write_dataset(
        tmp_path_factory.mktemp("crowded"),
        rating_topic=[
            rated(
                n, rng.randrange(90), generate_review(), 5.0, rng.randrange(-50, 10**6)
            )
            for n in range(40_000)
        ],
        metric_samples=[
            sample(n % 60, None, labels=[("id", str(rng.randrange(50_000)))])
            for n in range(40_000)
        ],
    )


@pytest.fixture(params=["data_dir", "awkward_dir", "crowded_dir", "empty_dir"])
def dataset(request):
    return request.getfixturevalue(request.param)


def test_frequent_terms(spark, dataset):
    brute_force.check_frequent_terms(
        text.frequent_terms_stream(spark, dataset), dataset
    )


def test_distinct_reviews(spark, dataset):
    brute_force.check_distinct_reviews(
        statistics.distinct_reviews_stream(spark, dataset), dataset
    )


def test_latency_percentiles(spark, dataset):
    reference_sql = f"""
        WITH {WINDOWED_CTE} SELECT window_start, list(time_diff_ms ORDER BY time_diff_ms) AS latencies
        FROM windowed WHERE time_diff_ms IS NOT NULL GROUP BY ALL"""
    result = to_sorted_tuples(statistics.latency_percentiles(spark, dataset))
    for (start, _, n, *estimates), (expected_start, latencies) in zip(
        result, to_sorted_tuples(run_sql(dataset, reference_sql)), strict=True
    ):
        assert (start, n) == (expected_start, len(latencies))
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            ranks = range(
                bisect_left(latencies, estimate) + 1,
                bisect_right(latencies, estimate) + 1,
            )
            assert any(abs(rank - quantile * n) <= 0.001 * n + 1 for rank in ranks)
