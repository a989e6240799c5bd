"""Tests for windowed and daily statistics, using hand-computed cases."""

import statistics as exact
from datetime import timedelta

import pytest

from staylens.jobs.daily_statistics import merge_load, read_daily_statistics
from staylens.operators.audits import compute_scoring_backlog
from staylens.operators.messages import decode_rated
from staylens.operators.statistics import backfill_window_statistics, window_statistics
from staylens.operators.windows import SlidingWindows
from staylens.plans import statistics_sql
from staylens.sources.dataset import load
from staylens.sources.schemas import ENVELOPE_SCHEMA
from tests.support import (
    assert_same_rows,
    at,
    make_envelope,
    make_df,
    rated,
    run_sql,
    to_sorted_tuples,
)


def decoded(spark, *envelopes):
    return decode_rated(make_df(spark, envelopes, ENVELOPE_SCHEMA))


@pytest.mark.parametrize("aggregate", [window_statistics, backfill_window_statistics])
def test_each_record_falls_in_ten_half_open_windows(spark, aggregate):
    rated_df = decoded(
        spark,
        rated(0, 10, "abcd", 5, 100),
        rated(1, 20, "abcdefgh", 3, 300),
        make_envelope(2, b"?", 25),
        rated(3, 300, "abcdef", 1, -50),
    )
    windows = to_sorted_tuples(aggregate(rated_df))
    assert [window[:2] for window in windows] == [
        (at(start), at(start + 300)) for start in range(-270, 301, 30)
    ]
    for window in windows[:10]:
        assert window[2:] == pytest.approx(
            (3, 4, 8, 6, 2.828427, 3, 5, 4, 1.414214, 100, 300, 200, 141.421356)
        )
    assert {window[2:] for window in windows[10:]} == {
        (1, 6, 6, 6, None, 1, 1, 1, None, -50, -50, -50, None)
    }


@pytest.mark.parametrize(("size", "slide"), [(70, 30), (60, 60), (10, 0.75)])
def test_pane_aggregation_matches_window_aggregation_for_any_size_and_slide(
    spark, awkward_dir, size, slide
):
    windows = SlidingWindows(timedelta(seconds=size), timedelta(seconds=slide))
    rated_df = decode_rated(load(spark, awkward_dir, "rating_topic"))
    assert_same_rows(
        backfill_window_statistics(rated_df, windows),
        window_statistics(rated_df, windows),
    )


def test_slide_larger_than_window_size_is_rejected():
    with pytest.raises(ValueError, match="slide"):
        SlidingWindows(timedelta(seconds=10), timedelta(seconds=11))


def test_merged_stddev_is_numerically_stable(spark):
    latencies = [10**12 + offset for offset in (0, 1, 2, 5)]
    rated_df = decoded(
        spark,
        *(rated(i, 20 * i, latency_ms=latency) for i, latency in enumerate(latencies)),
    )
    window = backfill_window_statistics(rated_df).filter("count = 4").first()
    assert window.stddev_time_diff_ms == pytest.approx(exact.stdev(latencies), rel=1e-9)


def test_merge_load_is_idempotent(spark, awkward_dir, tmp_path):
    envelopes_df = load(spark, awkward_dir, "rating_topic")
    table_path = str(tmp_path / "daily")
    for load_number in (2, 0, 2, 1, 0):
        merge_load(
            envelopes_df.filter(f"msg_offset % 3 = {load_number}"),
            f"load-{load_number}",
            table_path,
        )
    assert_same_rows(
        read_daily_statistics(spark, table_path),
        run_sql(awkward_dir, statistics_sql.DAILY_STATISTICS_MERGE),
    )


def test_backlog_counts_review_from_arrival_until_scored(spark):
    rated_df = decoded(
        spark,
        make_envelope(0, None, 0),
        rated(1, 90, latency_ms=60_000),
        rated(2, 31, latency_ms=10**10),
        rated(3, 60, latency_ms=-5),
    )
    assert to_sorted_tuples(compute_scoring_backlog(rated_df)) == [
        (at(0), 1, 10**10 - 31_000),
        (at(30), 2, 10**10 - 1000),
        (at(60), 1, 30_000),
        (at(90), 0, None),
    ]
