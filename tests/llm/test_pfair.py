"""Tests that the range-partitioned Pfair schedule matches a sequential reference implementation."""

from hypothesis import given, settings
from hypothesis import strategies as st

from staylens.llm import pfair
from tests.support import to_sorted_tuples


def reference_schedule(quotas, block_counts):
    period_length, schedule = sum(quotas), []
    pending = sorted(
        (
            -(-(block_index + 1) * period_length // quota),
            source,
            block_index,
            block_index * period_length // quota,
        )
        for source, quota in enumerate(quotas)
        for block_index in range(min(quota, block_counts[source]))
    )
    for slot in range(period_length):
        if block := next((block for block in pending if block[-1] <= slot), None):
            pending.remove(block)
            deadline, source, block_index, release = block
            schedule.append((source, block_index, release, deadline, slot))
    assert not pending
    return schedule


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 3) | st.integers(0, 60), st.integers(0, 90)),
        max_size=9,
    ),
    st.integers(1, 30),
)
def test_schedule_is_independent_of_range_size(sources, range_size):
    quotas = [quota for quota, _ in sources]
    block_counts = [count for _, count in sources]
    period = pfair.SchedulePeriod(quotas, block_counts)
    backlog = []
    schedule = []
    for start, end in period.ranges(range_size):
        schedule += period.place(start, end, backlog)
        backlog = period.waiting_after(
            start, end, backlog, period.crowded_out(start, end)
        )
    assert schedule == reference_schedule(quotas, block_counts)


def test_distributed_schedule_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(pfair, "RANGE_BLOCKS", 64)
    quotas = [0, 301, 1, 97, 2, 150, 7]
    block_counts = [5, 301, 1, 40, 9, 150, 7]
    assert to_sorted_tuples(
        pfair.build_schedule(spark, pfair.SchedulePeriod(quotas, block_counts))
    ) == sorted(reference_schedule(quotas, block_counts))
