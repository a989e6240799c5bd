"""Compute one period of an earliest-deadline-first (EDF) schedule in parallel, with one task per slot range.

The only state a range needs from earlier ranges is its backlog: the sources with a block waiting at its start.
The first pass schedules each range with an empty backlog to find the blocks that overflow it. The driver then
derives the actual backlogs range by range, without iterating over slots, and a second pass assigns the slots. The
result matches a sequential run however the period is split. All arithmetic uses arbitrary-precision integers.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Approximate number of blocks per task. This affects only parallelism, never the resulting schedule.
RANGE_BLOCKS = 1 << 16
# Each range boundary costs one step per source, so the range size scales with the number of sources.
_RANGE_BLOCKS_PER_SOURCE = 8
_COLUMNS = ["source", "turn", "release", "deadline", "slot"]


class SchedulePeriod:
    """A period of ``sum(turns)`` slots. Source ``s`` is allocated ``turns[s]`` and fills the first ``blocks[s]``."""

    def __init__(self, turns: Sequence[int], blocks: Sequence[int]) -> None:
        self.turns = turns
        self.blocks = list(map(min, turns, blocks))
        self.length = sum(turns) or 1

    def release(self, source: int, block: int) -> int:
        """Return the earliest slot in which a block can be scheduled."""
        return block * self.length // self.turns[source]

    def deadline(self, source: int, block: int) -> int:
        """Return the slot before which a block must be scheduled."""
        return -(-(block + 1) * self.length // self.turns[source])

    def ranges(self, size: int) -> list[tuple[int, int]]:
        """Split the slots into ranges of about ``size`` blocks. Ranges get longer as sources are exhausted."""
        starts, slot = [], 0
        while rate := sum(
            turns
            for turns, n, released in zip(self.turns, self.blocks, self._released(slot))
            if released < n
        ):
            starts.append(slot)
            slot += size * self.length // rate
        end = max(
            (
                self.deadline(source, count - 1)
                for source, count in enumerate(self.blocks)
                if count
            ),
            default=0,
        )
        return list(pairwise([*starts, end]))

    def place(
        self, start: int, end: int, waiting: Iterable[int] = ()
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (source, turn, release, deadline, slot) for each block scheduled in a range, given its initial backlog."""
        next_turn = self._released(start)
        for source in waiting:
            next_turn[source] -= 1
        release_queue = sorted(
            (self.release(source, turn), source)
            for source, turn in enumerate(next_turn)
            if turn < self.blocks[source]
        )
        ready_queue, slot = [], start
        while ready_queue or release_queue:
            if not ready_queue:
                slot = max(slot, release_queue[0][0])
            if slot >= end:
                return
            while release_queue and release_queue[0][0] <= slot:
                release, source = heapq.heappop(release_queue)
                heapq.heappush(
                    ready_queue,
                    (self.deadline(source, next_turn[source]), source, release),
                )
            deadline, source, release = heapq.heappop(ready_queue)
            yield source, next_turn[source], release, deadline, slot
            slot += 1
            next_turn[source] += 1
            if next_turn[source] < self.blocks[source]:
                heapq.heappush(
                    release_queue, (self.release(source, next_turn[source]), source)
                )

    def crowded_out(self, start: int, end: int) -> list[int]:
        """Return the sources that overflow a range: those still waiting at its end even with no initial backlog."""
        remaining = [
            after - before
            for before, after in zip(self._released(start), self._released(end))
        ]
        for source, *_ in self.place(start, end):
            remaining[source] -= 1
        return [source for source, count in enumerate(remaining) if count]

    def waiting_after(
        self, start: int, end: int, waiting: Iterable[int], overflow: Iterable[int]
    ) -> list[int]:
        """Return the sources waiting at the end of a range, given those waiting at its start.

        Every block due within the range is scheduled. Spare slots go to the other released blocks in deadline
        order, except those of the ``overflow`` sources, which were released too late to use any spare slot.
        """
        waiting, overflow = set(waiting), set(overflow)
        spare_slots, candidates = end - start, []
        for source, (before, after) in enumerate(
            zip(self._released(start), self._released(end))
        ):
            num_scheduled = before - (source in waiting)
            num_due = min(after, end * self.turns[source] // self.length)
            spare_slots -= max(0, num_due - num_scheduled)
            if num_scheduled <= num_due < after and source not in overflow:
                candidates.append((self.deadline(source, num_due), source))
        return [*overflow, *(source for _, source in sorted(candidates)[spare_slots:])]

    def _released(self, slot: int) -> list[int]:
        """Return the number of blocks per source that are released before ``slot``."""
        return [
            min(count, -(-slot * turns // self.length))
            for turns, count in zip(self.turns, self.blocks)
        ]


def build_schedule(spark: SparkSession, period: SchedulePeriod) -> DataFrame:
    """Return the ``release``, ``deadline`` and ``slot`` for each ``source`` and ``turn`` that has a block."""
    ranges = period.ranges(
        max(RANGE_BLOCKS, _RANGE_BLOCKS_PER_SOURCE * len(period.turns))
    )
    tasks = spark.range(len(ranges), numPartitions=len(ranges) or 1)

    def find_overflow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for range_id in _numbers(batches):
            sources = pa.array(
                [period.crowded_out(*ranges[range_id])], pa.list_(pa.int64())
            )
            yield pa.record_batch({"number": [range_id], "sources": sources})

    overflow = dict(
        tasks.mapInArrow(
            find_overflow, "number bigint, sources array<bigint>"
        ).collect()
    )
    waiting = [[]]
    for range_id, (start, end) in enumerate(ranges):
        waiting.append(
            period.waiting_after(start, end, waiting[range_id], overflow[range_id])
        )

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for range_id in _numbers(batches):
            blocks = period.place(*ranges[range_id], waiting[range_id])
            while rows := list(islice(blocks, RANGE_BLOCKS)):
                yield pa.record_batch(
                    [pa.array(column, pa.int64()) for column in zip(*rows)],
                    names=_COLUMNS,
                )

    return tasks.mapInArrow(
        assign_slots, ", ".join(f"{name} bigint" for name in _COLUMNS)
    )


def _numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[int]:
    return (range_id for batch in batches for range_id in batch["id"].to_pylist())
