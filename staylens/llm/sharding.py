"""Size-balanced sharding using a fixed set of virtual slots.

A row's virtual slot depends only on its key and never changes. A small, versioned map assigns each virtual
slot to a shard. When shard sizes become skewed or the shard count changes, the map is rebalanced, and only
the rows in reassigned slots have to move.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.frames import pack_rows, unpack_rows
from staylens.sources.commits import Commit, CommitFolder, CommitMetadata

VIRTUAL_SLOTS = 8192
# Size of a record excluding its text.
RECORD_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class SlotMap:
    """One version of the mapping from virtual slots to shards."""

    version: int
    shard_count: int
    shard_of: tuple[int, ...]

    def moved_since(self, previous: SlotMap) -> list[int]:
        """Return the virtual slots assigned to a different shard than in ``previous``."""
        return np.flatnonzero(np.not_equal(self.shard_of, previous.shard_of)).tolist()


def load_slot_map(
    spark: SparkSession, path: str, version: int | None = None
) -> SlotMap:
    """Load a version of the slot map stored at ``path``, by default the latest."""
    folder = CommitFolder(spark, path)
    latest = folder.latest()
    if (
        latest is None
        or not 1 <= (latest.number if version is None else version) <= latest.number
    ):
        raise FileNotFoundError(f"there is no such slot map at {path}")
    return _slot_map_from_commit(latest if version is None else folder.read(version))


def assign_shards(
    docs: DataFrame,
    map_path: str,
    shard_count: int,
    tolerance: float = 0.001,
    virtual_slots: int = VIRTUAL_SLOTS,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add each row's ``size``, ``virtual_slot``, ``shard``, contiguous ``position`` in the shard, and ``map_version``.

    The latest map at ``map_path`` is rebalanced for these rows and committed as the next version.
    ``virtual_slots`` applies only when creating the first map. Shard sizes differ by at most ``tolerance``
    times their mean, or are otherwise as close as single-slot moves allow.

    A row's size is the UTF-8 byte length of its text (0 if null) plus ``RECORD_OVERHEAD_BYTES``. Rows with
    the same key share a shard but get distinct positions, and rows with a null key are hashed by their text.
    Existing columns with the output names are replaced.
    """
    if shard_count < 1 or virtual_slots < 1:
        raise ValueError("shard_count and virtual_slots must be positive")
    folder = CommitFolder(docs.sparkSession, map_path)
    if latest := folder.latest():
        virtual_slots = len(_slot_map_from_commit(latest).shard_of)
    packed = pack_rows(
        docs,
        key=F.col(key_col),
        size=F.zeroifnull(F.octet_length(text_col)).cast("bigint")
        + RECORD_OVERHEAD_BYTES,
        digest=F.xxhash64(text_col),
        virtual_slot=virtual_slot(key_col, text_col, virtual_slots),
    )
    slot_stats = np.zeros((virtual_slots, 2), np.int64)
    for slot, *stats in (
        packed.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()
    ):
        slot_stats[slot] = stats

    def update_slot_map(_staging_path: str, previous: Commit | None) -> CommitMetadata:
        slot_to_shard = (
            np.array(_slot_map_from_commit(previous).shard_of)
            if previous
            else np.full(virtual_slots, shard_count)
        )
        rebalanced = rebalance(slot_to_shard, slot_stats[:, 0], shard_count, tolerance)
        return {"shard_count": shard_count, "shard_of": rebalanced.tolist()}

    slot_map = _slot_map_from_commit(folder.commit(update_slot_map))
    slot_offsets = F.broadcast(
        docs.sparkSession.createDataFrame(
            _compute_slot_offsets(slot_map, slot_stats[:, 1])
        )
    )
    position_in_slot = (
        F.row_number().over(Window.partitionBy("virtual_slot").orderBy("key", "digest"))
        - 1
    )
    output_cols = {
        "position": F.col("first_position") + position_in_slot,
        "map_version": F.lit(slot_map.version),
    }
    assigned = packed.join(slot_offsets, "virtual_slot").withColumns(output_cols)
    return unpack_rows(assigned, "size", "virtual_slot", "shard", *output_cols)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory, partitioned by shard and sorted by position."""
    assigned.orderBy("shard", "position").write.partitionBy("shard").parquet(path)


def virtual_slot(
    key_col: str, text_col: str, virtual_slots: int = VIRTUAL_SLOTS
) -> Column:
    """Hash a row to a virtual slot by its key, or by its text if the key is null."""
    row_hash = F.when(F.isnull(key_col), F.xxhash64(text_col)).otherwise(
        F.xxhash64(key_col)
    )
    return F.pmod(row_hash, F.lit(virtual_slots)).cast("int")


def rebalance(
    slot_to_shard: np.ndarray,
    slot_bytes: np.ndarray,
    shard_count: int,
    tolerance: float,
) -> np.ndarray:
    """Return a rebalanced copy of the slot-to-shard mapping, moving few slots.

    Slots without a valid shard are assigned to the smallest shard, largest slot first. Then, while the skew
    exceeds ``tolerance``, the largest shard with a movable slot gives the smallest shard the slot that best
    balances the two.
    """
    slot_to_shard, unassigned = slot_to_shard.copy(), np.flatnonzero(
        slot_to_shard >= shard_count
    )
    shard_bytes = np.bincount(slot_to_shard, slot_bytes, shard_count)[:shard_count]
    for slot in unassigned[np.argsort(-slot_bytes[unassigned], kind="stable")]:
        # Assign empty slots round-robin so that future rows are spread evenly.
        slot_to_shard[slot] = (
            shard_bytes.argmin() if slot_bytes[slot] else slot % shard_count
        )
        shard_bytes[slot_to_shard[slot]] += slot_bytes[slot]
    while True:
        gaps = shard_bytes[slot_to_shard] - shard_bytes.min()
        movable = np.flatnonzero(
            (gaps > tolerance * shard_bytes.mean())
            & (slot_bytes > 0)
            & (slot_bytes < gaps)
        )
        if not len(movable):
            return slot_to_shard
        movable = movable[gaps[movable] == gaps[movable].max()]
        # Target the mean shard size so that the slot does not have to move again.
        target_bytes = min(shard_bytes.mean() - shard_bytes.min(), gaps[movable[0]] / 2)
        slot = movable[np.abs(slot_bytes[movable] - target_bytes).argmin()]
        smallest_shard = shard_bytes.argmin()
        shard_bytes[[slot_to_shard[slot], smallest_shard]] += (
            -slot_bytes[slot],
            slot_bytes[slot],
        )
        slot_to_shard[slot] = smallest_shard


def _compute_slot_offsets(slot_map: SlotMap, row_counts: np.ndarray) -> pa.Table:
    """Compute each virtual slot's starting row offset within its shard."""
    slots = np.argsort(slot_map.shard_of, kind="stable").astype(np.int32)
    shards = np.array(slot_map.shard_of, np.int32)[slots]
    global_offsets = np.cumsum(row_counts[slots]) - row_counts[slots]
    first_position = global_offsets - global_offsets[np.searchsorted(shards, shards)]
    return pa.table(
        {"virtual_slot": slots, "shard": shards, "first_position": first_position}
    )


def _slot_map_from_commit(commit: Commit) -> SlotMap:
    return SlotMap(
        commit.number, commit.notes["shard_count"], tuple(commit.notes["shard_of"])
    )
