"""Test shard assignment via virtual slots and versioning of the slot map."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from staylens.llm import queries, sharding
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import records, to_sorted_tuples


@pytest.fixture
def map_path(tmp_path):
    return str(tmp_path / "map")


def shard_bytes(rows, position="position"):
    """Return the size of each shard in bytes, asserting that its positions are contiguous from zero."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row["shard"]].append(row)
    assert all(
        sorted(row[position] for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    return np.array(
        [
            sum(row["size"] for row in rows_by_shard[shard])
            for shard in range(len(rows_by_shard))
        ]
    )


def test_adding_a_shard_moves_about_one_shard_of_data(spark, map_path):
    docs = documents(
        spark, ["a copy" * 30 if i % 3 == 0 else "x" * (i % 500) for i in range(20_000)]
    )
    before, rerun, after = (
        records(
            sharding.assign_shards(docs, map_path, shard_count)
            .toArrow()
            .sort_by("doc_id")
        )
        for shard_count in (10, 10, 11)
    )
    assert all(
        np.ptp(sizes) <= 0.001 * sizes.mean()
        for sizes in map(shard_bytes, (before, after))
    )
    assert [row["shard"] for row in rerun] == [row["shard"] for row in before]
    moved_rows = [
        new
        for old, new in zip(before, after, strict=True)
        if old["shard"] != new["shard"]
    ]
    assert sum(row["size"] for row in moved_rows) < 1.15 * shard_bytes(after).mean()

    first_map = sharding.load_slot_map(spark, map_path, version=1)
    latest_map = sharding.load_slot_map(spark, map_path)
    assert (
        first_map.shard_count,
        latest_map.shard_count,
        latest_map.version,
        after[0]["map_version"],
    ) == (10, 11, 3, 3)
    assert set(latest_map.moved_since(first_map)) == {
        row["virtual_slot"] for row in moved_rows
    }
    with pytest.raises(FileNotFoundError):
        sharding.load_slot_map(spark, map_path, version=4)


def test_rebalance_reassigns_slots_of_removed_shards():
    slot_bytes = np.random.default_rng(1).integers(0, 1000, 4096)
    slot_to_shard = sharding.rebalance(
        np.arange(4096) % 12, slot_bytes, shard_count=7, tolerance=0.001
    )
    sizes = np.bincount(slot_to_shard, slot_bytes)
    assert len(sizes) == 7 and np.ptp(sizes) <= 0.001 * sizes.mean()


def test_shards_are_written_in_position_order(spark, map_path, tmp_path):
    sharding.write_shards(
        sharding.assign_shards(documents(spark, ["text"] * 300), map_path, 3),
        f"{tmp_path}/shards",
    )
    for shard in range(3):
        files = sorted(Path(f"{tmp_path}/shards/shard={shard}").glob("*.parquet"))
        assert [
            position
            for file in files
            for position in pq.read_table(file)["position"].to_pylist()
        ] == list(range(100))


def test_edge_case_rows_get_unique_shard_positions(odd_docs, no_docs, map_path):
    assert to_sorted_tuples(sharding.assign_shards(no_docs, map_path, 3)) == []
    rows = records(sharding.assign_shards(odd_docs, map_path, 3))
    assert Counter(row["size"] for row in rows) == Counter(
        len((row[1] or "").encode()) + 16 for row in EDGE_CASE_ROWS
    )
    assert len(shard_bytes(rows)) == 3 and {row["key"] for row in rows} == {"own"}


def test_sharding_query_produces_forty_balanced_shards(spark, data_dir, stored_docs):
    rows = records(queries.balanced_shards(spark, data_dir).toArrow().sort_by("doc_id"))
    assert [row["text_crc32"] for row in rows] == [
        zlib.crc32((doc["text"] or "").encode()) for doc in stored_docs
    ]
    sizes = shard_bytes(rows, "slot")
    assert len(sizes) == 40 and sizes.max() <= max(
        1.02 * sizes.mean(), *(row["size"] for row in rows)
    )
