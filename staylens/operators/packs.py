"""Pack samples into one row per series and time chunk.

The metric name and labels make up most of a sample's size. A *pack* stores them once, alongside the
``times`` and ``vals`` arrays, which reduces shuffle size and means labels are sorted only once per pack.

Each task packs and downsamples its own samples before the shuffle, which mitigates skew from hot
series. Spark's partial aggregation could also downsample them, but only by shuffling on series and
step, and a second shuffle would then be needed to regroup each series. This step therefore runs on
Arrow batches.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from datetime import timedelta
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.clock import MICROSECOND, to_micros
from staylens.functions.labels import LABEL_ENTRIES_TYPE, to_label_set, is_finite

# The hash is only an optimisation: as the leading sort key, it resolves nearly every comparison.
SERIES_COLUMNS = ("series_hash", "metric", "job", "instance", "label_set")
# A task compacts its buffer each time it has read this many new bytes.
BUFFER_BYTES = 48 << 20
# Sorted packs need no buffering, and processing them takes many times their size in memory, so they are sliced.
_MAX_SLICE_BYTES = 1 << 20
# Maximum number of samples per pack when not downsampling.
MAX_PACK_SIZE = 4096
# One task merges a hot series in about the time this many tasks take to read a table three times its size.
_READERS_PER_MERGER = 32
# A series with more samples than this in one task's buffer is treated as a potential hot key.
_DENSE_PACK_THRESHOLD = 512

# This byte never occurs in valid UTF-8, so it is a safe delimiter for composite keys.
_KEY_SEPARATOR = b"\xff"
_KEY_COLUMNS = ("chunk", "metric", "job", "instance")

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PackReducer(NamedTuple):
    """A function applied to the merged packs, which it receives in time order, and its output schema."""

    apply: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]]
    schema: str


IDENTITY_REDUCER = PackReducer(iter, "times array<timestamp>, vals array<double>")


def pack_samples(
    samples: DataFrame,
    step: timedelta = MICROSECOND,
    buffer_bytes: int = BUFFER_BYTES,
    salts: int | None = None,
    reduction: PackReducer = IDENTITY_REDUCER,
) -> DataFrame:
    """Pack samples by series and ``chunk``, an integer column that the caller must add.

    Keeps the latest finite sample in each ``step`` (an interval ending at a multiple of ``step``), breaking
    ties by greatest value. This yields one pack per series and chunk, bounded in size by the steps in a chunk.
    The output columns are ``SERIES_COLUMNS``, ``chunk``, ``times`` in ascending order and the matching ``vals``.

    Without a ``step``, a dense series is split into non-overlapping packs of up to ``MAX_PACK_SIZE`` samples.
    Each task can then only deduplicate its own rows, so on a large cluster the packs of a hot series are
    salted and first merged in ``salts`` separate tasks.
    """
    if salts is None:
        cores = samples.sparkSession.sparkContext.defaultParallelism
        salts = cores // _READERS_PER_MERGER if step == MICROSECOND else 1
    packs = pack_within_partitions(samples, step, buffer_bytes)
    if salts > 1:
        salt = F.when(
            F.size("times") > _DENSE_PACK_THRESHOLD, F.spark_partition_id() % salts
        )
        packs = merge(packs, step, buffer_bytes, salt)
    return merge(packs, step, buffer_bytes, reduction=reduction)


def pack_within_partitions(
    samples: DataFrame, step: timedelta = MICROSECOND, buffer_bytes: int = BUFFER_BYTES
) -> DataFrame:
    """Run the map-side stage of :func:`pack_samples`. Packs of the same series and chunk may still overlap."""
    keyed_samples = samples.filter(is_finite("val")).select(
        _key(F.map_keys("labels"), F.map_values("labels")),
        F.col("ts").alias("times"),
        F.col("val").alias("vals"),
    )
    return _add_series_hash(
        _merge_partition_packs(
            keyed_samples, step, buffer_bytes, False, IDENTITY_REDUCER
        ),
        to_label_set("entries"),
    )


def merge(
    packs: DataFrame,
    step: timedelta = MICROSECOND,
    buffer_bytes: int = BUFFER_BYTES,
    salt: Column | int = 0,
    reduction: PackReducer = IDENTITY_REDUCER,
) -> DataFrame:
    """Merge all packs with the same series, chunk and ``salt``, streaming them through each task in time order."""
    key = _key(F.col("label_set.key"), F.col("label_set.value"))
    sorted_packs = (
        packs.select(key, "times", "vals", F.lit(salt).alias("salt"))
        .repartition("key", "salt")
        .withColumn("hash", F.xxhash64("key"))
        .sortWithinPartitions("hash", "key", F.col("times")[0])
        .drop("hash", "salt")
    )
    return _add_series_hash(
        _merge_partition_packs(sorted_packs, step, buffer_bytes, True, reduction),
        F.col("entries"),
    )


def unpack_samples(packs: DataFrame) -> DataFrame:
    """Explode packs into one row per sample, replacing the arrays with ``ts``, ``val`` and the pack's ``next_ts``."""
    next_times = F.slice("times", 2, F.size("times"))
    points = F.arrays_zip("times", "vals", next_times)
    return packs.select("*", F.inline_outer(points).alias("ts", "val", "next_ts")).drop(
        "times", "vals"
    )


def _key(label_names: Column, label_values: Column) -> Column:
    """Encode the series and chunk as one binary key, which is far cheaper to convert to Arrow than a map."""
    separator = F.lit(_KEY_SEPARATOR).cast("string")
    key_fields = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in _KEY_COLUMNS
    )
    joined_values = F.call_function("array_join", label_values, separator, F.lit(""))
    return (
        F.call_function("concat_ws", separator, *key_fields, label_names, joined_values)
        .cast("binary")
        .alias("key")
    )


def _merge_partition_packs(
    keyed_df: DataFrame,
    step: timedelta,
    buffer_bytes: int,
    is_sorted: bool,
    reduction: PackReducer,
) -> DataFrame:
    """Merge the rows within each partition and decode their keys back into columns."""
    step_micros = to_micros(step)
    reduce_fn = reduction.apply
    packs = keyed_df.mapInArrow(
        lambda batches: map(
            _split_keys,
            reduce_fn(_merge_batches(batches, step_micros, buffer_bytes, is_sorted)),
        ),
        f"parts array<string>, {reduction.schema}",
    )
    parts = F.col("parts")
    label_start = len(_KEY_COLUMNS) + 1
    label_count = ((F.size(parts) - len(_KEY_COLUMNS)) / 2).cast("int")
    entries = F.arrays_zip(
        F.slice(parts, label_start, label_count),
        F.slice(parts, label_start + label_count, label_count),
    )
    key_fields = {name: parts[index] for index, name in enumerate(_KEY_COLUMNS)}
    return packs.withColumns(
        {**key_fields, "entries": entries.cast(LABEL_ENTRIES_TYPE)}
    )


def _add_series_hash(packs: DataFrame, label_set: Column) -> DataFrame:
    value_columns = packs.drop("parts", "entries", *_KEY_COLUMNS).columns
    return packs.withColumn("label_set", label_set).select(
        F.xxhash64(*SERIES_COLUMNS[1:]).alias(SERIES_COLUMNS[0]),
        *SERIES_COLUMNS[1:],
        F.col("chunk").cast("long"),
        *value_columns,
    )


def _merge_batches(
    batches: Iterable[pa.RecordBatch],
    step_micros: int,
    buffer_bytes: int,
    is_sorted: bool,
) -> Iterator[pa.RecordBatch]:
    """Merge rows with the same key as far as the buffer allows. Sorted input is always fully merged."""
    min_bytes = min(buffer_bytes, _MAX_SLICE_BYTES) if is_sorted else buffer_bytes
    buffer = []
    new_bytes = 0
    threshold_bytes = min_bytes
    for batch in filter(len, _slice_batches(batches) if is_sorted else batches):
        buffer.append(_to_packs(batch))
        new_bytes += batch.nbytes
        if new_bytes >= threshold_bytes:
            packs = _downsample_packs(pa.Table.from_batches(buffer), step_micros)
            if packs.nbytes >= min_bytes // 4:
                flush_count = (
                    _count_finalised_packs(packs, buffer[-1]["times"][-1][0])
                    if is_sorted
                    else len(packs)
                )
                yield packs[:flush_count]
                packs = packs[flush_count:]
            # Scale the threshold so that the pending packs of a hot series are not re-sorted for every small slice.
            buffer = [packs]
            new_bytes = 0
            threshold_bytes = min(buffer_bytes, max(min_bytes, packs.nbytes))
    if any(map(len, buffer)):
        yield _downsample_packs(pa.Table.from_batches(buffer), step_micros)


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``_MAX_SLICE_BYTES`` (or a single row), preserving row order."""
    for batch in batches:
        if batch.nbytes > _MAX_SLICE_BYTES and (midpoint := len(batch) // 2):
            yield from _slice_batches([batch[:midpoint], batch[midpoint:]])
        else:
            yield batch


def _count_finalised_packs(packs: pa.RecordBatch, watermark: pa.Scalar) -> int:
    """Count the packs that can no longer change, given that later rows of the last key start at or after ``watermark``."""
    end_times = packs["times"].values.take(packs["times"].offsets.to_numpy()[1:] - 1)
    return pc.and_(
        pc.equal(packs["key"], packs["key"][-1]), pc.greater_equal(end_times, watermark)
    ).false_count


def _to_packs(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Normalise a batch to the pack schema, wrapping individual samples as single-element packs."""
    keys, times, vals = batch.columns
    if not pa.types.is_list(times.type):
        return _build_record_batch(keys, np.arange(len(batch) + 1), times, vals)
    return _build_record_batch(
        keys, times.offsets.to_numpy(), times.values, vals.values
    )


def _downsample_packs(packs: pa.Table, step_micros: int) -> pa.RecordBatch:
    """Merge packs by key and keep one sample per step. Keys are returned in order of first appearance."""
    keys = packs["key"].dictionary_encode().combine_chunks()
    key_ids = np.repeat(
        keys.indices.to_numpy(), pc.list_value_length(packs["times"]).to_numpy()
    )
    times = pc.list_flatten(packs["times"]).to_numpy().view(np.int64)
    order = np.lexsort((times, key_ids))
    key_ids = key_ids[order]
    times = times[order]
    vals = pc.list_flatten(packs["vals"]).to_numpy()[order]

    unique_indices = np.flatnonzero(
        np.r_[True, (np.diff(key_ids) != 0) | (np.diff(times) != 0)]
    )
    key_ids = key_ids[unique_indices]
    times = times[unique_indices]
    vals = np.maximum.reduceat(vals, unique_indices)

    is_last_in_step = np.r_[
        (np.diff(key_ids) != 0) | (np.diff(-times // step_micros) != 0), True
    ]
    key_ids = key_ids[is_last_in_step]
    times = times[is_last_in_step]
    vals = vals[is_last_in_step]
    pack_starts = np.searchsorted(key_ids, np.arange(len(keys.dictionary)))
    if step_micros == 1:
        pack_starts = np.flatnonzero(
            (np.arange(len(key_ids)) - pack_starts[key_ids]) % MAX_PACK_SIZE == 0
        )
    return _build_record_batch(
        keys.dictionary.take(key_ids[pack_starts]),
        np.r_[pack_starts, len(key_ids)],
        pa.array(times),
        pa.array(vals),
    )


def _build_record_batch(
    keys: pa.Array, offsets: np.ndarray, times: pa.Array, vals: pa.Array
) -> pa.RecordBatch:
    list_offsets = pa.array(offsets, pa.int32())
    return pa.record_batch(
        {
            "key": keys.cast(pa.binary()),
            "times": pa.ListArray.from_arrays(
                list_offsets, times.cast(pa.timestamp("us", "UTC"))
            ),
            "vals": pa.ListArray.from_arrays(list_offsets, vals),
        }
    )


def _split_keys(packs: pa.RecordBatch) -> pa.RecordBatch:
    return packs.set_column(
        0,
        "parts",
        pc.split_pattern(packs["key"], _KEY_SEPARATOR).view(pa.list_(pa.string())),
    )
