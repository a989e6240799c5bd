"""Shared helpers for vectorized processing of Arrow batches as flat arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Temporary arrays are many times larger than the input text, so batches are processed in chunks of this size.
CHUNK_BYTES = 1 << 20
SPACE_BYTE = 0x20
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _HASH_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _HASH_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within that segment, given the segment sizes."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive slices whose total size, excluding the last item, is below ``limit``."""
    slice_starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    return [slice(*bounds) for bounds in pairwise([*slice_starts, len(sizes)])]


def chunk_texts(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of roughly ``max_bytes`` each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``batch_size``. Only the last batch may be smaller, and none is empty."""
    buffered, num_buffered_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        num_buffered_rows += batch.num_rows
        while num_buffered_rows >= batch_size:
            combined = pa.concat_batches(buffered)
            yield combined[:batch_size]
            buffered = [combined[batch_size:]]
            num_buffered_rows = num_buffered_rows - batch_size
    if num_buffered_rows:
        yield pa.concat_batches(buffered)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of :func:`flatten_bytes`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and each one's parent list index. Null lists are treated as empty."""
    return lists.flatten(), np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class TokenizedTexts(NamedTuple):
    """A batch of texts split into words on ASCII whitespace (space, and tab through carriage return).

    ``data`` holds every word followed by one space. Word ``i`` starts at byte ``starts[i]``, and text
    ``t`` at word ``firsts[t]``. Both arrays have an extra final entry holding the end offset.
    """

    data: np.ndarray
    starts: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts into words. Null texts have no words."""
        empty = pa.scalar(b"", pa.large_binary())
        space = pa.scalar(b" ", pa.large_binary())
        space_terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(b""), empty, space
        )
        data, offsets = flatten_bytes(space_terminated)
        is_whitespace = (data == SPACE_BYTE) | ((data >= 0x09) & (data <= 0x0D))
        is_word_end = is_whitespace & ~np.roll(is_whitespace, 1)
        keep_mask = is_word_end | ~is_whitespace
        data = data[keep_mask]
        word_ends = np.flatnonzero(is_word_end[keep_mask])
        data[word_ends] = SPACE_BYTE
        return cls(
            data,
            np.concatenate([[0], word_ends + 1]),
            np.searchsorted(np.flatnonzero(is_word_end), offsets),
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.firsts)

    def array(self) -> pa.Array:
        """Return the words as a binary array, each with its trailing space."""
        return to_binary_array(self.data, self.starts)

    def joined(self, word_indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Concatenate the selected words into texts delimited by ``offsets``. Words keep their trailing spaces."""
        data, starts = flatten_bytes(self.array().take(word_indices))
        return to_binary_array(data, starts[offsets]).cast(pa.binary())

    def phrases(self, start_indices: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Return phrases of ``sizes`` consecutive words, beginning at the words in ``start_indices``."""
        phrase_ids, positions = ragged_indices(sizes)
        return self.joined(
            start_indices[phrase_ids] + positions, sizes_to_offsets(sizes)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed over 8-byte blocks."""
        byte_windows = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=(1,),
        )
        starts = self.starts[:-1]
        sizes = np.diff(self.starts)
        hashes = mix64(byte_windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        long_word_indices = np.flatnonzero(sizes > 8)
        segment_ids, block_indices = ragged_indices((sizes[long_word_indices] - 1) >> 3)
        word_indices = long_word_indices[segment_ids]
        byte_offsets = 8 * (block_indices + 1)
        tail_blocks = (
            byte_windows[starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_indices] - byte_offsets, 8)]
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(tail_blocks + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64),
        )
        return hashes
