"""Vectorized sampling from the subword segmentation lattice, using forward filtering and backward sampling.

No piece crosses from a word into the following space, so a text's lattice is a chain of small lattices, one
per *span* (a run of spaces and the word after it). The forward pass runs once per distinct span in a
batch. Each occurrence then samples its own path backwards.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from staylens.llm.buffers import (
    GOLDEN_RATIO_64,
    SPACE_BYTE,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    ragged_indices,
    mix64,
)

# Longer spans are split at character boundaries, because the passes iterate once per byte of the longest span.
MAX_SPAN_BYTES = 1024


class Vocabulary(NamedTuple):
    """A subword vocabulary stored as flat arrays.

    Piece ``i`` is ``data[offsets[i]:offsets[i + 1]]``. Its longest proper suffix that is also a piece is
    ``shorter[i]``, or -1 if there is none. Pieces are also indexed in a reversed trie: edge ``e``, encoded as
    ``256 * node + byte``, leads to node ``e + 1`` and completes piece ``piece_at[e]`` (-1 if none).
    """

    data: np.ndarray
    offsets: np.ndarray
    log_probabilities: np.ndarray
    shorter: np.ndarray
    byte_pieces: np.ndarray
    edges: np.ndarray
    piece_at: np.ndarray


class SegmentationSampler:
    """Samples a segmentation with probability proportional to the product of its piece probabilities ** ``alpha``."""

    def __init__(self, vocab: Vocabulary, alpha: float) -> None:
        self._lexicon = vocab
        self._edges = pd.Index(vocab.edges)
        self._sizes = np.diff(vocab.offsets)
        self._scores = alpha * vocab.log_probabilities

    def sample(self, texts: pa.Array, seeds: np.ndarray) -> pa.Array:
        """Sample piece ids for each text with a prefix space added. Each result depends only on its text and seed."""
        data, offsets = flatten_bytes(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], SPACE_BYTE)
        offsets = offsets + sizes_to_offsets(is_nonempty)
        bounds = _find_span_bounds(data, offsets)
        spans = to_binary_array(data, bounds).dictionary_encode()
        longest, forward, end_nodes = self._filter_forward(
            *flatten_bytes(spans.dictionary)
        )

        # Each random draw is determined by the text's seed and the byte offset at which the piece ends.
        text_ids = np.searchsorted(offsets, bounds[:-1], "right") - 1
        rng_streams = (
            seeds.view(np.uint64)[text_ids]
            - offsets[text_ids].view(np.uint64) * GOLDEN_RATIO_64
        )
        piece_by_start = np.full(len(data), -1, np.int32)
        nodes = end_nodes[spans.indices.to_numpy()]
        positions = bounds[1:]
        while len(nodes):
            draws = (
                mix64(rng_streams + positions.view(np.uint64) * GOLDEN_RATIO_64) >> 11
            ) * 2.0**-53
            pieces = self._draw_last_pieces(longest, forward, nodes, draws)
            nodes = nodes - self._sizes[pieces]
            positions = positions - self._sizes[pieces]
            piece_by_start[positions] = pieces
            active = np.flatnonzero(longest[nodes] >= 0)
            nodes = nodes[active]
            positions = positions[active]
            rng_streams = rng_streams[active]
        starts = np.flatnonzero(piece_by_start >= 0)
        return to_list_array(piece_by_start[starts], np.searchsorted(starts, offsets))

    def _filter_forward(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the longest piece ending at each node, each node's forward log weight, and each span's end node.

        A span has one node before its first byte, where no piece ends, and one after each byte.
        """
        longest = np.insert(self._longest_pieces(data, offsets), offsets[:-1], -1)
        sizes = np.diff(offsets)
        start_nodes = offsets[:-1] + np.arange(len(sizes))
        forward = np.zeros(len(longest))
        spans = np.arange(len(sizes))
        for position in range(1, sizes.max(initial=0) + 1):
            spans = spans[sizes[spans] >= position]
            nodes = start_nodes[spans] + position
            pieces = longest[nodes]
            forward[nodes] = self._weight_through(forward, nodes, pieces)
            while len(active := np.flatnonzero(self._lexicon.shorter[pieces] >= 0)):
                nodes = nodes[active]
                pieces = self._lexicon.shorter[pieces[active]]
                forward[nodes] = np.logaddexp(
                    forward[nodes], self._weight_through(forward, nodes, pieces)
                )
        return longest, forward, start_nodes + sizes

    def _weight_through(
        self, forward: np.ndarray, nodes: np.ndarray, pieces: np.ndarray
    ) -> np.ndarray:
        """Return the log weight of all paths that reach each node via the given piece."""
        return forward[nodes - self._sizes[pieces]] + self._scores[pieces]

    def _longest_pieces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest piece ending at each byte of the spans, falling back to the single-byte piece."""
        longest = self._lexicon.byte_pieces[data]
        ends = np.arange(len(data))
        offset_in_span = ragged_indices(np.diff(offsets))[1]
        edges, depth = np.full(len(data), -1), 0
        while len(ends):
            edges = self._edges.get_indexer(256 * (edges + 1) + data[ends - depth])
            matches = np.flatnonzero(
                (edges >= 0) & (self._lexicon.piece_at[edges] >= 0)
            )
            longest[ends[matches]] = self._lexicon.piece_at[edges[matches]]
            depth += 1
            active = np.flatnonzero((edges >= 0) & (offset_in_span[ends] >= depth))
            ends, edges = ends[active], edges[active]
        return longest

    def _draw_last_pieces(
        self,
        longest: np.ndarray,
        forward: np.ndarray,
        nodes: np.ndarray,
        draws: np.ndarray,
    ) -> np.ndarray:
        """Sample a piece ending at each node by inverse transform sampling, trying the longest piece first."""
        sampled = longest[nodes]
        active = np.arange(len(nodes))
        pieces = sampled.copy()
        while len(active):
            draws = draws - np.exp(
                self._weight_through(forward, nodes, pieces) - forward[nodes]
            )
            pieces = self._lexicon.shorter[pieces]
            remaining = np.flatnonzero((draws >= 0) & (pieces >= 0))
            active = active[remaining]
            nodes = nodes[remaining]
            draws = draws[remaining]
            pieces = pieces[remaining]
            sampled[active] = pieces
        return sampled


def decode_pieces(vocab: Vocabulary, piece_ids: pa.Array) -> pa.Array:
    """Decode each list of piece ids to bytes and strip the prefix space. Null and unknown ids are skipped."""
    ids = piece_ids.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocab.shorter)))
    data, offsets = flatten_bytes(
        to_binary_array(vocab.data, vocab.offsets).take(valid_ids)
    )
    texts = to_binary_array(
        data,
        offsets[
            sizes_to_offsets(pc.list_value_length(piece_ids).fill_null(0).to_numpy())
        ],
    )
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )


def _find_span_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == SPACE_BYTE) & (data[:-1] != SPACE_BYTE)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    span_ids, split_indices = ragged_indices((np.diff(bounds) - 1) // MAX_SPAN_BYTES)
    split_points = bounds[span_ids] + (split_indices + 1) * MAX_SPAN_BYTES
    # Back up to a character boundary: UTF-8 has at most three continuation bytes, each of the form 10xxxxxx.
    for _ in range(3):
        split_points -= data[split_points] >> 6 == 2
    return np.insert(bounds, span_ids + 1, split_points)
