"""A compressed FM-index over one shard's words, with vectorized batch search."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from staylens.llm.buffers import sizes_to_offsets

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start index of every suffix, sorted by at least its first ``depth`` symbols.

    Generalizes prefix doubling: each pass sorts by as many ranks from the previous pass as fit into 64 bits.
    """
    ranks, prefix_len = symbols.astype(np.uint64), 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 8)
        keys = ranks.copy()
        for offset in range(prefix_len, prefix_len * (64 // rank_bits), prefix_len):
            keys <<= rank_bits
            keys[:-offset] |= ranks[offset:]
        order = np.argsort(keys)
        prefix_len = prefix_len * (64 // rank_bits)
        if prefix_len >= depth:
            return order
        keys = keys[order]
        ranks[order] = sizes_to_offsets(keys[1:] != keys[:-1])


def huffman_code_lengths(counts: np.ndarray) -> np.ndarray:
    """Return Huffman code lengths in descending order, given positive counts in ascending order.

    All nodes whose weight is at most the sum of the two smallest weights can be merged pairwise in one step.
    """
    weights = counts
    nodes = np.arange(len(counts))
    num_nodes = len(counts)
    merges = []
    while len(nodes) > 1:
        num_pairs = np.searchsorted(weights, weights[0] + weights[1], "right") // 2
        parents = num_nodes + np.arange(num_pairs)
        num_nodes = num_nodes + num_pairs
        merges.append((nodes[: 2 * num_pairs], parents))
        weights = np.concatenate(
            [
                weights[2 * num_pairs :],
                weights[: 2 * num_pairs].reshape(-1, 2).sum(axis=1),
            ]
        )
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        nodes = np.concatenate([nodes[2 * num_pairs :], parents])[order]
    depths = np.zeros(num_nodes, np.uint8)
    for children, parents in reversed(merges):
        depths[children] = np.repeat(depths[parents] + 1, 2)
    return np.sort(depths[: len(counts)])[::-1].copy()


class WaveletTree:
    """A Huffman-shaped wavelet tree that stores a sequence within one bit per symbol of its entropy.

    Each level is one bit vector that concatenates its nodes. Codes are assigned so that a level's leaves
    come last and can be truncated. Symbols must be numbered in ascending order of frequency;
    the leaves are then in symbol order and need no offset table.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        counts = np.bincount(symbols)
        self._lengths = huffman_code_lengths(counts)
        self._codes = np.zeros(len(counts), np.int64)
        self._levels = []
        # Number of distinct symbols present at each level.
        symbols_per_level = [
            np.count_nonzero(self._lengths > level)
            for level in range(self._lengths[0] + 1)
        ]
        internal_nodes = np.zeros(1, np.int64)
        for level, (num_current, num_next) in enumerate(pairwise(symbols_per_level)):
            nodes = np.concatenate([internal_nodes, internal_nodes | 1 << level])
            internal_nodes, self._codes[num_next:num_current] = np.split(
                nodes, [len(nodes) - (num_current - num_next)]
            )
        self._codes = _downcast(self._codes)

        codes = self._codes[symbols]
        leaf_starts = sizes_to_offsets(counts)
        for level, num_next in enumerate(symbols_per_level[1:]):
            is_set = (codes >> level & 1).astype(bool)
            bits = np.packbits(
                np.pad(is_set, (0, 64 - len(is_set) % 64)), bitorder="little"
            ).view("<u8")
            block_ranks = sizes_to_offsets(np.bitwise_count(bits))
            self._levels.append(
                (bits, _downcast(block_ranks), len(codes) - block_ranks[-1])
            )
            codes = np.concatenate([codes.compress(~is_set), codes.compress(is_set)])[
                : leaf_starts[num_next]
            ]

    @property
    def bit_count(self) -> int:
        """The total size of the bit vectors, in bits."""
        return 64 * sum(len(bits) for bits, _, _ in self._levels)

    def last_to_first(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Apply the LF mapping: the count of all smaller symbols plus the count of equal symbols before the row."""
        lengths = self._lengths[symbols]
        order = np.argsort(lengths, kind="stable")
        codes = self._codes[symbols[order]].astype(np.int64)
        positions = rows.take(order, axis=-1)
        done_counts = np.cumsum(np.bincount(lengths))[:-1].tolist()
        for level, (num_done, (bits, block_ranks, zeros)) in enumerate(
            zip(done_counts, self._levels, strict=False)
        ):
            active = positions[..., num_done:]
            block = active >> 6
            ones = block_ranks.take(block) + np.bitwise_count(
                bits.take(block) & _LOW_BIT_MASKS.take(active & 63)
            )
            ones = ones.astype(np.int64)
            active -= ones
            active += (zeros + ones - active) * (codes[num_done:] >> level & 1)
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return positions.take(inverse_order, axis=-1)


class RangeMinimumQuery:
    """Answers range minimum queries using a bottom-up segment tree of pairwise minima."""

    def __init__(self, values: np.ndarray) -> None:
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def any_below(
        self, low: np.ndarray, high: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return, for each query, whether ``values[low:high]`` contains a value less than its bound."""
        found = np.zeros(len(low), bool)
        query_ids = np.arange(len(low))
        is_pending = low < high
        for level in self._levels:
            query_ids = query_ids[is_pending]
            low = low[is_pending]
            high = high[is_pending]
            if not len(query_ids):
                break
            found[query_ids] = is_below = (
                np.minimum(level[low], level[high - 1]) < bounds[query_ids]
            )
            low, high = (low + 1) >> 1, high >> 1
            is_pending = (low < high) & ~is_below
        return found


class FmIndex:
    """The Burrows-Wheeler transform of a set of passages, stored in a wavelet tree.

    ``symbols`` holds the positive codes of the passages' words, and ``sizes`` the word count of each passage.
    ``positions`` gives the corpus order of the words, so that a search can be restricted to earlier matches.
    The text is not stored, and the positions replace the suffix array.
    """

    def __init__(
        self, symbols: np.ndarray, positions: np.ndarray, sizes: np.ndarray
    ) -> None:
        ends = np.cumsum(sizes)
        text = np.insert(symbols, ends, 0)
        counts = np.bincount(text)
        symbols_by_frequency = np.argsort(counts, kind="stable")[
            np.count_nonzero(counts == 0) :
        ]
        self._numbers = np.zeros(
            len(counts), np.min_scalar_type(len(symbols_by_frequency))
        )
        self._numbers[symbols_by_frequency] = np.arange(len(symbols_by_frequency))
        text = self._numbers[text]
        suffix_array = build_suffix_array(text, int(sizes.max()))
        self._rows = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._stamps = RangeMinimumQuery(
            _downcast(np.insert(positions, ends, 0))[suffix_array]
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """For each non-empty ``symbols[start:stop]``, return the length of its longest suffix that also occurs earlier.

        Backward search narrows the row range one word at a time, until no match in it starts earlier in the corpus.
        Every symbol must occur in the index.
        """
        lengths = np.zeros(len(stops), np.int64)
        active = np.arange(len(stops))
        rows = np.repeat([[0], [self._rows]], len(stops), axis=1)
        cursors = stops - 1
        while len(active):
            rows = self._transform.last_to_first(self._numbers[symbols[cursors]], rows)
            matched = self._stamps.any_below(rows[0], rows[1], positions[cursors])
            lengths[active] += matched
            can_extend = matched & (cursors > starts[active])
            active = active[can_extend]
            rows = rows.compress(can_extend, axis=1)
            cursors = cursors[can_extend] - 1
        return lengths


def _downcast(values: np.ndarray) -> np.ndarray:
    """Cast non-negative values to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(values.max()))
