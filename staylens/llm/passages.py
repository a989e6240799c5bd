"""Content-defined chunking of texts into passages, and duplicate detection within a shard.

The anchor (minimizer) of a window of words is the minimum hash of its shorter word n-grams, so identical windows
have the same anchor. A passage is a run of consecutive windows that share an anchor. Partitioning passages by
anchor therefore co-locates all occurrences of a window, so no text has to be sent to any other shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staylens.llm.buffers import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    sizes_to_offsets,
    ragged_indices,
    rebatch,
    find_run_starts,
    mix64,
)
from staylens.llm.fm_index import FmIndex

# A row covers words ``start`` to ``stop`` of a document. Null ``words`` marks it as resolved: a confirmed duplicate.
PASSAGE_SCHEMA = (
    "key bigint, doc bigint, digest bigint, start int, stop int, words binary"
)


class PassageSpans(NamedTuple):
    """Per-passage arrays: text index, ordinal and start word in that text, word count, anchor and anchor frequency."""

    text: np.ndarray
    number: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray


def rolling_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``size`` words starting at each position. Hashes of n-grams that run past the end are invalid."""
    hashes = word_hashes.copy()
    for shift in range(1, size):
        hashes *= GOLDEN_RATIO_64
        hashes[:-shift] += word_hashes[shift:]
    return mix64(hashes).view(np.int64)


def split_passages(
    words: TokenizedTexts, window: int, anchor_words: int
) -> PassageSpans:
    """Split texts into overlapping passages so that every window belongs to exactly one passage."""
    ngrams_per_window = window - anchor_words + 1
    hashes = rolling_hashes(words.hashes(), anchor_words)
    min_hashes, covered = hashes.copy(), 1
    while covered < ngrams_per_window:
        shift = min(covered, ngrams_per_window - covered)
        min_hashes[:-shift] = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        covered += shift

    text, start = ragged_indices(np.maximum(words.counts() - window + 1, 0))
    anchors = min_hashes[words.firsts[text] + start]
    # Repetitive text can keep the same anchor indefinitely, so split long runs to bound the passage length.
    run_starts = find_run_starts(text, anchors)
    run, chunk = ragged_indices(
        -(-np.diff(run_starts, append=len(text)) // ngrams_per_window)
    )
    first_window = run_starts[run] + chunk * ngrams_per_window
    windows = np.diff(first_window, append=len(text))
    text = text[first_window]
    start = start[first_window]
    anchors = anchors[first_window]

    passage, offset = ragged_indices(windows + ngrams_per_window - 1)
    is_anchor = (
        hashes[(words.firsts[text] + start)[passage] + offset] == anchors[passage]
    )
    ordinal = np.arange(len(text)) - np.searchsorted(text, text)
    return PassageSpans(
        text,
        ordinal,
        start,
        windows + window - 1,
        anchors,
        np.bincount(passage[is_anchor]),
    )


class Shard:
    """A batch of passages, matched against their own FM-index to flag windows that have an earlier occurrence."""

    def __init__(self, passages: pa.RecordBatch, window: int) -> None:
        self._window = window
        self._doc, self._digest, self._start = (
            passages[name].to_numpy() for name in ("doc", "digest", "start")
        )
        self._words = words = TokenizedTexts.of(passages["words"])
        symbols = words.array().dictionary_encode().indices.to_numpy() + 1
        sizes, offsets = words.counts(), words.firsts[:-1]

        # Rank words in corpus order, capping the gaps between passages to keep the ranks small.
        order = np.lexsort((self._start, self._digest, self._doc))
        same_text = (np.diff(self._doc[order]) == 0) & (
            np.diff(self._digest[order]) == 0
        )
        gaps = np.where(
            same_text, np.minimum(np.diff(self._start[order]), sizes.max()), sizes.max()
        )
        start_ranks = np.empty(len(order), np.int64)
        start_ranks[order] = sizes_to_offsets(gaps)
        ranks = np.repeat(start_ranks - offsets, sizes) + np.arange(len(symbols))

        # Deduplicate identical passages: only the first occurrence needs to be indexed.
        content_ids = passages["words"].dictionary_encode().indices.to_numpy()
        is_indexed = np.zeros(len(order), bool)
        is_indexed[order[np.unique(content_ids[order], return_index=True)[1]]] = True
        word_mask = np.repeat(is_indexed, sizes)
        index = FmIndex(symbols[word_mask], ranks[word_mask], sizes[is_indexed])

        # One backward search from the end of a passage resolves every window that its match covers.
        self._passage, self._place = passage, pos = ragged_indices(sizes - window + 1)
        self._repeated = (
            pos
            >= (
                sizes
                - index.matching_statistics(symbols, ranks, offsets, offsets + sizes)
            )[passage]
        )
        unresolved = np.flatnonzero(~self._repeated & (pos + window < sizes[passage]))
        starts = offsets[passage[unresolved]] + pos[unresolved]
        self._repeated[unresolved] = (
            index.matching_statistics(symbols, ranks, starts, starts + window) >= window
        )

    def intervals(self) -> pa.RecordBatch:
        """Return one resolved row for each run of duplicate windows."""
        run_starts = find_run_starts(self._passage, self._repeated)
        sizes = (np.diff(run_starts, append=len(self._passage)) + self._window - 1)[
            self._repeated[run_starts]
        ]
        run_starts = run_starts[self._repeated[run_starts]]
        passage = self._passage[run_starts]
        keys = (
            mix64(self._doc[passage].view(np.uint64)).view(np.int64)
            ^ self._start[passage]
        )
        return self._rows(
            run_starts, keys, sizes, pa.nulls(len(run_starts), pa.binary())
        )

    def unmatched(self, passage_mask: np.ndarray) -> pa.RecordBatch:
        """Return the selected passages' windows with no earlier match in this shard, each keyed by its full hash."""
        windows = np.flatnonzero(passage_mask[self._passage] & ~self._repeated)
        sizes = np.full(len(windows), self._window)
        phrases = self._words.phrases(
            self._words.firsts[self._passage[windows]] + self._place[windows], sizes
        )
        keys = rolling_hashes(TokenizedTexts.of(phrases).hashes(), self._window)[
            :: self._window
        ]
        return self._rows(windows, keys, sizes, phrases)

    def _rows(
        self, windows: np.ndarray, keys: np.ndarray, sizes: np.ndarray, words: pa.Array
    ) -> pa.RecordBatch:
        passage = self._passage[windows]
        start = self._start[passage] + self._place[windows]
        return build_passage_batch(
            keys, self._doc[passage], self._digest[passage], start, sizes, words
        )


def build_passage_batch(
    key: np.ndarray,
    doc: np.ndarray,
    digest: np.ndarray,
    start: np.ndarray,
    size: np.ndarray,
    words: pa.Array,
) -> pa.RecordBatch:
    """Build a record batch that conforms to ``PASSAGE_SCHEMA``."""
    bounds = {"start": start.astype(np.int32), "stop": (start + size).astype(np.int32)}
    return pa.record_batch(
        {"key": key, "doc": doc, "digest": digest, **bounds, "words": words}
    )


def match_by_anchor(
    batches: Iterable[pa.RecordBatch], window: int, shard_size: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicate windows one shard at a time. The input passages must be sorted by anchor.

    An anchor that is ``salted``, or that falls on a shard boundary, may also appear in other shards. Its
    unmatched windows are emitted individually for :func:`match_by_window` to resolve.
    """
    for passages in rebatch(batches, shard_size):
        shard = Shard(passages, window)
        keys = passages["key"].to_numpy()
        yield shard.intervals()
        yield shard.unmatched(
            np.asarray(passages["salted"]) | (keys == keys[0]) | (keys == keys[-1])
        )


def match_by_window(
    batches: Iterable[pa.RecordBatch], window: int, shard_size: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicates among single windows sorted by key and position. Resolved rows pass through unchanged."""
    carryover = []
    for batch in rebatch(batches, shard_size):
        is_resolved = batch["words"].is_null()
        yield batch.filter(is_resolved)
        if is_resolved.false_count:
            passages = pa.concat_batches(
                [*carryover, batch.filter(pc.invert(is_resolved))]
            )
            shard = Shard(passages, window)
            keys = passages["key"].to_numpy()
            yield shard.intervals()
            carryover = [shard.unmatched(keys == keys[-1]).cast(batch.schema)]
