"""Substring deduplication: remove every span of words that occurs earlier in the corpus.

1. Texts are split into passages by their anchors (see :mod:`staylens.llm.passages`). A passage whose anchor
   is unique in the corpus has nothing to match in its shard, so it is dropped before the shuffle.
2. Each shard builds an FM-index and streams its passages through it. Backward search gives their matching
   statistics, and matches at least one window long are reported as intervals.
3. Hot anchors are salted across several shards. The first occurrence of each window in those shards goes
   to a second stage, which is partitioned by the full window.

Hashes are used only for partitioning. Matching compares the words themselves, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.buffers import (
    TokenizedTexts,
    flatten_lists,
    to_list_array,
    sizes_to_offsets,
    find_run_starts,
    to_struct_array,
    chunk_texts,
)
from staylens.llm.frames import with_salt_counts
from staylens.llm.passages import (
    PASSAGE_SCHEMA,
    split_passages,
    match_by_anchor,
    match_by_window,
    build_passage_batch,
)
from staylens.sources.workspace import stage_table

_DEDUP_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start: bigint, stop: bigint>>"


def remove_repeats(
    docs: DataFrame,
    window: int = 20,
    anchor_words: int = 6,
    shard_size: int = 16_384,
    passages_per_salt: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every word covered by a span of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller integer id, or at a lower offset in the same document. Windows
    are matched against the original input. Returns one row per row of ``docs``: its id, the remaining words
    joined by single spaces as ``text``, ``n_words``, ``n_removed``, and the ``removed`` word index intervals.

    A null or empty text has no words. Duplicate rows count as one document and get the same result. Different
    texts with the same id are ordered by hash, as are rows with a null id, which sort after all ids below
    2**62. Other columns are ignored. The last three numeric parameters affect only performance: a shard holds
    ``shard_size`` passages, and an anchor gets one salt for every ``passages_per_salt`` of its passages.
    """
    if window < 1 or anchor_words < 1:
        raise ValueError("window and anchor_words must be positive")
    anchor_words = min(anchor_words, window)
    fallback_id = F.shiftrightunsigned(F.xxhash64(text_col), 2) + (1 << 62)
    # Both joins below use this DataFrame unchanged, so Spark shuffles it only once.
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(id_col).cast("bigint"), fallback_id).alias("doc"),
        F.col(text_col).alias("text"),
    )
    singleton_masks, hot_anchors = _count_anchors(
        texts, window, anchor_words, passages_per_salt
    )
    passages = (
        texts.join(singleton_masks.hint("shuffle_hash"), "doc", "left")
        .withColumn("digest", F.xxhash64("text"))
        .mapInArrow(
            lambda batches: _extract_shared_passages(batches, window, anchor_words),
            PASSAGE_SCHEMA,
        )
    )
    repeats = (
        with_salt_counts(passages, hot_anchors, "key", passages_per_salt)
        .repartition("key", F.pmod(F.xxhash64("doc", "start"), "parts"))
        .sortWithinPartitions("key", "doc", "digest", "start")
        .withColumn("salted", F.col("parts") > 1)
        .mapInArrow(
            lambda batches: match_by_anchor(batches, window, shard_size), PASSAGE_SCHEMA
        )
        .repartition("key")
        .sortWithinPartitions("key", "doc", "digest", "start")
        .mapInArrow(
            lambda batches: match_by_window(batches, window, shard_size), PASSAGE_SCHEMA
        )
        .repartition("doc")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("digest", "start", "stop")).alias("repeats"))
    )
    dedup_result = F.arrow_udf(_remove_duplicate_spans, _DEDUP_RESULT_SCHEMA)(
        "text", F.xxhash64("text"), "repeats"
    )
    return (
        texts.join(repeats.hint("shuffle_hash"), "doc", "left")
        .select("id", dedup_result.alias("remainder"))
        .select(F.col("id").alias(id_col), "remainder.*")
    )


def _count_anchors(
    texts: DataFrame, window: int, anchor_words: int, hot_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-document bitmasks of passages with a singleton anchor (``lonely``), and each hot anchor's ``size``.

    A singleton anchor occurs once and so identifies its own passage, which avoids a join on anchors.
    """
    anchor_counts = (
        texts.select("doc", "text")
        .mapInArrow(
            lambda batches: _extract_anchors(batches, window, anchor_words),
            "key long, doc long, number int, size int",
        )
        .groupBy("key")
        .agg(
            F.sum("size").alias("size"),
            F.min("doc").alias("doc"),
            F.min("number").alias("number"),
        )
    )
    # Stage both results in one table so that the corpus is scanned once. Hot anchors have a null doc.
    is_singleton = F.col("size") == 1
    anchor_stats = stage_table(
        anchor_counts.filter(is_singleton | (F.col("size") > hot_threshold))
        .groupBy(
            F.when(is_singleton, F.col("doc")).alias("doc"),
            F.when(is_singleton, F.shiftright("number", 6))
            .otherwise(F.col("key"))
            .alias("key"),
        )
        .agg(
            F.bit_or(
                F.when(is_singleton, F.expr("shiftleft(1L, number & 63)")).otherwise(
                    F.col("size")
                )
            ).alias("value")
        ),
        "anchors",
    )
    # Bitmasks cannot distinguish texts that share an id, so none of their passages are pruned.
    duplicate_ids = texts.groupBy("doc").count().filter(F.col("count") > 1)
    singleton_masks = (
        anchor_stats.filter(F.col("doc").isNotNull())
        .join(duplicate_ids, "doc", "left_anti")
        .groupBy("doc")
        .agg(
            F.collect_list(
                F.struct(F.col("key").alias("block"), F.col("value").alias("bits"))
            ).alias("lonely")
        )
    )
    return singleton_masks, anchor_stats.filter(F.isnull("doc")).select(
        "key", F.col("value").alias("size")
    )


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[chunk] for batch in batches for chunk in chunk_texts(batch["text"]))


def _extract_anchors(
    batches: Iterable[pa.RecordBatch], window: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        passages = split_passages(
            TokenizedTexts.of(batch["text"]), window, anchor_words
        )
        int_columns = {
            "number": passages.number.astype(np.int32),
            "size": passages.occurrences.astype(np.int32),
        }
        yield pa.record_batch(
            {
                "key": passages.anchor,
                "doc": batch["doc"].take(passages.text),
                **int_columns,
            }
        )


def _extract_shared_passages(
    batches: Iterable[pa.RecordBatch], window: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        words = TokenizedTexts.of(batch["text"])
        passages = split_passages(words, window, anchor_words)
        masks, parent_idx = flatten_lists(batch["lonely"])
        set_bits = np.flatnonzero(
            np.unpackbits(
                masks.field("bits").to_numpy().view(np.uint8), bitorder="little"
            )
        )
        first_passage = (
            np.searchsorted(passages.text, parent_idx)
            + 64 * masks.field("block").to_numpy()
        )
        is_shared = np.ones(len(passages.text), bool)
        is_shared[first_passage[set_bits >> 6] + (set_bits & 63)] = False

        text_idx = passages.text[is_shared]
        start = passages.start[is_shared]
        size = passages.size[is_shared]
        doc = batch["doc"].to_numpy()[text_idx]
        digest = batch["digest"].to_numpy()[text_idx]
        phrases = words.phrases(words.firsts[text_idx] + start, size)
        yield build_passage_batch(
            passages.anchor[is_shared], doc, digest, start, size, phrases
        )


def _remove_duplicate_spans(
    texts: pa.Array, digests: pa.Array, repeats: pa.Array
) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_from_chunk(texts[chunk], digests[chunk], repeats[chunk])
            for chunk in chunk_texts(texts)
        ]
    )


def _remove_spans_from_chunk(
    texts: pa.Array, digests: pa.Array, repeats: pa.Array
) -> pa.Array:
    words = TokenizedTexts.of(texts)
    intervals, parent_idx = flatten_lists(repeats)
    digest_matches = (
        intervals.field("digest").to_numpy() == digests.to_numpy()[parent_idx]
    )
    start_counts, stop_counts = (
        np.bincount(
            (words.firsts[parent_idx] + intervals.field(bound).to_numpy())[
                digest_matches
            ],
            minlength=len(words.starts),
        )
        for bound in ("start", "stop")
    )
    is_removed = np.cumsum(start_counts - stop_counts)[:-1] > 0
    retained_offsets = sizes_to_offsets(~is_removed)[words.firsts]
    retained_texts = words.joined(np.flatnonzero(~is_removed), retained_offsets).view(
        pa.string()
    )

    text_idx = np.repeat(np.arange(len(texts)), words.counts())
    run_starts = find_run_starts(text_idx, is_removed)
    starts = run_starts[is_removed[run_starts]]
    stops = np.append(run_starts, len(text_idx))[1:][is_removed[run_starts]]
    first_word = words.firsts[text_idx[starts]]
    spans = to_struct_array(start=starts - first_word, stop=stops - first_word)
    return to_struct_array(
        text=pc.ascii_rtrim(retained_texts, " "),
        n_words=words.counts(),
        n_removed=words.counts() - np.diff(retained_offsets),
        removed=to_list_array(spans, np.searchsorted(starts, words.firsts)),
    )
