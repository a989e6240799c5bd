"""Near-duplicate detection using SimHash fingerprints, bucketed by the anchors of a covering code.

Fingerprints are deduplicated first, so any number of exact copies becomes a single node. Each fingerprint is
indexed under its home anchor and probes the nearby anchors (see :mod:`staylens.llm.covering`), where it is
compared with the fingerprints indexed there. Skewed anchors are split into tiles, and each task emits only a
spanning forest of the edges it finds. No connectivity is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.buffers import (
    TokenizedTexts,
    slice_by_size,
    ragged_indices,
    rebatch,
    chunk_texts,
)
from staylens.llm.components import EDGE_SCHEMA, connected_components, contract_to_stars
from staylens.llm.covering import CoveringBlock, blocks, choose_block_threshold
from staylens.llm.frames import (
    pack_rows,
    row_key,
    salted_left_join,
    unpack_rows,
    with_salt_counts,
)
from staylens.sources.workspace import stage_table

SEED = 42
_ROWS_PER_BATCH = 1 << 18
_PAIRS_PER_BATCH = 1 << 20
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprints use shingles of ``shingle_words`` words and match within Hamming distance ``max_distance``.

    The other two settings affect only performance, not the matches. A tile holds about ``tile_size``
    fingerprints. At distance 4, a ``block_threshold`` of 1 replicates each fingerprint to 39 anchors and
    compares one pair in 20,000. A threshold of 2, which pays off from a few hundred million texts, uses 235
    anchors and compares one pair in 1.2 million. The default is whichever is cheaper for the row count.
    """

    shingle_words: int = 4
    max_distance: int = 4
    block_threshold: int | None = None
    tile_size: int = 1024


DEFAULT_SIMHASH_CONFIG = SimHashConfig()


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a full text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles: its word n-grams,
    ASCII-lowercased and joined by spaces. A shorter text is a single shingle. Null and blank texts give 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _compute_fingerprints(texts[chunk], shingle_words)
                    for chunk in chunk_texts(texts)
                ]
            )
        )

    return F.arrow_udf(fingerprint_batch, "bigint")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimHashConfig = DEFAULT_SIMHASH_CONFIG,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Null and blank texts share fingerprint 0, and therefore a group. Rows with duplicate ids are each grouped
    by their own text. A row with a null id joins its group but never supplies the ``component_id``, which is
    null if all ids in the group are null. Other columns are ignored.
    """
    doc_fingerprints, clusters = _cluster_fingerprints(docs, config, id_col, text_col)
    component_ids = clusters.groupBy("root").agg(
        F.min("first.key.id").alias("component_id")
    )
    fingerprint_labels = salted_left_join(
        clusters, component_ids, "root", F.col("fingerprint")
    ).select("fingerprint", "component_id")
    labelled = salted_left_join(
        doc_fingerprints, fingerprint_labels, "fingerprint", F.col("key")
    )
    return labelled.select(F.col("key.id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = DEFAULT_SIMHASH_CONFIG,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per :func:`find_near_duplicate_groups` group, the one with the minimum id, with all its columns."""
    _, clusters = _cluster_fingerprints(docs, config, id_col, text_col)
    canonical_keys = clusters.groupBy("root").agg(F.min("first")["key"].alias("key"))
    # With identical key types, the deduplication window and the join share a single shuffle of the texts.
    packed = pack_rows(
        docs, key=row_key(id_col, text_col).cast(canonical_keys.schema["key"].dataType)
    )
    row_num = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return unpack_rows(
        packed.withColumn("copy", row_num)
        .filter(F.col("copy") == 1)
        .join(canonical_keys, "key", "left_semi")
    )


def _cluster_fingerprints(
    docs: DataFrame, config: SimHashConfig, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key`` and ``fingerprint``, and each fingerprint's ``first`` row and component ``root``."""
    text_fingerprint = fingerprint(text_col, config.shingle_words).alias("fingerprint")
    doc_fingerprints = stage_table(
        docs.select(row_key(id_col, text_col).alias("key"), text_fingerprint),
        "fingerprints",
    )
    roots = connected_components(
        build_similarity_edges(doc_fingerprints, config)
    ).withColumnRenamed("node", "fingerprint")
    clusters = (
        doc_fingerprints.groupBy("fingerprint")
        .agg(F.min(F.struct(F.isnull("key.id").alias("unnamed"), "key")).alias("first"))
        .join(roots, "fingerprint", "left")
        .withColumn("root", F.coalesce("root", "fingerprint"))
    )
    return doc_fingerprints, stage_table(clusters, "groups")


def build_similarity_edges(
    df: DataFrame, config: SimHashConfig = DEFAULT_SIMHASH_CONFIG
) -> DataFrame:
    """Build (``node``, ``root``) edges between fingerprints, with the same connectivity as all matching pairs."""
    fingerprints = df.select("fingerprint").distinct()
    threshold = config.block_threshold
    if threshold is None:
        threshold = choose_block_threshold(config.max_distance, df.count())
    covering_blocks = blocks(config.max_distance, threshold)
    replicas = reduce(
        DataFrame.union,
        (_replicate_to_anchors(fingerprints, block) for block in covering_blocks),
    )
    anchor_sizes = reduce(
        DataFrame.union,
        (_estimate_anchor_sizes(fingerprints, block) for block in covering_blocks),
    )

    # Replicate indexed fingerprints across a row of the anchor's tiles and probes down a column, so each pair shares one tile.
    salt = F.pmod(F.xxhash64("fingerprint"), "parts")
    tile_row = F.when(F.col("visits"), F.col("other")).otherwise(salt)
    tile_column = F.when(F.col("visits"), salt).otherwise(F.col("other"))
    max_distance = config.max_distance
    return (
        with_salt_counts(replicas, anchor_sizes, "anchor", config.tile_size)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            F.xxhash64("anchor", tile_row, tile_column).alias("tile"),
            "visits",
            "fingerprint",
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "visits")
        .mapInArrow(
            lambda batches: _compare_candidates(batches, max_distance), EDGE_SCHEMA
        )
    )


def _anchor_key(block: CoveringBlock, anchor: Column) -> Column:
    return F.xxhash64(F.lit(block.shift), anchor).alias("anchor")


def _replicate_to_anchors(fingerprints: DataFrame, block: CoveringBlock) -> DataFrame:
    """Emit each fingerprint once to index it under its home anchor, and once per anchor it probes (``visits``)."""
    value = block.value(F.col("fingerprint"))
    flips = block.flips_of(value)
    return fingerprints.select(
        "fingerprint", F.posexplode(F.array_prepend(flips, flips[0]))
    ).select(
        "fingerprint",
        _anchor_key(block, value.bitwiseXOR(F.col("col"))),
        (F.col("pos") > 0).alias("visits"),
    )


def _estimate_anchor_sizes(fingerprints: DataFrame, block: CoveringBlock) -> DataFrame:
    """Estimate the probes per anchor. Unique block values cannot cause skew, as only a bounded number are in range."""
    repeated_values = (
        fingerprints.groupBy(block.value(F.col("fingerprint")).alias("value"))
        .count()
        .filter(F.col("count") > 1)
    )
    return (
        repeated_values.withColumn("flip", F.explode(block.flips_of(F.col("value"))))
        .groupBy(_anchor_key(block, F.col("value").bitwiseXOR(F.col("flip"))))
        .agg(F.sum("count").alias("size"))
    )


def _compare_candidates(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's probes with its indexed fingerprints, which must be sorted before the probes."""
    indexed_tiles = indexed_fingerprints = np.zeros(0, np.int64)
    for batch in rebatch(batches, _ROWS_PER_BATCH):
        tiles, is_probe, fingerprints = (
            np.asarray(batch[name]) for name in ("tile", "visits", "fingerprint")
        )
        carry_over = indexed_tiles == tiles[0]
        indexed_tiles = np.concatenate([indexed_tiles[carry_over], tiles[~is_probe]])
        indexed_fingerprints = np.concatenate(
            [indexed_fingerprints[carry_over], fingerprints[~is_probe]]
        )
        starts = np.searchsorted(indexed_tiles, tiles[is_probe])
        probes = fingerprints[is_probe]
        counts = np.searchsorted(indexed_tiles, tiles[is_probe], "right") - starts
        for chunk in slice_by_size(counts, _PAIRS_PER_BATCH):
            probe_idx, offsets = ragged_indices(counts[chunk])
            left = probes[chunk][probe_idx]
            right = indexed_fingerprints[starts[chunk][probe_idx] + offsets]
            is_match = (left < right) & (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            )
            yield contract_to_stars(left[is_match], right[is_match])


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.counts() - shingle_words + 1, words.counts() > 0)
    text_idx, offsets = ragged_indices(shingle_counts)
    first_word = words.firsts[text_idx] + offsets
    starts = words.starts[first_word]
    stops = (
        words.starts[np.minimum(first_word + shingle_words, words.firsts[text_idx + 1])]
        - 1
    )
    shingles = map(
        words.data.tobytes().__getitem__, map(slice, starts.tolist(), stops.tolist())
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(text_idx)
    )
    # A histogram of each byte's values gives the set-bit counts for eight bits at once.
    bit_counts = [
        np.bincount(256 * text_idx + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )
