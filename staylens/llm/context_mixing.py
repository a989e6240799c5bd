"""Score texts by their code length in bits under a logistic context-mixing model.

A compressor learns sequentially from a single bit stream. To train on a corpus in parallel, the predictors'
counts are summed over all texts, and the mixers are trained online per partition (``lane``) and their weights
averaged. Both steps operate on the corpus's distinct n-grams, so the model does not depend on how the input
is partitioned. See :mod:`staylens.llm.mixers` for the model itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from staylens.llm.buffers import to_struct_array, chunk_texts
from staylens.llm.counting import count_keys
from staylens.llm.frames import pack_rows, unpack_rows
from staylens.llm.mixers import (
    BLOCK_BITS,
    MixerWeights,
    extract_byte_ngrams,
    compute_code_lengths,
    quantize_counts,
    update_bit_counts,
    train_weights,
    count_contexts,
)

# Each distinct n-gram is predicted once per chunk, so larger chunks avoid more repeated work.
_SCORING_CHUNK_BYTES = 4 << 20
_SLOTS_PER_NGRAM = 32
# The count table is broadcast, so its default size is capped at 128 MiB.
_MAX_DEFAULT_TABLE_BITS = 25


class ContextMixingModel(NamedTuple):
    """The predictors' broadcast count table and the mixer weights."""

    counts: Broadcast
    weights: MixerWeights


def train(
    docs: DataFrame,
    order: int = 4,
    table_bits: int | None = None,
    ngrams_per_partition: int = 1 << 17,
    text_col: str = "text",
) -> ContextMixingModel:
    """Train on all texts, hashing contexts of 0 to ``order`` bytes into ``2 ** table_bits`` 4-byte slots.

    By default the table size scales with the number of distinct n-grams, up to 25 bits. Colliding contexts
    share a slot; none is dropped.

    Null texts are treated as empty, and duplicate texts count once per occurrence. A model trained on an
    empty corpus assigns eight bits to every byte.
    """
    if not 1 <= order <= 7 or not (table_bits is None or 8 <= table_bits <= 28):
        raise ValueError("order must be 1 to 7, and table_bits 8 to 28")
    ngrams_df = count_keys(
        docs.select(text_col),
        lambda texts: extract_byte_ngrams(texts, order)[0],
        "grams",
    )
    num_ngrams = max(ngrams_df.count(), 8)
    table_bits = table_bits or min(
        (num_ngrams * _SLOTS_PER_NGRAM).bit_length() - 1, _MAX_DEFAULT_TABLE_BITS
    )
    num_partitions = math.ceil(num_ngrams / ngrams_per_partition)
    partitions = ngrams_df.withColumn(
        "lane", F.pmod(F.xxhash64("key"), F.lit(num_partitions)).cast("int")
    )
    partitions = partitions.repartitionById(num_partitions, "lane").groupBy("lane")
    counts = docs.sparkSession.sparkContext.broadcast(
        _build_count_table(partitions, order, table_bits)
    )
    return ContextMixingModel(counts, _average_weights(partitions, counts, order))


def with_scores(
    docs: DataFrame, model: ContextMixingModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (the log10 probability of the whole text), ``bits_per_byte`` and ``n_bytes``.

    Each text is normalised to its ASCII-lowercased words, each followed by a space, plus an EOS marker.
    A null or blank text consists of only that marker. Identical texts get identical scores, and existing
    columns with the output names are overwritten.
    """
    counts, weights = model

    def score_batch(texts: pa.Array) -> pa.Array:
        code_lengths = (
            compute_code_lengths(texts[chunk], counts.value, weights)
            for chunk in chunk_texts(texts, _SCORING_CHUNK_BYTES)
        )
        return pa.concat_arrays(
            [to_struct_array(bits=bits, n_bytes=sizes) for bits, sizes in code_lengths]
        )

    bits = F.col("coded.bits")
    n_bytes = F.col("coded.n_bytes")
    output_cols = {
        "score": -bits * math.log10(2),
        "bits_per_byte": bits / n_bytes,
        "n_bytes": n_bytes,
    }
    packed_df = pack_rows(
        docs, coded=F.arrow_udf(score_batch, "bits double, n_bytes bigint")(text_col)
    )
    return unpack_rows(packed_df.withColumns(output_cols), *output_cols)


def _build_count_table(
    partitions: GroupedData, order: int, table_bits: int
) -> np.ndarray:
    """Build the count table by summing each block's partial counts on the executors."""
    block_shape = (1 << (table_bits - BLOCK_BITS), 2)

    def count_partition(partition: pa.Table) -> pa.Table:
        blocks = count_contexts(*_extract_ngram_counts(partition), order)
        return pa.table(
            {
                "block": np.arange(len(blocks)),
                "counts": [partial_counts.tobytes() for partial_counts in blocks],
            }
        )

    def merge_block_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["block"].to_pylist(), batch["counts"], strict=True)
        )
        for block_id, block_rows in groupby(rows, itemgetter(0)):
            block = np.zeros(block_shape, np.uint64)
            for _, partial_counts in block_rows:
                update_bit_counts(
                    block,
                    np.frombuffer(partial_counts.as_py(), np.uint64).reshape(-1, 2),
                )
            yield pa.record_batch(
                {"block": [block_id], "counts": [quantize_counts(block).tobytes()]}
            )

    schema = "block bigint, counts binary"
    partial_counts_df = (
        partitions.applyInArrow(count_partition, schema)
        .repartition("block")
        .sortWithinPartitions("block")
    )
    table = np.zeros((1 << BLOCK_BITS, *block_shape), np.uint16)
    for row in partial_counts_df.mapInArrow(merge_block_counts, schema).collect():
        table[row.block] = np.frombuffer(row.counts, np.uint16).reshape(block_shape)
    return table.reshape(-1, 2)


def _average_weights(
    partitions: GroupedData, counts: Broadcast, order: int
) -> MixerWeights:
    def train_partition(partition: pa.Table) -> pa.Table:
        weights = train_weights(
            *_extract_ngram_counts(partition), counts.value, order
        ).flat()
        return pa.table({"place": np.arange(len(weights)), "weight": weights})

    weights_df = partitions.applyInArrow(train_partition, "place bigint, weight float")
    mean_weights = (
        weights_df.groupBy("place").agg(F.avg("weight").alias("weight")).toArrow()
    )
    if not mean_weights.num_rows:
        return MixerWeights.untrained(order)
    return MixerWeights.from_flat(
        mean_weights["weight"].take(pc.sort_indices(mean_weights["place"])).to_numpy(),
        order,
    )


def _extract_ngram_counts(partition: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (
        partition["key"].to_numpy().view(np.uint64),
        partition["occurrences"].to_numpy(),
    )
