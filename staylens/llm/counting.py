"""Count n-grams or tokens across a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.buffers import find_run_starts, chunk_texts
from staylens.sources.workspace import stage_table

_CHUNK_BYTES = 2 << 20
# A task flushes its partial counts once it has buffered this many keys.
_MAX_BUFFERED_KEYS = 1 << 20


def count_keys(
    texts: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray], purpose: str
) -> DataFrame:
    """Return a staged table of ``occurrences`` per 64-bit ``key`` that ``extract_keys`` produces from a text column."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = counts = empty = np.zeros(0, np.int64)
        for batch in batches:
            for chunk in chunk_texts(batch[0], _CHUNK_BYTES):
                chunk_counts = pa.array(
                    extract_keys(batch[0][chunk]).view(np.int64)
                ).value_counts()
                keys, counts = _merge_counts(
                    keys,
                    counts,
                    chunk_counts.field("values").to_numpy(),
                    chunk_counts.field("counts").to_numpy(),
                )
                if len(keys) >= _MAX_BUFFERED_KEYS:
                    yield pa.record_batch({"key": keys, "occurrences": counts})
                    keys = counts = empty
        yield pa.record_batch({"key": keys, "occurrences": counts})

    partial_counts_df = texts.mapInArrow(
        count_partition, "key bigint, occurrences bigint"
    )
    # Tasks have already pre-aggregated their keys, so repartition first to skip Spark's map-side aggregation.
    total_counts_df = (
        partial_counts_df.repartition("key")
        .groupBy("key")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    return stage_table(total_counts_df, purpose)


def _merge_counts(
    keys: np.ndarray, counts: np.ndarray, new_keys: np.ndarray, new_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new keys and counts into sorted ones, summing the counts of duplicate keys."""
    order = np.argsort(new_keys)
    keys = np.concatenate([keys, new_keys[order]])
    counts = np.concatenate([counts, new_counts[order]])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    run_starts = find_run_starts(keys)
    return keys[run_starts], np.add.reduceat(counts[order], run_starts)
