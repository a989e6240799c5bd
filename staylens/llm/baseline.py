"""Baseline for language-model scores: a unigram model with add-one smoothing.

Tokens are a text's ASCII-lowercased words followed by one EOS token, and are identified by 64-bit hashes.
The most frequent tokens are resolved by a broadcast lookup and the rest by a join, so the vocabulary
size is unbounded and frequent words never become skewed join keys.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.buffers import (
    TokenizedTexts,
    to_list_array,
    to_struct_array,
    chunk_texts,
)
from staylens.llm.counting import count_keys
from staylens.llm.frames import pack_rows, unpack_rows
from staylens.sources.workspace import stage_table

_EOS_TOKEN = 0
_LOOKUP_SCHEMA = "n_tokens bigint, gain double, rare array<bigint>"


class TokenCounts(NamedTuple):
    """A table of ``occurrences`` per token ``key``, with the total and distinct token counts."""

    table: DataFrame
    total: int
    distinct: int


def count_tokens(docs: DataFrame, text_col: str = "text") -> TokenCounts:
    """Count token occurrences across all rows. Null texts are treated as empty."""
    counts_df = count_keys(
        docs.select(text_col), lambda texts: _tokenize(texts)[0], "tokens"
    )
    total, distinct = counts_df.agg(F.sum("occurrences"), F.count("*")).first()
    return TokenCounts(counts_df, total or 0, distinct)


def compute_baseline_scores(
    docs: DataFrame,
    counts: TokenCounts,
    max_broadcast_tokens: int = 1 << 19,
    text_col: str = "text",
) -> DataFrame:
    """Replace the text column with ``n_tokens``, ``n_known`` and ``base_score``.

    The score is the sum of ``log10((count + 1) / (total + distinct + 1))`` over the tokens. A null or blank
    text consists of only the EOS token. Existing columns with the output names are overwritten.
    ``max_broadcast_tokens`` caps the broadcast size (16 bytes per token) and does not affect the result.
    """
    common_counts = counts.table.where(
        F.col("occurrences") >= _common_token_threshold(counts, max_broadcast_tokens)
    ).toArrow()
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        (common_counts["key"].to_numpy(), common_counts["occurrences"].to_numpy())
    )

    def look_up_batch(texts: pa.Array) -> pa.Array:
        keys, occurrences = broadcast_counts.value
        index = pd.Index(keys)
        log_counts = np.append(np.log10(occurrences + 1.0), 0.0)
        return pa.concat_arrays(
            [
                _look_up_tokens(texts[chunk], index, log_counts)
                for chunk in chunk_texts(texts)
            ]
        )

    lookup_df = pack_rows(
        docs, found=F.arrow_udf(look_up_batch, _LOOKUP_SCHEMA)(text_col)
    )
    row_without_text = F.col("row").withField(f"`{text_col}`", F.lit("")).alias("row")
    lookup_df = stage_table(
        lookup_df.select(
            row_without_text, "found.*", F.monotonically_increasing_id().alias("number")
        ),
        "lookups",
    )
    rare_stats_df = (
        lookup_df.select("number", F.explode("rare").alias("key"))
        .join(counts.table.hint("shuffle_hash"), "key")
        .groupBy("number")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("occurrences") + 1)).alias("rare_gain"),
        )
    )
    log_denominator = math.log10(counts.total + counts.distinct + 1)
    output_cols = {
        "n_known": F.col("n_tokens") - F.col("rare") + F.zeroifnull("rare_known"),
        "base_score": F.col("gain")
        + F.zeroifnull("rare_gain")
        - F.col("n_tokens") * log_denominator,
    }
    scored_df = (
        lookup_df.withColumn("rare", F.size("rare"))
        .join(rare_stats_df, "number", "left")
        .withColumns(output_cols)
    )
    return unpack_rows(scored_df, "n_tokens", *output_cols).drop(text_col)


def _common_token_threshold(counts: TokenCounts, max_broadcast_tokens: int) -> int:
    """Return a power-of-two occurrence threshold that at most ``max_broadcast_tokens`` tokens meet."""
    histogram = counts.table.groupBy(F.length(F.bin("occurrences"))).count().collect()
    cumulative_tokens = 0
    for bit_length, num_tokens in sorted(histogram, reverse=True):
        cumulative_tokens += num_tokens
        if cumulative_tokens > max_broadcast_tokens:
            return 1 << bit_length
    return 1


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    keys = np.insert(words.hashes().view(np.int64), words.firsts[1:], _EOS_TOKEN)
    return keys, words.firsts + np.arange(len(words.firsts))


def _look_up_tokens(
    texts: pa.Array, index: pd.Index, log_counts: np.ndarray
) -> pa.Array:
    keys, offsets = _tokenize(texts)
    lookup_indices = index.get_indexer(keys)
    rare_positions = np.flatnonzero(lookup_indices < 0)
    return to_struct_array(
        n_tokens=np.diff(offsets),
        gain=np.add.reduceat(log_counts[lookup_indices], offsets[:-1]),
        rare=to_list_array(
            keys[rare_positions], np.searchsorted(rare_positions, offsets)
        ),
    )
