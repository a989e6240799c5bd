"""Mergeable sketches for approximate distinct counts and quantiles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8% in at most 16 KB. Small cardinalities are nearly exact.
_HLL_LG_CONFIG_K = 14
# Exact up to this many values. Above that, the rank error is below 0.04% for 99% of quantiles.
_KLL_SKETCH_K = 8192


def distinct_sketch(hashed_value: Column | str) -> Column:
    """Aggregate 64-bit hashes into a HyperLogLog sketch. Pass hashes because the sketch ignores empty strings."""
    return F.hll_sketch_agg(hashed_value, _HLL_LG_CONFIG_K)


def estimate_distinct_count(sketch_col: str, row_count_col: str) -> Column:
    """Return the sketch's distinct count estimate, capped at the number of input rows."""
    return F.least(F.hll_sketch_estimate(sketch_col), F.col(row_count_col))


def quantile_sketch(value: Column | str) -> Column:
    """Aggregate a group's integer values into a KLL sketch (Karnin, Lang and Liberty, 2016)."""
    return F.kll_sketch_agg_bigint(value, _KLL_SKETCH_K)


def merge_quantile_sketches(sketch: Column | str) -> Column:
    """Merge a group's quantile sketches into one."""
    return F.kll_merge_agg_bigint(sketch, _KLL_SKETCH_K)


def estimate_quantiles(
    sketch: Column, probabilities: Mapping[str, float]
) -> list[Column]:
    """Return one named quantile column per probability from a non-empty sketch. Results are actual input values."""
    quantiles = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit(list(probabilities.values()))
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]
