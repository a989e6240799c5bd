"""Minimum covariance determinant (MCD) estimation for many groups at once, in pure Spark SQL.

A group's estimate is the mean and covariance of the fixed-size subset of its points whose covariance has the
smallest determinant. It is found by concentration steps (C-steps) from the coordinatewise median: keep the
points nearest to the current estimate, then re-estimate. Each step is one aggregation by group and narrow
distance bin, so the points are never sorted and large groups are partially aggregated before the shuffle.

Matrices are stored as flat arrays in row-major order.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement, product
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.frames import salted_left_join
from staylens.sources.workspace import materialize

# Broadcast the estimates if they hold at most this many values; otherwise use a salted join.
MAX_BROADCAST_VALUES = 4_000_000
_BINS_PER_OCTAVE = 32
_NORMAL_IQR = 2 * NormalDist().inv_cdf(0.75)


def with_robust_distance(
    points_df: DataFrame,
    least_spreads: Sequence[float],
    support: float = 0.6,
    tolerance: float = 0.01,
    broadcast_numbers: int = MAX_BROADCAST_VALUES,
) -> DataFrame:
    """Add ``distance``, the Mahalanobis distance of each finite ``vector`` from the MCD estimate of its ``group``.

    ``points_df`` is read once per step, so it should be materialized. Each estimate uses the ``support`` fraction
    of its group, and converges once a step lowers its log determinant by less than ``tolerance``. The
    squares of ``least_spreads`` are added to the variances as regularization, so that small or constant groups
    still get an estimate and tiny differences are not flagged as outliers.
    """
    if not 0.5 <= support <= 1 or tolerance <= 0 or min(least_spreads) <= 0:
        raise ValueError(
            "support must be 0.5 to 1, and tolerance and least_spreads positive"
        )
    dim = len(least_spreads)
    estimates_df = materialize(_initial_estimates(points_df, least_spreads))
    can_broadcast = estimates_df.count() * dim * (dim + 1) <= broadcast_numbers

    def compute_distances(lookup_df: DataFrame) -> DataFrame:
        if can_broadcast:
            joined_df = points_df.join(F.broadcast(lookup_df), "group")
        else:
            joined_df = salted_left_join(
                points_df, lookup_df, "group", F.struct(*points_df.columns)
            ).dropna(subset="centre")
        return joined_df.withColumn("distance", _mahalanobis_distance(dim))

    is_improving = F.nanvl("gain", F.lit(0.0)) >= tolerance
    while not estimates_df.filter(is_improving).isEmpty():
        updated_df = _concentration_step(
            compute_distances(estimates_df.filter(is_improving)), least_spreads, support
        )
        estimates_df = materialize(
            updated_df.unionByName(estimates_df.filter(~is_improving))
        )
    return compute_distances(estimates_df).select(*points_df.columns, "distance")


def _initial_estimates(
    points_df: DataFrame, least_spreads: Sequence[float]
) -> DataFrame:
    """Initialize from medians and interquartile ranges, using histogram bins much narrower than ``least_spreads``."""
    bin_widths = F.lit([spread / 8 for spread in least_spreads])
    histogram_df = (
        points_df.select("group", F.posexplode("vector").alias("axis", "value"))
        .groupBy(
            "group",
            "axis",
            (
                F.rint(F.col("value") / bin_widths[F.col("axis")])
                * bin_widths[F.col("axis")]
            ).alias("value"),
        )
        .count()
    )
    axis_window = Window.partitionBy("group", "axis")
    cdf = F.sum("count").over(axis_window.orderBy("value")) / F.sum("count").over(
        axis_window
    )

    def quantile(axis: int, probability: float) -> Column:
        return F.min(
            F.when(
                (F.col("axis") == axis) & (F.col("reached") >= probability),
                F.col("value"),
            )
        )

    axes = range(len(least_spreads))
    variances = [
        ((quantile(i, 0.75) - quantile(i, 0.25)) / _NORMAL_IQR) ** 2
        + least_spreads[i] ** 2
        for i in axes
    ]
    return (
        histogram_df.repartition("group")
        .withColumn("reached", cdf)
        .groupBy("group")
        .agg(
            F.array(*(quantile(i, 0.5) for i in axes)).alias("centre"),
            F.array(
                *(
                    1 / variances[i] if i == j else F.lit(0.0)
                    for i, j in product(axes, axes)
                )
            ).alias("precision"),
        )
        .withColumns({"log_determinant": F.lit(math.inf), "gain": F.lit(math.inf)})
    )


def _concentration_step(
    points_df: DataFrame, least_spreads: Sequence[float], support: float
) -> DataFrame:
    """Re-estimate each group from its nearest points. The bin containing the cutoff gets a fractional weight."""
    dim = len(least_spreads)
    moments = {f"m{i}": f"vector[{i}]" for i in range(dim)}
    moments |= {
        f"m{i}_{j}": f"vector[{i}] * vector[{j}]"
        for i, j in combinations_with_replacement(range(dim), 2)
    }
    distance_bin = F.floor(F.log2(F.col("distance") + 1) * _BINS_PER_OCTAVE).alias(
        "band"
    )
    bins_df = points_df.groupBy("group", distance_bin).agg(
        F.count("*").alias("count"),
        F.min("log_determinant").alias("before"),
        *(F.expr(f"sum({term})").alias(name) for name, term in moments.items()),
    )
    group_window = Window.partitionBy("group")
    support_size = F.ceil(F.sum("count").over(group_window) * support)
    preceding_count = F.sum("count").over(group_window.orderBy("band")) - F.col("count")
    means_df = (
        bins_df.withColumn(
            "part",
            F.least((support_size - preceding_count) / F.col("count"), F.lit(1.0)),
        )
        .filter(F.col("part") > 0)
        .groupBy("group")
        .agg(
            F.min("before").alias("before"),
            *(
                F.expr(f"sum(part * {name}) / sum(part * count)").alias(name)
                for name in moments
            ),
        )
    )

    def covariance_sql(i: int, j: int) -> str:
        ridge = least_spreads[i] ** 2 if i == j else 0.0
        return f"(m{min(i, j)}_{max(i, j)} - m{i} * m{j}) * {_consistency_factor(support, dim)!r}D + {ridge!r}D"

    covariance = F.expr(
        f"array({', '.join(covariance_sql(i, j) for i, j in product(range(dim), repeat=2))})"
    )
    centre = F.array(*(f"m{i}" for i in range(dim))).alias("centre")
    return (
        means_df.select(
            "group", "before", centre, F.inline(F.array(invert_matrix(covariance, dim)))
        )
        .withColumn("gain", F.col("before") - F.col("log_determinant"))
        .drop("before")
    )


def invert_matrix(matrix: Column, dim: int) -> Column:
    """Return a positive definite matrix's inverse (``precision``) and ``log_determinant`` by in-place Gauss-Jordan."""

    def make_state(entries: Column, log_determinant: Column) -> Column:
        return F.struct(
            entries.alias("precision"), log_determinant.alias("log_determinant")
        )

    def eliminate(acc: Column, k: Column) -> Column:
        entries = acc.precision
        pivot = entries[k * dim + k]

        def update_entry(value: Column, index: Column) -> Column:
            i, j = (index / dim).cast("int"), index % dim
            return (
                F.when((i == k) & (j == k), 1 / pivot)
                .when(i == k, value / pivot)
                .when(j == k, -value / pivot)
                .otherwise(value - entries[i * dim + k] * entries[k * dim + j] / pivot)
            )

        return make_state(
            F.transform(entries, update_entry), acc.log_determinant + F.log(pivot)
        )

    return F.aggregate(
        F.lit(list(range(dim))), make_state(matrix, F.lit(0.0)), eliminate
    )


def _mahalanobis_distance(dim: int) -> Column:
    diffs = [f"(vector[{i}] - centre[{i}])" for i in range(dim)]
    terms = (
        F.expr(
            f"{1 if i == j else 2} * precision[{i * dim + j}] * {diffs[i]} * {diffs[j]}"
        )
        for i, j in combinations_with_replacement(range(dim), 2)
    )
    return F.sqrt(F.greatest(reduce(operator.add, terms), F.lit(0.0)))


def _consistency_factor(support: float, dim: int) -> float:
    """Return the factor by which the central ``support`` fraction of normal data underestimates the covariance.

    Uses the Wilson-Hilferty approximation, which treats chi-squared values as cubes of normal ones.
    """

    def wilson_hilferty_normal(dof: int) -> NormalDist:
        return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))

    if support == 1:
        return 1.0
    chi2_quantile = dim * wilson_hilferty_normal(dim).inv_cdf(support) ** 3
    return support / wilson_hilferty_normal(dim + 2).cdf(
        (chi2_quantile / (dim + 2)) ** (1 / 3)
    )
