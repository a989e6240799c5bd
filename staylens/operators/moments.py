"""Mergeable partial aggregates for count, minimum, maximum, mean and standard deviation.

For each measure, a summary stores the count, sum, minimum, maximum and sum of squared deviations
from the mean. Unlike a raw sum of squares, this is numerically stable when the values are large
and have low variance (Chan, Golub and LeVeque, 1979).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def summarise(
    df: DataFrame, keys: Sequence[Column | str], measures: Sequence[str]
) -> DataFrame:
    """Compute one mergeable summary per group."""
    agg_exprs = [F.count("*").alias("count")]
    for measure in measures:
        agg_exprs += [
            F.count(measure).alias(f"n_{measure}"),
            F.sum(F.col(measure).cast("double")).alias(f"sum_{measure}"),
            F.min(measure).alias(f"min_{measure}"),
            F.max(measure).alias(f"max_{measure}"),
            (F.var_pop(measure) * F.count(measure)).alias(f"scatter_{measure}"),
        ]
    return df.groupBy(*keys).agg(*agg_exprs)


def merge(
    summaries_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    counters: Sequence[str] = (),
) -> DataFrame:
    """Merge the summaries for each key and add each measure's mean and sample standard deviation.

    Expects only a few summaries per key. ``counters`` lists additional columns to sum.
    """
    key_window = Window.partitionBy(*keys)
    mean_cols, derived_cols = {}, {}
    agg_exprs = [F.sum(counter).alias(counter) for counter in ("count", *counters)]
    for measure in measures:
        n = F.col(f"n_{measure}")
        total = F.col(f"sum_{measure}")
        mean_cols[f"mean_{measure}"] = F.try_divide(
            F.sum(total).over(key_window), F.sum(n).over(key_window)
        )
        mean_delta = F.try_divide(total, n) - F.col(f"mean_{measure}")
        agg_exprs += [
            F.sum(n).alias(f"n_{measure}"),
            F.sum(total).alias(f"sum_{measure}"),
            F.min(f"min_{measure}").alias(f"min_{measure}"),
            F.max(f"max_{measure}").alias(f"max_{measure}"),
            F.sum(F.col(f"scatter_{measure}") + n * mean_delta * mean_delta).alias(
                f"scatter_{measure}"
            ),
        ]
        derived_cols[f"avg_{measure}"] = F.try_divide(total, n)
        derived_cols[f"stddev_{measure}"] = F.sqrt(
            F.try_divide(f"scatter_{measure}", n - 1)
        )
    return (
        summaries_df.withColumns(mean_cols)
        .groupBy(*keys)
        .agg(*agg_exprs)
        .withColumns(derived_cols)
    )


def statistics(measures: Sequence[str]) -> list[str]:
    """Return the output column names of a merged summary, excluding intermediate aggregates."""
    return [
        "count",
        *(
            f"{stat}_{measure}"
            for measure in measures
            for stat in ("min", "max", "avg", "stddev")
        ),
    ]
