"""Operators for labelled time series, stored as ``schemas.SAMPLE_SCHEMA``.

A series is identified by its metric, job, instance and set of non-empty labels. Null and non-finite
values are ignored. Samples with the same series and timestamp are deduplicated to the greatest value.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.clock import (
    HOUR,
    ceil_tick,
    floor_div,
    floor_tick,
    floor_timestamp,
    in_time_range,
    to_micros,
    add_duration,
    previous_tick,
    tick_to_timestamp,
)
from staylens.functions.labels import (
    create_label_map,
    label_set,
    label_text,
    label_value,
    labels_or_empty,
)
from staylens.functions.sketches import estimate_distinct_count, distinct_sketch
from staylens.operators.packs import (
    SERIES_COLUMNS,
    pack_samples,
    pack_within_partitions,
    unpack_samples,
)
from staylens.operators.ranking import rank_within_groups

TARGET_LABELS = ("job", "instance")
SERIES_DISPLAY_COLUMNS = ("metric", "job", "instance", "label_text")
COMPARISONS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}

# Samples that cannot be downsampled are partitioned into chunks of this length, spreading a dense series over many tasks.
DENSE_CHUNK_DURATION = timedelta(minutes=5)
_UNBOUNDED_DURATION = timedelta(days=10**8)


@dataclass(frozen=True)
class TimeGrid:
    """Evaluation ticks spaced ``step`` apart, each with the lookback window ``(tick - lookback, tick]``.

    If ``start`` or ``end`` is set, ticks are limited to ``[start, end)``. Series are processed in
    chunks of ``chunk_ticks`` ticks, so that no task has to hold the full history of a series.
    """

    step: timedelta = timedelta(seconds=15)
    lookback: timedelta = timedelta(minutes=5)
    start: datetime | None = None
    end: datetime | None = None
    chunk_ticks: int = 256

    def __post_init__(self) -> None:
        if min(self.step, self.lookback) <= timedelta(0) or self.chunk_ticks <= 0:
            raise ValueError("step, lookback and chunk size must be positive")

    @property
    def sample_range(self) -> tuple[datetime | None, datetime | None]:
        """The time range of the samples needed to evaluate the grid, including the lookback."""
        return self.start and self.start - self.lookback, self.end

    def first_tick(self, time: Column | str) -> Column:
        """Return the first tick whose lookback window contains ``time``."""
        return ceil_tick(time, self.step)

    def last_tick(self, time: Column | str) -> Column:
        """Return the last tick whose lookback window contains ``time``."""
        return previous_tick(add_duration(time, self.lookback), self.step)

    def time_of(self, tick: Column | str) -> Column:
        """Convert a tick to its timestamp."""
        return tick_to_timestamp(
            F.col(tick) if isinstance(tick, str) else tick, self.step
        )

    def horizon(
        self, samples: DataFrame, lateness: timedelta, previous_watermark: int | None
    ) -> int | None:
        """Return the watermark: the last tick before ``max(ts) - lateness``, or ``previous_watermark`` if later."""
        batch_watermark = previous_tick(add_duration(F.max("ts"), -lateness), self.step)
        return samples.agg(
            F.greatest(batch_watermark, F.lit(previous_watermark).cast("long"))
        ).first()[0]

    def seen(self, samples: DataFrame) -> DataFrame:
        """Filter to the samples that fall within a tick's lookback window."""
        return samples.filter(
            in_time_range("ts", *self.sample_range)
            & (self.first_tick("ts") <= self.last_tick("ts"))
        )

    def in_chunks(
        self, df: DataFrame, first_time: Column | str, last_time: Column | str
    ) -> DataFrame:
        """Replicate each row to every ``chunk`` whose lookback windows overlap it, making chunks independent."""
        first_chunk = floor_div(self.first_tick(first_time), self.chunk_ticks)
        last_chunk = floor_div(self.last_tick(last_time), self.chunk_ticks)
        return df.withColumn(
            "chunk", F.explode_outer(F.sequence(first_chunk, last_chunk))
        )

    def with_ticks(
        self, chunked_df: DataFrame, first_time: Column, last_time: Column
    ) -> DataFrame:
        """Add the ``first_tick`` and ``last_tick`` in each row's chunk whose lookback windows overlap the row."""
        chunk_start = F.col("chunk") * self.chunk_ticks
        lower_bounds = [self.first_tick(first_time), chunk_start]
        upper_bounds = [self.last_tick(last_time), chunk_start + (self.chunk_ticks - 1)]
        if self.start:
            lower_bounds.append(ceil_tick(F.lit(self.start), self.step))
        if self.end:
            upper_bounds.append(previous_tick(F.lit(self.end), self.step))
        return chunked_df.withColumns(
            {
                "first_tick": F.greatest(*lower_bounds),
                "last_tick": F.least(*upper_bounds),
            }
        )

    def packs(self, samples: DataFrame) -> DataFrame:
        """Build one pack per series and chunk, with the latest sample of each step in the chunk's lookback windows."""
        packed = pack_samples(self.in_chunks(self.seen(samples), "ts", "ts"), self.step)
        return self.with_ticks(
            packed, F.element_at("times", 1), F.element_at("times", -1)
        )


DEFAULT_GRID = TimeGrid()


def label(name: str) -> Column:
    """Return the value of a label, including ``job`` and ``instance``, or an empty string if it is missing."""
    return F.col(name) if name in TARGET_LABELS else label_value(F.col("labels"), name)


def build_series_filter(*metrics: str, **labels: str) -> Column:
    """Build a predicate matching the given label values and any of ``metrics`` (all metrics if none are given)."""
    condition = F.col("metric").isin(*metrics) if metrics else F.lit(True)
    for name, value in labels.items():
        condition &= label(name) == value
    return condition


def threshold(comparison: str, bound: float) -> Column:
    """Build a predicate that compares the sample value with ``bound``, such as ``> 0.5``."""
    return COMPARISONS[comparison](F.col("val"), bound)


def with_labels(df: DataFrame) -> DataFrame:
    """Add the ``labels`` map and ``label_text`` to a DataFrame that has ``SERIES_COLUMNS``."""
    return df.withColumns(
        {
            "labels": F.map_from_entries("label_set"),
            "label_text": label_text("label_set"),
        }
    )


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Keep one sample per series and timestamp. Each task deduplicates locally before the shuffle."""
    packed = pack_samples(
        samples.withColumn("chunk", floor_tick("ts", DENSE_CHUNK_DURATION))
    )
    return unpack_samples(with_labels(packed)).select(
        *SERIES_COLUMNS, "labels", "label_text", "ts", "val"
    )


def select_sample_columns(df: DataFrame) -> DataFrame:
    """Select only the columns of the sample storage schema."""
    return df.select("metric", "job", "instance", "labels", "ts", "val")


def sample_key_columns() -> list[Column | str]:
    """Return the columns that uniquely identify a stored sample: its series and timestamp."""
    return ["metric", *TARGET_LABELS, label_set("labels").alias("label_set"), "ts"]


def format_samples(samples: DataFrame) -> DataFrame:
    """Replace the label map of stored samples with ``label_text``."""
    return samples.withColumn(
        "labels", label_text(label_set("labels"))
    ).withColumnRenamed("labels", "label_text")


def get_recent_samples(
    samples: DataFrame, predicate: Column, duration: timedelta = HOUR
) -> DataFrame:
    """Return the deduplicated samples matching ``predicate`` within ``duration`` of the latest row of any series."""
    max_ts_micros = F.lit(samples.agg(F.unix_micros(F.max("ts"))).first()[0]).cast(
        "long"
    )
    # Use a literal bound so that the filter is pushed down to the scan and skips old files.
    return deduplicate_samples(
        samples.filter(
            predicate
            & (F.col("ts") > F.timestamp_micros(max_ts_micros - to_micros(duration)))
        )
    )


def compute_value_spans(samples: DataFrame, grid: TimeGrid = DEFAULT_GRID) -> DataFrame:
    """Compute the range ``first_tick`` to ``last_tick`` in which each sample is the current value of its series.

    ``final_tick`` is the last tick at which the series has any value. It requires a second shuffle
    of the packs, which Spark prunes if the column is unused.
    """
    final_tick = F.max("last_tick").over(Window.partitionBy(*SERIES_COLUMNS))
    packed = with_labels(grid.packs(samples).withColumn("final_tick", final_tick))
    spans = unpack_samples(packed).withColumns(
        {
            "first_tick": F.greatest("first_tick", grid.first_tick("ts")),
            "last_tick": F.least(
                "last_tick", grid.last_tick("ts"), grid.first_tick("next_ts") - 1
            ),
        }
    )
    return spans.filter(F.col("first_tick") <= F.col("last_tick")).drop(
        "chunk", "next_ts"
    )


def explode_ticks(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per ``tick``."""
    return spans.withColumn("tick", F.explode(F.sequence("first_tick", "last_tick")))


def resample(samples: DataFrame, grid: TimeGrid = DEFAULT_GRID) -> DataFrame:
    """Resample each series onto the grid, forward-filling values within the lookback window.

    ``ts`` is the tick time, ``sample_ts`` the original sample time, and ``is_current`` flags each series' last row.
    """
    return explode_ticks(compute_value_spans(samples, grid)).select(
        *SERIES_COLUMNS,
        "labels",
        "label_text",
        grid.time_of("tick").alias("ts"),
        "val",
        F.col("ts").alias("sample_ts"),
        (F.col("tick") == F.col("final_tick")).alias("is_current"),
    )


def scale(df: DataFrame, predicate: Column, divisor: float) -> DataFrame:
    """Divide the values matching ``predicate`` by ``divisor``, e.g. to chart milliseconds as seconds."""
    return df.withColumn(
        "val", F.when(predicate, F.col("val") / divisor).otherwise(F.col("val"))
    )


def aggregate_by_labels(
    df: DataFrame, labels: Sequence[str], agg_fn: Callable[[str], Column] = F.sum
) -> DataFrame:
    """Aggregate ``val`` across series, grouped by ``labels`` and timestamp."""
    return df.groupBy(*(label(name).alias(name) for name in labels), "ts").agg(
        agg_fn("val").alias("val")
    )


def sum_metrics_by_labels(
    df: DataFrame, labels: Sequence[str], metrics: Mapping[str, str]
) -> DataFrame:
    """Sum by ``labels`` and timestamp, pivoting each of ``metrics`` into a column that is null where it has no series."""
    sums = (
        F.sum(F.when(F.col("metric") == metric, F.col("val"))).alias(column)
        for column, metric in metrics.items()
    )
    return df.groupBy(*(label(name).alias(name) for name in labels), "ts").agg(*sums)


def compute_metric_ratio(
    df: DataFrame,
    numerator: str,
    denominator: str,
    on: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Divide two metrics, each summed by the ``on`` labels, then sum the ratios by the subset ``by``.

    Groups missing either metric are dropped, and division by zero gives null. Both metrics are
    summed in a single aggregation to avoid a join.
    """
    metric_sums = sum_metrics_by_labels(
        df, on, {"_numerator": numerator, "_denominator": denominator}
    )
    matched = metric_sums.filter(
        F.col("_numerator").isNotNull() & F.col("_denominator").isNotNull()
    )
    return matched.groupBy(*by, "ts").agg(
        F.sum(F.try_divide("_numerator", "_denominator")).alias("val")
    )


def count_values(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Compute the ``series_count`` of each distinct ``val``, grouped by ``labels`` and timestamp."""
    grouped = df.groupBy(*(label(name).alias(name) for name in labels), "ts", "val")
    return grouped.agg(F.count("*").alias("series_count"))


def compute_metric_totals(df: DataFrame) -> DataFrame:
    """Compute ``series_count`` and ``total`` per metric and timestamp."""
    return df.groupBy("metric", "ts").agg(
        F.count("*").alias("series_count"), F.sum("val").alias("total")
    )


def to_metric_samples(
    aggregated: DataFrame, metric: str, labels: Sequence[str]
) -> DataFrame:
    """Convert the output of :func:`aggregate_by_labels` to samples of a new metric."""
    target_columns = {
        name: F.col(name) if name in labels else F.lit("") for name in TARGET_LABELS
    }
    other_labels = create_label_map(
        {name: F.col(name) for name in labels if name not in TARGET_LABELS}
    )
    columns = {
        "metric": F.lit(metric),
        **target_columns,
        "labels": F.map_from_entries(label_set(other_labels)),
    }
    return select_sample_columns(aggregated.withColumns(columns))


def get_current_values(samples: DataFrame) -> DataFrame:
    """Return the latest sample of each series, with ``val_rank`` ranking it by descending value within its metric."""
    candidates = unpack_samples(
        pack_within_partitions(
            samples.withColumn("chunk", F.lit(0)), _UNBOUNDED_DURATION
        )
    )
    latest_samples = candidates.groupBy(*SERIES_COLUMNS).agg(
        F.max(F.struct("ts", "val")).alias("newest")
    )
    current_values = with_labels(latest_samples).select(
        *SERIES_DISPLAY_COLUMNS, "newest.*"
    )
    return rank_within_groups(
        current_values,
        ["metric"],
        [F.desc("val"), "job", "instance", "label_text"],
        "val_rank",
    )


def get_label_values(samples: DataFrame) -> DataFrame:
    """Return the distinct non-empty values of each label per metric, regardless of sample values."""
    raw_series = samples.select(
        "metric",
        *TARGET_LABELS,
        F.map_entries(labels_or_empty("labels")).alias("entries"),
    )
    target_entries = F.map_entries(
        create_label_map({name: F.col(name) for name in TARGET_LABELS})
    )
    return (
        raw_series.distinct()
        .select(
            "metric",
            F.inline(F.concat(target_entries, "entries")).alias(
                "label_name", "label_value"
            ),
        )
        .filter(F.col("label_value") != "")
        .distinct()
    )


def estimate_series_cardinality(samples: DataFrame) -> DataFrame:
    """Count rows and estimate distinct series per job, metric and hour, regardless of sample values."""
    series_hash = F.xxhash64("instance", label_set("labels"))
    grouped = samples.groupBy(
        "job", "metric", floor_timestamp("ts", HOUR).alias("hour_start")
    )
    hourly_stats = grouped.agg(
        F.count("*").alias("sample_rows"), distinct_sketch(series_hash).alias("sketch")
    )
    return hourly_stats.withColumn(
        "series_count", estimate_distinct_count("sketch", "sample_rows")
    ).drop("sketch")
