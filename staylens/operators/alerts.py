"""Evaluate alert rules, which fire once a condition on a metric has held for a minimum duration."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta
from functools import partial, reduce
from string import Formatter
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.clock import duration_to_steps
from staylens.operators import series
from staylens.operators.packs import SERIES_COLUMNS
from staylens.operators.runs import merge_adjacent_spans
from staylens.operators.series import COMPARISONS, DEFAULT_GRID, TimeGrid
from staylens.sources.workspace import materialize

ALERT_KEY_COLUMNS = (*SERIES_COLUMNS, "alertname")
ALERT_DISPLAY_COLUMNS = ("alertname", "job", "instance", "label_text")
# Initial lookback for finding the start of runs that began before the range, and its multiplier on each further pass.
INITIAL_LOOKBACK = timedelta(hours=1)
_LOOKBACK_GROWTH_FACTOR = 8
# Targets are hashed into this many buckets to bound the size of the filter used when extending the lookback.
_TARGET_BUCKETS = 4096


@dataclass(frozen=True)
class AlertRule:
    """A rule that is active for a series of ``metric`` with the ``matchers`` labels while ``value <comparison> bound``.

    Each entry of ``labels`` and ``texts`` becomes a column of the rule's alerts. Texts are templates
    in which ``{name}`` is replaced with the value of that series label.
    """

    name: str
    metric: str
    comparison: str
    bound: float
    hold: timedelta = timedelta(minutes=2)
    matchers: Mapping[str, str] = field(default_factory=dict)
    labels: Mapping[str, str] = field(default_factory=dict)
    texts: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.comparison not in COMPARISONS:
            raise ValueError(
                f"rule {self.name}: the comparison must be one of {', '.join(COMPARISONS)}"
            )

    @classmethod
    def from_config(cls, config: Mapping[str, Any]) -> AlertRule:
        """Build a rule from its JSON config, which uses ``hold_seconds`` instead of ``hold``."""
        settings = dict(config)
        if "hold_seconds" in settings:
            settings["hold"] = timedelta(seconds=settings.pop("hold_seconds"))
        return cls(**settings)

    def selection(self) -> Column:
        """Return a predicate for samples that match the rule's metric and label matchers."""
        return series.build_series_filter(self.metric, **self.matchers)

    def holds(self) -> Column:
        """Return a predicate for matching samples that also meet the rule's threshold condition."""
        return self.selection() & series.threshold(self.comparison, self.bound)


# Default rules, including the severity and message templates used in notifications.
DEFAULT_ALERT_RULES = (
    AlertRule(
        "service_down",
        "up",
        "==",
        0,
        labels={"severity": "page"},
        texts={
            "summary": "Instance {instance} down",
            "description": "{instance} of job {job} has been down for more than 2 minutes.",
        },
    ),
    AlertRule(
        "high_load",
        "node_load1",
        ">",
        0.5,
        labels={"severity": "page"},
        texts={
            "summary": "Instance {instance} under high load",
            "description": "{instance} of job {job} is under high load.",
        },
    ),
)


def matches_any_rule(rules: Sequence[AlertRule]) -> Column:
    """Return a predicate for samples that match the metric and label matchers of any rule."""
    if not rules or len({rule.name for rule in rules}) < len(rules):
        raise ValueError(
            "there must be at least one alert rule, and no two with the same name"
        )
    return reduce(operator.or_, (rule.selection() for rule in rules))


def get_monitored_spans(
    samples_df: DataFrame, rules: Sequence[AlertRule], grid: TimeGrid = DEFAULT_GRID
) -> DataFrame:
    """Apply ``series.compute_value_spans`` to the samples monitored by any rule."""
    return series.compute_value_spans(samples_df.filter(matches_any_rule(rules)), grid)


def get_active_spans(spans_df: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Explode the output of :func:`get_monitored_spans` into one row per span and rule whose condition it meets."""
    alert_names = F.array(*(F.when(rule.holds(), rule.name) for rule in rules))
    active_df = spans_df.withColumn("alertname", F.explode(alert_names)).filter(
        F.col("alertname").isNotNull()
    )
    return active_df.select(
        *ALERT_KEY_COLUMNS, "first_tick", "last_tick", F.col("val").alias("peak")
    )


def build_alert_runs(
    spans_df: DataFrame, rules: Sequence[AlertRule], grid: TimeGrid = DEFAULT_GRID
) -> DataFrame:
    """Merge adjacent active spans into runs and add ``firing_tick``, the tick at which a run fires if still active."""
    hold_ticks = _value_by_rule(
        rules, lambda rule: F.lit(duration_to_steps(rule.hold, grid.step))
    )
    return series.with_labels(
        merge_adjacent_spans(spans_df, ALERT_KEY_COLUMNS)
    ).withColumn("firing_tick", F.col("first_tick") + hold_ticks)


def get_annotation_names(rules: Sequence[AlertRule]) -> list[str]:
    """Return the distinct label and text names across all rules."""
    return list(
        dict.fromkeys(name for rule in rules for name in (*rule.labels, *rule.texts))
    )


def notes(rules: Sequence[AlertRule]) -> list[Column]:
    """Return a column for each label and rendered text, null where the run's rule does not define it."""
    return [
        _value_by_rule(rules, partial(_render_annotation, name=name)).alias(name)
        for name in get_annotation_names(rules)
    ]


def compute_alert_states(
    samples_df: DataFrame,
    rules: Sequence[AlertRule] = DEFAULT_ALERT_RULES,
    grid: TimeGrid = DEFAULT_GRID,
) -> DataFrame:
    """Return one row per rule, series and tick at which the rule is active, with state pending or firing.

    A run may have started at any time before the grid's start, so ``samples_df`` must include that history.
    The lookback is extended only for the metrics and targets of runs still active at the grid's start,
    and only about as far back as those runs began.
    """
    runs_df = _get_runs_in_range(samples_df, rules, grid).select(
        "*", grid.time_of("first_tick").alias("active_at"), *notes(rules)
    )
    if grid.start:
        runs_df = runs_df.withColumn(
            "first_tick", F.greatest("first_tick", grid.first_tick(F.lit(grid.start)))
        )
    return series.explode_ticks(runs_df).select(
        *ALERT_DISPLAY_COLUMNS,
        grid.time_of("tick").alias("ts"),
        "active_at",
        F.when(F.col("tick") >= F.col("firing_tick"), "firing")
        .otherwise("pending")
        .alias("state"),
        *get_annotation_names(rules),
    )


def get_alert_transitions(
    runs_df: DataFrame, rules: Sequence[AlertRule], grid: TimeGrid = DEFAULT_GRID
) -> DataFrame:
    """Return a firing and a resolved transition, each with its ``tick``, for every run that fired."""
    transitions = F.stack(
        F.lit(2),
        F.lit("firing"),
        "firing_tick",
        F.lit("resolved"),
        F.col("last_tick") + 1,
    )
    fired_df = runs_df.filter(F.col("firing_tick") <= F.col("last_tick")).select(
        "*", transitions.alias("state", "tick")
    )
    active_at = grid.time_of("first_tick").alias("active_at")
    return fired_df.select(
        "tick",
        *ALERT_DISPLAY_COLUMNS,
        grid.time_of("tick").alias("ts"),
        "state",
        active_at,
        *notes(rules),
    )


def alert_episodes(
    samples_df: DataFrame,
    rules: Sequence[AlertRule] = DEFAULT_ALERT_RULES,
    grid: TimeGrid = DEFAULT_GRID,
) -> DataFrame:
    """Return one row per contiguous run of a rule on a series; ``fired_at`` is null if it cleared while pending."""
    has_fired = F.col("firing_tick") <= F.col("last_tick")
    return _get_runs_in_range(samples_df, rules, grid).select(
        *ALERT_DISPLAY_COLUMNS,
        grid.time_of("first_tick").alias("active_at"),
        F.when(has_fired, grid.time_of("firing_tick")).alias("fired_at"),
        grid.time_of(F.col("last_tick") + 1).alias("ended_at"),
        F.col("peak").alias("peak_val"),
    )


def _get_runs_in_range(
    samples_df: DataFrame, rules: Sequence[AlertRule], grid: TimeGrid
) -> DataFrame:
    """Return the runs that overlap the grid's range, extending the lookback until each run's start is found."""

    def compute_runs(df: DataFrame, eval_grid: TimeGrid) -> DataFrame:
        return build_alert_runs(
            get_active_spans(get_monitored_spans(df, rules, eval_grid), rules),
            rules,
            grid,
        )

    if grid.start is None:
        return compute_runs(samples_df, grid)
    target_bucket = F.pmod(F.xxhash64(*series.TARGET_LABELS), F.lit(_TARGET_BUCKETS))
    lookback = max(INITIAL_LOOKBACK, grid.step)
    complete_dfs = []
    while True:
        extended_grid = replace(grid, start=grid.start - lookback)
        runs_df = materialize(
            compute_runs(samples_df, extended_grid).filter(
                F.col("last_tick") >= grid.first_tick(F.lit(grid.start))
            )
        )
        # A run that is active at the first tick of the lookback window may have started even earlier.
        truncated_df = runs_df.filter(
            F.col("first_tick") <= grid.first_tick(F.lit(extended_grid.start))
        )
        metrics, buckets = truncated_df.agg(
            F.collect_set("metric"), F.collect_set(target_bucket)
        ).first()
        if not metrics:
            return reduce(DataFrame.union, complete_dfs, runs_df)
        needs_lookback = F.col("metric").isin(metrics) & target_bucket.isin(buckets)
        complete_dfs.append(runs_df.filter(~needs_lookback))
        samples_df = samples_df.filter(needs_lookback)
        lookback = lookback * _LOOKBACK_GROWTH_FACTOR


def _value_by_rule(
    rules: Sequence[AlertRule], value_fn: Callable[[AlertRule], Column]
) -> Column:
    return F.coalesce(
        *(F.when(F.col("alertname") == rule.name, value_fn(rule)) for rule in rules)
    )


def _render_annotation(rule: AlertRule, name: str) -> Column:
    """Return the rule's label or rendered text template called ``name``, or null if it defines neither."""
    if name not in rule.texts:
        return F.lit(rule.labels.get(name)).cast("string")
    parts = []
    for literal, label_name, _, _ in Formatter().parse(rule.texts[name]):
        parts.append(F.lit(literal))
        if label_name:
            parts.append(series.label(label_name))
    return F.concat(*parts)
