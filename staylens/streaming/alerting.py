"""Alert rule evaluation on the live sample stream.

Each tick is evaluated once, as soon as a monitored sample arrives that is more than ``lateness`` newer.
Samples that arrive after that only affect subsequent ticks. Each micro-batch uses the same operators as
batch evaluation of historical data. The state kept between batches consists of the samples that future
ticks may still use and the alert runs that have not been fully reported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.operators import alerts, notifications, series
from staylens.operators.alerts import DEFAULT_ALERT_RULES, AlertRule
from staylens.operators.notifications import NOTIFICATION_INTERVAL
from staylens.operators.series import DEFAULT_GRID, TimeGrid
from staylens.sources.commits import BatchId
from staylens.sources.tables import ResultTable, append_idempotent
from staylens.sources.topics import Topic
from staylens.sources.workspace import materialize
from staylens.streaming.runner import Progress, start_foreach_batch

# Called with the alert runs so far, a predicate matching the newly evaluated ``tick`` values, and the batch ID.
ReportHandler = Callable[[DataFrame, Column, BatchId], None]


def start_alert_transitions(
    samples: DataFrame,
    table_path: str,
    progress: Progress,
    rules: Sequence[AlertRule] = DEFAULT_ALERT_RULES,
    grid: TimeGrid = DEFAULT_GRID,
    lateness: timedelta = timedelta(0),
) -> StreamingQuery:
    """Append a row with the rule's labels and annotations to a table whenever an alert starts firing or is resolved."""

    def append_transitions(
        runs_df: DataFrame, is_new_tick: Column, batch: BatchId
    ) -> None:
        append_idempotent(
            alerts.get_alert_transitions(runs_df, rules, grid)
            .filter(is_new_tick)
            .drop("tick"),
            table_path,
            batch,
        )

    return _start_rule_evaluation(
        samples, append_transitions, 1, progress, rules, grid, lateness
    )


def start_notifications(
    samples: DataFrame,
    outbox: Topic,
    progress: Progress,
    rules: Sequence[AlertRule] = DEFAULT_ALERT_RULES,
    interval: timedelta = NOTIFICATION_INTERVAL,
    grid: TimeGrid = DEFAULT_GRID,
    lateness: timedelta = timedelta(0),
) -> StreamingQuery:
    """At every multiple of ``interval``, publish one message with all firing and newly resolved alerts."""
    if interval < grid.step or interval % grid.step:
        raise ValueError("the sending interval must be a multiple of the step")
    interval_ticks = interval // grid.step

    def publish_notifications(
        runs_df: DataFrame, is_new_tick: Column, batch: BatchId
    ) -> None:
        due_alerts_df = (
            notifications.get_due_alerts(runs_df, interval_ticks, rules, grid)
            .filter(is_new_tick)
            .drop("tick")
        )
        outbox.publish(notifications.encode(due_alerts_df), batch)

    outbox.create()
    return _start_rule_evaluation(
        samples, publish_notifications, interval_ticks, progress, rules, grid, lateness
    )


def _start_rule_evaluation(
    samples: DataFrame,
    report_handler: ReportHandler,
    report_interval_ticks: int,
    progress: Progress,
    rules: Sequence[AlertRule],
    grid: TimeGrid,
    lateness: timedelta,
) -> StreamingQuery:
    state_table = ResultTable(samples.sparkSession, f"{progress.path}/open")

    def union_with_state(df: DataFrame, state_column: str) -> DataFrame:
        if not state_table.exists():
            return df
        return df.unionByName(
            state_table.read()
            .filter(F.col(state_column).isNotNull())
            .select(f"{state_column}.*")
        )

    def evaluate_batch(batch_df: DataFrame, batch: BatchId) -> None:
        if state_table.includes(batch):
            return
        monitored_df = materialize(
            alerts.get_monitored_spans(
                union_with_state(batch_df, "sample"), rules, grid
            ).drop("final_tick")
        )
        watermark_tick = grid.horizon(monitored_df, lateness, state_table.bookmark())
        prev_watermark, watermark = (
            F.lit(tick).cast("long")
            for tick in (state_table.bookmark(), watermark_tick)
        )

        spans_df = (
            alerts.get_active_spans(monitored_df, rules)
            .withColumns(
                {
                    "first_tick": F.greatest("first_tick", prev_watermark + 1),
                    "last_tick": F.least("last_tick", watermark),
                }
            )
            .filter(F.col("first_tick") <= F.col("last_tick"))
        )
        runs_df = materialize(
            alerts.build_alert_runs(union_with_state(spans_df, "run"), rules, grid)
        )
        report_handler(
            runs_df,
            (prev_watermark.isNull() | (F.col("tick") > prev_watermark))
            & (F.col("tick") <= watermark),
            batch,
        )

        last_report_tick = watermark - F.pmod(watermark, F.lit(report_interval_ticks))
        unexpired_samples_df = monitored_df.filter(
            F.col("last_tick") > watermark
        ).select(F.struct(*batch_df.columns).alias("sample"))
        open_runs_df = runs_df.filter(F.col("last_tick") >= last_report_tick).select(
            F.struct(*spans_df.columns).alias("run")
        )
        state_table.replace(
            unexpired_samples_df.unionByName(open_runs_df, allowMissingColumns=True),
            batch,
            bookmark=watermark_tick,
        )

    return start_foreach_batch(
        series.select_sample_columns(samples.filter(alerts.matches_any_rule(rules))),
        evaluate_batch,
        progress,
    )
