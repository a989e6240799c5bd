"""Batch access to the result tables written by any of the streaming jobs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import SparkSession

from staylens.functions.clock import DAY
from staylens.sources.tables import ResultTable
from staylens.streaming.metric_store import INCREASES, STORE
from staylens.streaming.rated_tables import ARCHIVE, RECONCILIATION, RATING_MIX

_SUMMARIES_BY_NAME = {
    summary.name: summary
    for summary in (ARCHIVE, RECONCILIATION, INCREASES, RATING_MIX, STORE)
}


def open_table(
    spark: SparkSession,
    path: str,
    time_column: str | None = None,
    period: timedelta = DAY,
) -> ResultTable:
    """Open the result table at ``path`` for a batch job, configured to merge partial results appended by a stream."""
    summary = _SUMMARIES_BY_NAME.get(ResultTable(spark, path).kind)
    return ResultTable(spark, path, time_column, period, gather=True, summary=summary)
