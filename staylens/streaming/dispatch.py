"""Consumers of the statistics topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.operators.gauges import get_current_gauges
from staylens.operators.messages import STATISTICS_FIELDS, decode_statistics
from staylens.operators.statistics import latest_revisions
from staylens.sources.tables import ResultTable
from staylens.sources.topics import Topic
from staylens.streaming.runner import Progress, start_aggregation, start_summary_merge


def start_gauges(
    statistics: Topic, table_path: str, progress: Progress
) -> StreamingQuery:
    """Maintain the seven gauges and the message counter in a ``metric``/``val`` table for polling."""
    gauges_df = get_current_gauges(statistics.stream())
    return start_aggregation(
        gauges_df, ResultTable(gauges_df.sparkSession, table_path).replace, progress
    )


def start_latest_windows(
    statistics: Topic, table_path: str, progress: Progress
) -> StreamingQuery:
    """Maintain the latest revision of each window. A late-arriving revision never overwrites a newer one."""
    revisions_df = decode_statistics(statistics.stream())
    table = ResultTable(revisions_df.sparkSession, table_path, "window_start")
    return start_summary_merge(
        revisions_df, latest_revisions, latest_revisions, table, progress
    )


def read_latest_windows(spark: SparkSession, table_path: str) -> DataFrame:
    """Read each window's latest statistics, publish time and revision count."""
    latest_df = ResultTable(spark, table_path).read()
    return latest_df.select(
        *STATISTICS_FIELDS, F.col("msg_time").alias("published_at"), "revisions"
    )
