"""Incrementally maintained daily review statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import moments
from staylens.operators.messages import decode_rated
from staylens.operators.statistics import (
    MEASURES,
    summarise_by_day,
    merge_daily_summaries,
)
from staylens.sources.commits import BatchId
from staylens.sources.tables import ResultTable


def merge_load(records: DataFrame, load_id: str, table_path: str) -> None:
    """Merge a load of rated records into the stored daily summaries. Idempotent per ``load_id``.

    Late-arriving records update the days they belong to, without reprocessing earlier loads.
    """
    table = ResultTable(records.sparkSession, table_path)
    table.merge(
        summarise_by_day(decode_rated(records)),
        merge_daily_summaries,
        BatchId(writer=load_id),
    )


def read_daily_statistics(spark: SparkSession, table_path: str) -> DataFrame:
    """Return statistics per UTC ``stat_date`` across all merged loads."""
    return (
        ResultTable(spark, table_path)
        .read()
        .select("stat_date", *moments.statistics(MEASURES))
    )
