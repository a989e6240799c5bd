"""Commands for inspecting data and maintaining result tables."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from staylens.cli.arguments import RAW_ARG, TABLE_ARG, CommandGroup, argument, instant
from staylens.operators.csv_profile import profile_records
from staylens.plans.catalog import get_all_queries
from staylens.sources.tables import ResultTable, is_result_table, read_table
from staylens.sources.text_files import read_csv_records
from staylens.streaming.summaries import open_table

command = CommandGroup()

_OUTPUT = argument(
    "--output",
    "write the result to this new Parquet folder instead of showing its first rows",
)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


@command(
    argument(
        "name", "one of: %(choices)s", choices=sorted(get_all_queries()), metavar="name"
    ),
    argument("dataset", "the dataset folder"),
    _OUTPUT,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a dataset directory."""
    _write_or_show(get_all_queries()[args.name](spark, args.dataset), args.output)


@command(RAW_ARG, _OUTPUT)
def profile(spark: SparkSession, args: Namespace) -> None:
    """Infer the column names and types of each raw CSV file."""
    _write_or_show(profile_records(read_csv_records(spark, args.raw)), args.output)


@command(TABLE_ARG, _OUTPUT)
def show(spark: SparkSession, args: Namespace) -> None:
    """Show a job's output table, or export it as plain Parquet."""
    is_managed = is_result_table(spark, args.table)
    _write_or_show(
        (
            open_table(spark, args.table).read()
            if is_managed
            else read_table(spark, args.table)
        ),
        args.output,
    )


@command(
    TABLE_ARG,
    argument(
        "--before",
        "leave the periods that begin at this ISO time or later",
        type=instant,
    ),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the time partitions that a stream has appended to, so they need no merging on read."""
    open_table(spark, args.table).compact(args.before)


@command(TABLE_ARG)
def superseded(spark: SparkSession, args: Namespace) -> None:
    """List the directories that a result table no longer needs."""
    for path in ResultTable(spark, args.table).superseded_paths():
        print(path)
