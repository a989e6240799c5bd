"""Batch and streaming readers for stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.sources.files import FileSystem
from staylens.sources.schemas import TABLE_SCHEMAS

# Amount of stored text that justifies a separate parsing or tokenizing task.
TEXT_BYTES_PER_TASK = 128 << 10
# Limit the micro-batch size so that a failure late in a backlog reprocesses only one batch.
MAX_BATCH_BYTES = 64 << 30
_ROW_GROUP_BYTES = 128 << 20
_SMALL_FILE_COUNT = 64


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path in a dataset directory. It may be a single file or a directory of files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table from a dataset directory, using an explicit schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def load_config(spark: SparkSession, config_dir: str, name: str) -> DataFrame:
    """Load a config table from ``<name>.json`` (a hand-written array of rows), falling back to Parquet."""
    path = f"{config_dir.rstrip('/')}/{name}.json"
    if FileSystem(spark, path).exists(path):
        return spark.read.json(
            path, TABLE_SCHEMAS[name], multiLine=True, mode="FAILFAST"
        )
    return load(spark, config_dir, name)


def load_repartitioned(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_task: int = TEXT_BYTES_PER_TASK,
) -> DataFrame:
    """Load a table and repartition it with :func:`spread` for expensive per-row work such as parsing or tokenizing."""
    return spread(
        load(spark, data_dir, name),
        get_table_path(data_dir, name),
        bytes_per_task=bytes_per_task,
    )


def spread(
    df: DataFrame,
    path: str,
    splittable: bool = True,
    bytes_per_task: int = TEXT_BYTES_PER_TASK,
) -> DataFrame:
    """Repartition a DataFrame read from ``path`` if the scan would leave most cores idle.

    A single task reads an entire Parquet row group, or an entire file if it is not ``splittable``. Parsing
    text is far more expensive than shuffling it. Inputs with enough files or row groups are returned unchanged.
    """
    file_sizes = FileSystem(df.sparkSession, path).file_sizes(path, _SMALL_FILE_COUNT)
    if not file_sizes:
        return df
    num_splits = len(file_sizes) + (
        sum(size // _ROW_GROUP_BYTES for size in file_sizes) if splittable else 0
    )
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        sum(file_sizes) // bytes_per_task,
    )
    return df.repartition(num_partitions) if num_partitions > 2 * num_splits else df


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in a dataset directory as a stream, without copying its files."""
    return stream_parquet(
        spark, get_table_path(data_dir, name), TABLE_SCHEMAS[name], MAX_BATCH_BYTES
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path`` recursively, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(path)
