"""Readers and writers for review data in CSV and JSON Lines format.

CSV follows RFC 4180: quotes are escaped by doubling and quoted fields may span lines. Such files are
not splittable, so each is read by a single task; large datasets should be supplied as many files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.columns import with_columns_once
from staylens.operators.lookups import lookup_join
from staylens.sources.workspace import stage_table

# Column limit of Spark's CSV parser.
MAX_COLUMNS = 20_480
_COLUMN_COUNT_TIERS = (32, 1024, MAX_COLUMNS)
_NUM_SUBFOLDERS = 64
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_labelled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``review`` and ``rating`` by position, ignoring the header names.

    Empty and missing fields are null, extra fields are ignored, and a rating is null unless it
    is a plain 32-bit integer. Partition columns are preserved.
    """
    # CRLF auto-detection would also rewrite line breaks inside quoted reviews, so split records on LF.
    # The CR of a blank line is skipped as a comment, and the CR after a last field is stripped below.
    records_df = spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema="review string, rating string, odd_record string",
        columnNameOfCorruptRecord="odd_record",
        multiLine=True,
        lineSep="\n",
        comment="\r",
    )
    is_single_unquoted_field = F.col("rating").isNull() & ~F.col("odd_record").rlike(
        r'\A[\r\n]*"'
    )
    review = F.when(is_single_unquoted_field, _strip_trailing_cr("review")).otherwise(
        F.col("review")
    )
    return records_df.withColumns(
        {"review": review, "rating": _parse_strict_int(_strip_trailing_cr("rating"))}
    ).drop("odd_record")


def _parse_strict_int(field: Column) -> Column:
    return F.regexp_extract(field, r"\A[+-]?[0-9]+\z", 0).try_cast("int")


def _strip_trailing_cr(field: Column | str) -> Column:
    return F.regexp_replace(field, r"\r\z", "")


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a schema, taking column names from the header and inferring types from all rows."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, multiLine=True, inferSchema=True
    )


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with arbitrary schemas, returning each record's ``fields``, ``header`` and ``file_name``.

    Header rows are included and flagged with ``is_header``. Empty fields are null.
    """
    for max_columns in _COLUMN_COUNT_TIERS:
        records_df = stage_table(
            _read_fields_by_position(spark, path, max_columns), "records"
        )
        header = F.min_by("fields", "number").alias("header")
        headers_df = records_df.groupBy("file").agg(
            F.min("number").alias("first"), header
        )
        # A header close to the column limit may have been truncated, so retry with the next tier.
        if headers_df.filter(F.size("header") > max_columns // 2).isEmpty():
            break
    is_header = (F.col("number") == F.col("first")).alias("is_header")
    return lookup_join(records_df, headers_df, "file").select(
        "file_name", "header", "fields", is_header
    )


def _read_fields_by_position(
    spark: SparkSession, path: str, max_columns: int
) -> DataFrame:
    """Read up to ``max_columns`` fields per record. Line endings are handled as in :func:`read_labelled_csv`."""
    column_names = [f"field_{index}" for index in range(max_columns)]
    records_df = spark.read.options(**{**_CSV_OPTIONS, "header": False}).csv(
        path,
        schema=", ".join(f"{name} string" for name in [*column_names, "record"]),
        columnNameOfCorruptRecord="record",
        multiLine=True,
        lineSep="\n",
        comment="\r",
        recursiveFileLookup=True,
    )
    # If a record has fewer fields than the schema, the corrupt record column holds its text without the line ending.
    num_trailing_empty = F.zeroifnull(
        F.length("record") - F.length(F.rtrim("record", F.lit(",")))
    )
    ends_in_quoted_cr = F.rtrim("record", F.lit(",")).endswith('\r"')
    last_non_null_index = F.array_max(
        F.transform(
            "fields", lambda field, index: F.when(field.isNotNull(), index).otherwise(0)
        )
    )

    def strip_line_ending(field: Column, index: Column) -> Column:
        should_strip = (index == F.col("last")) & ~ends_in_quoted_cr
        return F.when(
            should_strip, F.nullif(_strip_trailing_cr(field), F.lit(""))
        ).otherwise(field)

    records_df = records_df.select(
        F.col("_metadata.file_path").alias("file"),
        "_metadata.file_name",
        F.monotonically_increasing_id().alias("number"),
        F.expr(f"array({', '.join(column_names)})").alias("fields"),
        "record",
    )
    return (
        with_columns_once(records_df, last=last_non_null_index)
        .withColumn("fields", F.transform("fields", strip_line_ending))
        .withColumn(
            "fields", F.slice("fields", 1, last_non_null_index + 1 + num_trailing_empty)
        )
        .drop("record", "last")
    )


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with arbitrary schemas into string columns, matched by lowercased header name.

    If a header has duplicate names, the first occurrence is used. Empty and missing fields are null.
    """
    records_df = read_csv_records(spark, path)
    records_df = records_df.withColumn(
        "header",
        F.transform("header", lambda name: F.lower(F.coalesce(name, F.lit("")))),
    )
    positions_df = records_df.filter("is_header").select(
        F.posexplode("header").alias("place", "name")
    )
    column_positions = (
        positions_df.groupBy("name")
        .agg(F.min("place").alias("place"))
        .orderBy("place", "name")
        .take(MAX_COLUMNS + 1)
    )
    if len(column_positions) > MAX_COLUMNS:
        raise ValueError(f"the headers at {path} name more than {MAX_COLUMNS} columns")
    columns = (
        F.get("fields", F.array_position("header", name).cast("int") - 1).alias(name)
        for name, _ in column_positions
    )
    return records_df.filter(~F.col("is_header")).select(*columns)


def read_named_columns(
    spark: SparkSession, path: str, text_column: str, label_column: str
) -> DataFrame:
    """Like :func:`read_labelled_csv`, but read ``review`` from ``text_column`` and ``rating`` from ``label_column``."""
    df = read_csv_as_text(spark, path)
    required_columns = [text_column.lower(), label_column.lower()]
    if missing_columns := [name for name in required_columns if name not in df.columns]:
        raise ValueError(f"no header at {path} has the column {missing_columns[0]}")
    review, rating = (F.col(str(df.columns.index(name))) for name in required_columns)
    positional_df = df.toDF(*map(str, range(len(df.columns))))
    return positional_df.select(
        review.alias("review"), _parse_strict_int(rating).alias("rating")
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files, each with a header, that round-trip unchanged."""
    # In a single-column DataFrame, a null would be written as a blank line, which readers skip.
    (df.fillna("") if len(df.columns) == 1 else df).write.options(**_CSV_OPTIONS).csv(
        path, lineSep="\n"
    )


def write_jsonl(df: DataFrame, path: str) -> None:
    """Write a new directory of JSON Lines files with one object per row, including null fields."""
    if df.columns:
        df.write.json(path, ignoreNullFields=False, lineSep="\n")
    else:
        df.select(F.lit("{}")).write.text(path)


def unpack_unnamed(deliveries: DataFrame, path: str) -> None:
    """Write each archived ``csv_text`` to its own file in a flat directory, with Spark-generated file names."""
    deliveries.select("csv_text").write.option("maxRecordsPerFile", 1).text(path)


def unpack_deliveries(deliveries: DataFrame, path: str) -> None:
    """Extract archived files (``file_id``, ``file_name``, ``csv_text``) into a directory.

    Each file gets its own partition, from which :func:`read_labelled_files` recovers its name. Partitions
    are grouped into hash buckets (``shelf``), so no directory grows too large and one task lists a whole bucket.
    """
    files_df = deliveries.select(
        F.pmod(F.xxhash64("file_id"), _NUM_SUBFOLDERS).alias("shelf"),
        F.concat_ws("_", "file_id", "file_name").alias("delivery"),
        "csv_text",
    )
    files_df.write.partitionBy("shelf", "delivery").text(path)


def read_labelled_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the labelled records in an unpacked directory, each with its original ``file_name``."""
    records_df = read_labelled_csv(spark, path)
    partition_value = (
        F.col("delivery") if "delivery" in records_df.columns else F.lit("")
    )
    return records_df.select(
        F.regexp_replace(partition_value, r"\A-?[0-9]+_", "").alias("file_name"),
        "review",
        "rating",
    )
