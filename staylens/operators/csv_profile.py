"""Infer column names and types for CSV files whose schema is unknown and may differ between files.

Spark's built-in inference produces one schema for a whole directory. This module infers one per
file, in a single pass over all files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def profile_columns(files_df: DataFrame) -> DataFrame:
    """Parse archived files, given as ``file_name`` and ``csv_text``, and profile them with :func:`profile_records`."""
    lines = F.array_remove(
        F.regexp_extract_all("csv_text", F.lit(_RECORD_PATTERN), 1), ""
    )
    return profile_records(
        files_df.select("file_name", lines.alias("lines"))
        .withColumn("header", _split_fields(F.get("lines", 0)))
        .select(
            "file_name", "header", F.posexplode_outer("lines").alias("line_no", "line")
        )
        .withColumns(
            {"fields": _split_fields(F.col("line")), "is_header": F.col("line_no") == 0}
        )
    )


def profile_records(records_df: DataFrame) -> DataFrame:
    """Profile each column of each file, given records in the format returned by ``text_files.read_csv_records``.

    ``inferred_type`` is the narrowest of bigint, double and string that can represent all of the column's
    non-empty values. Blank lines and fields with no corresponding header are ignored.
    """
    cells_df = records_df.select(
        "*", F.posexplode_outer("header").alias("position", "name")
    )
    value = F.when(
        ~F.col("is_header"), F.nullif(F.get("fields", "position"), F.lit(""))
    )
    column_stats_df = (
        cells_df.filter(F.col("position").isNotNull())
        .withColumn("value", value)
        .groupBy("file_name", "position", "name")
        .agg(
            F.count_if(~F.col("is_header")).alias("records"),
            F.count("value").alias("filled"),
            F.bool_and(
                F.when(F.col("value").isNotNull(), _is_bigint(F.col("value")))
            ).alias("all_bigint"),
            F.bool_and(F.col("value").rlike(_DECIMAL_PATTERN)).alias("all_double"),
        )
    )
    inferred_type = (
        F.when(F.col("all_bigint"), "bigint")
        .when(F.col("all_double"), "double")
        .otherwise("string")
    )
    return column_stats_df.select(
        "file_name",
        (F.col("position") + 1).alias("column_no"),
        F.coalesce("name", F.lit("")).alias("column_name"),
        inferred_type.alias("inferred_type"),
        "records",
        (F.col("records") - F.col("filled")).alias("empty_values"),
    )


def _split_fields(line: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(
            F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
        ),
        _unquote,
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def _is_bigint(value: Column) -> Column:
    return value.rlike(_INTEGER_PATTERN) & value.try_cast("bigint").isNotNull()
