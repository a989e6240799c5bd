"""Shared DataFrame helpers for the corpus operators: column passthrough, row keys and skewed joins."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 4096
# Keys outside this many most frequent ones hold too small a share of the rows to cause straggler tasks.
MAX_SKEWED_KEYS = 100_000


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add working columns beside it, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the columns nested by :func:`pack_rows` and append ``result_cols``, replacing any of the same name."""
    replaced_cols = {name.lower() for name in result_cols}
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in input_cols), *result_cols
    )


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a non-null key that distinguishes rows by content even when their ids are null or duplicated."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [
        expr for name in content_cols for expr in (F.col(name), F.isnull(name))
    ]
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(*hash_inputs).alias("digest"))


def row_hash(df: DataFrame) -> Column:
    """Hash all input columns nested by :func:`pack_rows`, regardless of their types."""
    row_schema = df.schema["row"].dataType.simpleString()
    # Spark cannot hash map or variant types, so fall back to hashing their JSON.
    is_hashable = "map<" not in row_schema and "variant" not in row_schema
    return F.xxhash64("row" if is_hashable else F.to_json("row", {"timeZone": "UTC"}))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def salted_left_join(
    facts_df: DataFrame, lookup_df: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Left join to a lookup table of any size with one row per key, salting the join key to handle skew.

    Fact rows are salted by a hash of ``salt_by``, and each lookup row is replicated only for the salts
    that occur with its key. ``facts_df`` is read twice, so it should be materialized.
    """
    salted_df = facts_df.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALTS))
    )
    salted_lookup_df = salted_df.select(key, "salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "salt"], "left").drop("salt")


def with_salt_counts(
    df: DataFrame, key_sizes_df: DataFrame, key: str, rows_per_salt: int
) -> DataFrame:
    """Add ``parts``, the number of salts the row's key needs: its ``size`` in ``key_sizes_df`` over ``rows_per_salt``.

    Only the ``MAX_SKEWED_KEYS`` largest keys are split, which bounds the broadcast size. This only affects
    partitioning; every row is still processed.
    """
    skewed_keys_df = (
        key_sizes_df.filter(F.col("size") > rows_per_salt)
        .orderBy(F.desc("size"), key)
        .limit(MAX_SKEWED_KEYS)
        .select(key, F.ceil(F.col("size") / rows_per_salt).cast("int").alias("parts"))
    )
    return df.join(F.broadcast(skewed_keys_df), key, "left").fillna({"parts": 1})
