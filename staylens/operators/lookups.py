"""Join a large, possibly skewed fact table to a lookup table with one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.sources.workspace import materialize

BROADCAST_THRESHOLD_BYTES = 64 << 20
ROWS_PER_TASK = 2_000_000
# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows and needs no salting.
MAX_SALTED_KEYS = 10_000


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Inner join on ``join_key``, using a broadcast join if the lookup is small and a salted join otherwise."""
    lookup_df = materialize(lookup_df)
    estimated_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if estimated_bytes <= broadcast_bytes:
        return facts_df.join(F.broadcast(lookup_df), join_key)
    return _salted_join(facts_df, lookup_df, join_key, rows_per_task)


def _salted_join(
    facts_df: DataFrame, lookup_df: DataFrame, join_key: str, rows_per_task: int
) -> DataFrame:
    """Run a shuffle join, salting each hot key across a number of tasks proportional to its row count."""
    hot_keys_df = materialize(
        facts_df.groupBy(join_key)
        .agg(F.ceil(F.count("*") / rows_per_task).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(MAX_SALTED_KEYS)
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(F.broadcast(hot_keys_df), join_key, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    # Salting by input partition ID also spreads duplicate rows across tasks, which a row hash would not.
    salted_facts_df = add_salt(facts_df, F.pmod(F.spark_partition_id(), num_salts))
    replicated_lookup_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts_df.join(replicated_lookup_df, [join_key, "_salt"]).drop("_salt")
