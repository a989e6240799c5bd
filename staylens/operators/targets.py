"""Labels and availability of scrape targets."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.clock import HOUR, floor_tick, millis_between
from staylens.functions.labels import is_finite, label_value, labels_or_empty
from staylens.operators.series import TARGET_LABELS


def get_target_labels(targets: DataFrame) -> DataFrame:
    """Return each target's ``job``, ``instance`` (static label, falling back to address) and other ``static_labels``."""
    static_labels = labels_or_empty("static_labels")
    return targets.select(
        "target_id",
        "job",
        F.coalesce(
            F.nullif(label_value(static_labels, "instance"), F.lit("")), "address"
        ).alias("instance"),
        F.map_filter(static_labels, lambda name, _: name != "instance").alias(
            "static_labels"
        ),
    )


def compute_target_availability(
    samples: DataFrame, targets: DataFrame, block_duration: timedelta = HOUR
) -> DataFrame:
    """Compute the scrape count, failures, availability and longest gap of every target, even if never scraped.

    Gaps are measured first within time blocks and then between blocks, so that no task has to sort
    a target's full history.
    """
    scrapes = (
        samples.filter((F.col("metric") == "up") & is_finite("val"))
        .groupBy(*TARGET_LABELS, "ts")
        .agg((F.max("val") == 0).alias("failed"))
        .withColumn("block", floor_tick("ts", block_duration))
    )
    previous_scrape_ts = F.lag("ts").over(
        Window.partitionBy(*TARGET_LABELS, "block").orderBy("ts")
    )
    block_stats = (
        scrapes.withColumn("gap", millis_between(previous_scrape_ts, "ts"))
        .groupBy(*TARGET_LABELS, "block")
        .agg(
            F.count("*").alias("scrapes"),
            F.count_if("failed").alias("failed"),
            F.max("gap").alias("inner_gap"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    previous_block_end = F.lag("last_ts").over(
        Window.partitionBy(*TARGET_LABELS).orderBy("block")
    )
    target_stats = (
        block_stats.withColumn(
            "gap",
            F.greatest("inner_gap", millis_between(previous_block_end, "first_ts")),
        )
        .groupBy(*TARGET_LABELS)
        .agg(
            F.sum("scrapes").alias("scrapes"),
            F.sum("failed").alias("failed"),
            F.max("gap").alias("longest_gap_ms"),
        )
    )
    availability = 1 - F.try_divide("failed", "scrapes")
    return (
        get_target_labels(targets)
        .join(target_stats, list(TARGET_LABELS), "left")
        .fillna(0, ["scrapes", "failed"])
        .select(
            "target_id",
            *TARGET_LABELS,
            "scrapes",
            "failed",
            availability.alias("availability"),
            "longest_gap_ms",
        )
    )
