"""SparkSession configuration for the CLI.

The library also works with a caller-provided session: results do not depend on the session time
zone, and the session's configuration is never modified.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

WRITE_SETTINGS = {
    # Unlike the INT96 default, this type has column statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Lets a task that writes to only a few time partitions skip sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

SETTINGS = {
    **WRITE_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.streaming.metricsEnabled": "true",
    # Streams checkpoint in every micro-batch; let Spark clean up those checkpoint directories.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # These three settings reduce the planning and codegen overhead incurred by every micro-batch.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_local_settings(cores: int, memory: str = "8g") -> dict[str, str]:
    """Return the Spark settings for local mode."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # On a local disk, the default manager spawns several processes for every checkpoint file.
        "spark.sql.streaming.checkpointFileManagerClass": (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }


def build_session(
    app_name: str = "staylens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` unless set in ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
