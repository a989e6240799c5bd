"""Tests that streaming results are independent of batching, input order, restarts and replayed batches."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from staylens.jobs.monitoring import record_rule
from staylens.operators import alerts
from staylens.operators.classifier import train
from staylens.sources.dataset import load
from staylens.sources.tables import read_table
from staylens.sources.topics import FolderTopic
from staylens.streaming import ingest, statistics
from staylens.streaming.runner import Progress
from staylens.streaming.scoring import start_scoring
from tests.support import UUID, at, records, sample, read_table_rows, to_sorted_tuples


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def progress(tmp_path):
    return Progress(str(tmp_path / "progress"))


def random_slice_index(num_slices=3):
    return (F.rand(7) * num_slices).cast("int")


def split_during_active_alerts(samples_df):
    """Return an index column for four chronological slices, split while alerts are pending and firing."""
    start_seconds = samples_df.agg(F.unix_seconds(F.min("ts"))).first()[0]
    return sum(
        (F.unix_seconds("ts") >= start_seconds + offset).cast("int")
        for offset in (60, 200, 700)
    )


def test_quarantine_preserves_original_payloads(spark, awkward_dir, table, progress):
    ingest.start_quarantine(
        FolderTopic(spark, f"{awkward_dir}/review_topic.parquet"), table, progress
    ).awaitTermination()
    source_rows = read_table_rows(awkward_dir, "review_topic")
    quarantined_rows = records(read_table(spark, table).drop("reason", "payload_bytes"))
    assert quarantined_rows and all(
        record in source_rows for record in quarantined_rows
    )


def test_writer_id_is_stable_and_unique_per_checkpoint_dir(spark, progress):
    writer_id = progress.writer_id(spark)
    assert progress.writer_id(spark) == writer_id
    assert (
        Progress(str(Path(progress.path).with_name("other"))).writer_id(spark)
        != writer_id
    )
