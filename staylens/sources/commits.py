"""Atomic, idempotent writes to a directory.

``foreachBatch`` may run a batch twice, and readers must never see a partial write. Each write goes
to a hidden staging directory, and a single rename publishes it as the next numbered subdirectory.
Like Structured Streaming checkpoints, this requires a file system with atomic rename.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from staylens.sources.files import FileSystem

CommitMetadata = dict[str, Any]


@dataclass(frozen=True)
class BatchId:
    """Idempotency key for a write. Each ``writer``'s batches are applied in increasing ``number`` order."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class Commit:
    """A committed subdirectory, with each writer's last applied batch number and writer-supplied metadata."""

    number: int
    path: str
    applied: dict[str, int]
    notes: CommitMetadata

    def includes(self, batch_id: BatchId | None) -> bool:
        """Return whether the batch was applied by this commit or an earlier one."""
        return (
            batch_id is not None
            and self.applied.get(batch_id.writer, -1) >= batch_id.number
        )


class CommitFolder:
    """A directory of sequentially numbered commits: ``commit=1``, ``commit=2`` and so on."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self.files = FileSystem(spark, path)
        self._seen = 0

    def path_of(self, commit_number: int) -> str:
        """Return the directory path of a commit."""
        return f"{self.path}/commit={commit_number}"

    def latest(self) -> Commit | None:
        """Return the latest commit, if any. Uses exponential search, since listing slows down as commits accumulate."""
        stride = 1
        while stride:
            if self.files.exists(self.path_of(self._seen + stride)):
                self._seen += stride
                stride *= 2
            else:
                stride //= 2
        return self.read(self._seen) if self._seen else None

    def read(self, commit_number: int) -> Commit:
        """Load an existing commit from its metadata file."""
        path = self.path_of(commit_number)
        return Commit(
            commit_number, path, **self.files.read_json(f"{path}/_commit.json")
        )

    def commit(
        self,
        write_fn: Callable[[str, Commit | None], CommitMetadata | None],
        batch_id: BatchId | None = None,
    ) -> Commit | None:
        """Atomically commit the output of ``write_fn(staging_path, previous_commit)`` and the metadata it returns.

        Returns None without writing if ``batch_id`` was already applied. If a concurrent writer claims
        the next commit number first, ``write_fn`` is retried on top of that writer's commit.
        """
        while True:
            previous_commit = self.latest()
            if previous_commit and previous_commit.includes(batch_id):
                return None
            applied_batches = dict(previous_commit.applied) if previous_commit else {}
            if batch_id:
                applied_batches[batch_id.writer] = batch_id.number
            staging_name = f"_draft-{uuid.uuid4().hex}"
            staging_path = f"{self.path}/{staging_name}"
            metadata = write_fn(staging_path, previous_commit) or {}
            self.files.write_json(
                f"{staging_path}/_commit.json",
                {"applied": applied_batches, "notes": metadata},
            )

            commit_number = previous_commit.number + 1 if previous_commit else 1
            commit_path = self.path_of(commit_number)
            self.files.rename(staging_path, commit_path)
            # If the target already exists, the rename nests the staging directory inside it, where it stays hidden.
            nested_staging_path = f"{commit_path}/{staging_name}"
            if not self.files.exists(nested_staging_path):
                return Commit(commit_number, commit_path, applied_batches, metadata)
            self.files.remove(nested_staging_path)
