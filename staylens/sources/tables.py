"""Parquet result tables with append, overwrite and merge support."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.functions.clock import DAY, EPOCH, floor_tick, in_time_range, to_micros
from staylens.sources.commits import BatchId, Commit, CommitFolder, CommitMetadata

# Superseded files are retained for this many further commits so that in-flight reads can finish.
READER_GRACE_COMMITS = 20

CombineFn = Callable[[DataFrame], DataFrame]


class SummarySpec(NamedTuple):
    """A merge-on-read table type: batches are appended as is, and ``combine`` reduces them to one row per key."""

    name: str
    combine: CombineFn


def append_idempotent(rows: DataFrame, path: str, batch: BatchId) -> None:
    """Append ``rows`` to a plain Parquet table partitioned by ``commit``, unless ``batch`` is already committed."""
    CommitFolder(rows.sparkSession, path).commit(
        lambda staging_path, _: rows.write.parquet(staging_path), batch
    )


class ResultTable:
    """A table with atomic commits that skips batches it has already committed.

    Rows are partitioned by ``period`` of ``time_column``; a table without a time column has a single
    partition. The first write fixes the partitioning. An append adds one part to each partition in the
    batch without reading or rewriting existing data. The parts of a ``summary`` table are merged on read
    until :meth:`compact` persists the merged result. All other writes are copy-on-write per partition,
    which suits batch jobs and tables with small partitions.

    Each task writes one file per partition it has rows for. Jobs that cover a long time range should
    therefore set ``gather``, which rebalances each partition into as few tasks as its size requires.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time_column: str | None = None,
        period: timedelta = DAY,
        gather: bool = False,
        summary: SummarySpec | None = None,
    ) -> None:
        self.spark = spark
        self._gather = gather
        self._summary = summary
        self._folder = CommitFolder(spark, path)
        self._own_commits: set[int] = set()
        self._superseded: deque[list[str]] = deque()
        latest = self._folder.latest()
        self.time_column = latest.notes["time_column"] if latest else time_column
        self.period = (
            timedelta(microseconds=latest.notes["period_micros"]) if latest else period
        )
        self.kind: str | None = (
            summary.name if summary else latest and latest.notes.get("kind")
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._folder.latest() is not None

    def includes(self, batch: BatchId) -> bool:
        """Return whether ``batch`` has already been committed."""
        latest = self._folder.latest()
        return latest is not None and latest.includes(batch)

    def bookmark(self) -> int | None:
        """Return the progress marker stored with the latest commit, such as a watermark."""
        latest = self._folder.latest()
        return latest.notes["bookmark"] if latest else None

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the rows with ``start <= time_column < end``, pruning partitions outside that range."""
        latest = self._require_latest()
        return self._read(latest, self._between(latest, start, end)).filter(
            in_time_range(self.time_column, start, end)
        )

    def read_day(self, day: date) -> DataFrame:
        """Read the rows for one UTC day."""
        start = datetime.combine(day, time(), EPOCH.tzinfo)
        return self.read(start, start + DAY)

    def read_parts(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but return the rows as written, without merging parts."""
        latest = self._require_latest()
        return self._parts(latest, self._between(latest, start, end)).filter(
            in_time_range(self.time_column, start, end)
        )

    def parts_around(self, rows: DataFrame) -> DataFrame:
        """Read the unmerged rows for the partitions and time range of ``rows``, skipping other files and row groups."""
        bound_exprs = (
            F.unix_micros(agg_fn(self.time_column)) for agg_fn in (F.min, F.max)
        )
        period_bounds = (
            self._with_period(rows).groupBy("period").agg(*bound_exprs).collect()
        )
        start = EPOCH + timedelta(
            microseconds=min(
                (min_micros for _, min_micros, _ in period_bounds), default=0
            )
        )
        end = EPOCH + timedelta(
            microseconds=max(
                (max_micros + 1 for _, _, max_micros in period_bounds), default=0
            )
        )
        parts_df = self._parts(
            self._require_latest(), [str(row.period) for row in period_bounds]
        )
        return parts_df.filter(in_time_range(self.time_column, start, end))

    def append(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        """Append ``rows``. For a summary table, they must have one row per key."""
        self._commit(lambda _: (rows, ()), batch)

    def replace(
        self, rows: DataFrame, batch: BatchId | None = None, bookmark: int | None = None
    ) -> None:
        """Overwrite the entire table with ``rows``."""
        self._commit(
            lambda previous: (rows, _get_commits_by_period(previous)), batch, bookmark
        )

    def replace_range(
        self, rows: DataFrame, start: datetime | None, end: datetime | None
    ) -> None:
        """Replace all existing rows where ``start <= time_column < end`` with ``rows``."""

        def build_change(previous: Commit | None) -> tuple[DataFrame, Iterable[str]]:
            if previous is None:
                return rows, ()
            periods = self._between(previous, start, end)
            retained_df = self._read(previous, periods).filter(
                ~in_time_range(self.time_column, start, end)
            )
            return rows.unionByName(retained_df, allowMissingColumns=True), periods

        self._commit(build_change)

    def merge(
        self, rows: DataFrame, combine: CombineFn, batch: BatchId | None = None
    ) -> None:
        """Merge ``rows`` into the table. Both must have one row per key.

        ``combine`` receives the union of ``rows`` and the existing rows in the affected partitions,
        and must reduce it to one row per key.
        """
        self._rewrite(
            rows, lambda existing_df: combine(rows.unionByName(existing_df)), batch
        )

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[Column | str],
        batch: BatchId | None = None,
    ) -> None:
        """Insert ``rows``, replacing existing rows with matching keys."""
        join_key = F.struct(*keys).alias("_key")

        def apply_upsert(existing_df: DataFrame) -> DataFrame:
            unmatched_df = (
                existing_df.select("*", join_key)
                .join(rows.select(join_key), "_key", "left_anti")
                .drop("_key")
            )
            return rows.unionByName(unmatched_df)

        self._rewrite(rows, apply_upsert, batch)

    def compact(self, end: datetime | None = None) -> None:
        """Compact each multi-part partition that starts before ``end`` into a single part.

        Compaction restarts if a batch is committed concurrently, so run it while the stream is stopped.
        """

        def build_change(previous: Commit) -> tuple[DataFrame, Iterable[str]]:
            periods = [
                period
                for period in self._between(previous, None, end)
                if len(_get_commits_by_period(previous)[period]) > 1
            ]
            return self._read(previous, periods), periods

        self._require_latest()
        self._commit(build_change)

    def superseded_paths(self) -> list[str]:
        """List the superseded parts still in storage. They can be deleted once their readers have finished."""
        latest = self._require_latest()
        return [
            self._period_path(commit_number, period)
            for commit_number in range(1, latest.number)
            for period in self._periods_in(self._folder.path_of(commit_number))
            if commit_number not in _get_commits_by_period(latest).get(period, ())
        ]

    def _rewrite(
        self, rows: DataFrame, merge_fn: CombineFn, batch: BatchId | None
    ) -> None:
        def build_change(previous: Commit | None) -> tuple[DataFrame, Iterable[str]]:
            if previous is None:
                return rows, ()
            periods = ["0"]
            if self.time_column:
                affected_periods_df = (
                    self._with_period(rows.persist()).select("period").distinct()
                )
                periods = [str(row.period) for row in affected_periods_df.collect()]
            return (
                merge_fn(self._read(previous, periods)).select(*rows.columns),
                periods,
            )

        try:
            self._commit(build_change, batch)
        finally:
            rows.unpersist()

    def _commit(
        self,
        change: Callable[[Commit | None], tuple[DataFrame, Iterable[str]]],
        batch: BatchId | None = None,
        bookmark: int | None = None,
    ) -> None:
        """Commit a write. ``change`` returns the rows to write and the partitions whose parts they supersede."""
        superseded: dict[str, list[int]] = {}

        def write(staging_path: str, previous: Commit | None) -> CommitMetadata:
            nonlocal superseded
            rows, replaced_periods = change(previous)
            output_df = self._with_period(rows)
            if self._gather:
                output_df = output_df.hint("rebalance", F.col("period"))
            output_df.write.partitionBy("period").parquet(staging_path)
            commits_by_period = dict(_get_commits_by_period(previous))
            superseded = {
                period: commits_by_period.pop(period, []) for period in replaced_periods
            }
            for period in self._periods_in(staging_path):
                commits_by_period[period] = [
                    *commits_by_period.get(period, ()),
                    previous.number + 1 if previous else 1,
                ]
            return {
                "schema": rows.schema.jsonValue(),
                "kind": self.kind,
                "time_column": self.time_column,
                "period_micros": to_micros(self.period),
                "periods": commits_by_period,
                "bookmark": bookmark,
            }

        commit = self._folder.commit(write, batch)
        if commit:
            self._own_commits.add(commit.number)
            self._retire(superseded)

    def _retire(self, superseded: dict[str, list[int]]) -> None:
        """Delete superseded parts written by this instance after the grace period. Parts from other runs are kept."""
        own_parts = (
            (number, period)
            for period, numbers in superseded.items()
            for number in self._own_commits & {*numbers}
        )
        self._superseded.append([self._period_path(*part) for part in own_parts])
        if len(self._superseded) > READER_GRACE_COMMITS:
            for path in self._superseded.popleft():
                self._folder.files.remove(path)

    def _require_latest(self) -> Commit:
        latest = self._folder.latest()
        if latest is None:
            raise FileNotFoundError(
                f"nothing has been written to {self._folder.path} yet"
            )
        return latest

    def _with_period(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "period",
            floor_tick(self.time_column, self.period) if self.time_column else F.lit(0),
        )

    def _between(
        self, commit: Commit, start: datetime | None, end: datetime | None
    ) -> list[str]:
        return [
            period
            for period in _get_commits_by_period(commit)
            if (start is None or int(period) >= (start - EPOCH) // self.period)
            and (end is None or int(period) * self.period < end - EPOCH)
        ]

    def _periods_in(self, folder: str) -> list[str]:
        return self._folder.files.partition_values(folder, "period")

    def _period_path(self, commit_number: int, period: str) -> str:
        return f"{self._folder.path_of(commit_number)}/period={period}"

    def _parts(self, commit: Commit, periods: Iterable[str]) -> DataFrame:
        paths = [
            self._period_path(number, period)
            for period in periods
            for number in _get_commits_by_period(commit).get(period, ())
        ]
        return self.spark.read.schema(
            StructType.fromJson(commit.notes["schema"])
        ).parquet(*paths)

    def _read(self, commit: Commit, periods: Sequence[str]) -> DataFrame:
        """Read the given partitions. Only summary partitions with multiple parts need to be merged."""
        periods_to_merge = {
            period
            for period in periods
            if self.kind and len(_get_commits_by_period(commit).get(period, ())) > 1
        }
        base_df = self._parts(
            commit, [period for period in periods if period not in periods_to_merge]
        )
        if not periods_to_merge:
            return base_df
        if self._summary is None:
            raise ValueError(
                f"{self._folder.path} is in parts; open it as a summary table of the kind {self.kind}"
            )
        return base_df.unionByName(
            self._summary.combine(self._parts(commit, sorted(periods_to_merge)))
        )


def _get_commits_by_period(commit: Commit | None) -> dict[str, list[int]]:
    """Map each partition to the numbers of the commits that contain its parts."""
    return commit.notes["periods"] if commit else {}


def is_result_table(spark: SparkSession, path: str) -> bool:
    """Return whether a :class:`ResultTable` exists at ``path``."""
    latest = CommitFolder(spark, path).latest()
    return latest is not None and "periods" in latest.notes


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a :class:`ResultTable`, a table written by :func:`append_idempotent`, or any other Parquet data."""
    if is_result_table(spark, path):
        return ResultTable(spark, path).read()
    df = spark.read.parquet(path)
    return df.drop("commit") if CommitFolder(spark, path).latest() else df
