"""Interleave sources according to target weights, using proportionate-fair (Pfair) scheduling.

Each source is shuffled and split into blocks, and the mix is a sequence of slots that hold one block each. Block
``j`` of a source with weight share ``w`` is released at slot ``floor(j / w)`` and is due before
``ceil((j + 1) / w)``. Earliest-deadline-first scheduling of the released blocks meets every deadline, so after
any number of slots each source deviates from its target share by less than one block.

With integer weights the schedule is periodic, so Spark computes one period, of any length, and derives
every block's slot from it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm import pfair
from staylens.llm.frames import pack_rows, row_hash, unpack_rows
from staylens.operators.scans import running, total

BLOCK_SIZE = 8
# Each source is split into 2 ** _RANGE_BITS ranges of its shuffle key, which are sorted independently.
_RANGE_BITS = 16
# Salt the join by replicating the schedule once per this many periods. Otherwise a source with few slots per
# period would have few distinct join keys and be skewed onto a few tasks.
_PERIODS_PER_REPLICA = 256
_MAX_BIGINT = (1 << 63) - 1

SourceWeights = Mapping[str | None, float]


def compute_capped_weights(
    docs: DataFrame,
    max_times_mean: float = 3.0,
    block_size: int = BLOCK_SIZE,
    source_col: str = "source",
    size_col: str | None = None,
) -> dict[str | None, int]:
    """Weight each source by its block count, capped at ``max_times_mean`` times the mean block count.

    Mixing with these weights keeps every row of the sources below the cap. A null source is keyed as ``None``.
    """
    rows = docs.select(
        F.col(source_col).cast("string").alias("source"),
        _row_size(size_col).alias("size"),
    )
    block_counts = rows.groupBy("source").agg(_block_count(block_size).alias("size"))
    mean_blocks = block_counts.agg(F.avg("size")).scalar()
    capped = block_counts.withColumn(
        "size", F.least("size", F.ceil(mean_blocks * max_times_mean))
    )
    return {None: 0, **dict(capped.collect())}


def interleave(
    docs: DataFrame,
    weights: SourceWeights,
    block_size: int = BLOCK_SIZE,
    seed: int = 42,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str | None = None,
) -> DataFrame:
    """Add each row's ``block`` within its source, and that block's ``release``, ``deadline`` and ``slot``.

    Also adds ``target_share``, the source's normalized weight, and ``position``, the sort key of the mix.
    ``on_target`` is true until the first slot assigned to an exhausted source; from then on that source's
    slots stay empty, and the other sources keep their proportions.
    A block holds ``block_size`` rows, or ``block_size`` units of ``size_col``, in which case each row has a size
    of at least 1 and belongs to the block where it starts. Weights are never rounded.

    Rows with a null or unlisted source share the weight of ``None``. Rows without a positive weight get nulls
    and are not on target. The order within a source depends on the seed and the ids. Every input row appears
    exactly once: rows with a null id are shuffled by content hash, and rows with a duplicate id are adjacent
    and ordered by content hash. Positions therefore do not depend on input partitioning or task retries.
    Existing columns with the same names as the output columns are overwritten.
    """
    if block_size < 1:
        raise ValueError("block_size must be positive")
    spark = docs.sparkSession
    names = sorted(source for source in weights if source is not None)
    turns = _to_integer_weights([weights.get(source, 0) for source in [None, *names]])
    source_ids = pa.table(
        {
            "name": pa.array(names, pa.string()),
            "source": pa.array(range(1, len(turns)), pa.int64()),
        }
    )
    rows = (
        pack_rows(
            docs,
            name=F.col(source_col).cast("string"),
            size=_row_size(size_col),
            id=F.col(id_col),
        )
        .join(F.broadcast(spark.createDataFrame(source_ids)), "name", "left")
        .fillna({"source": 0})
    )
    counts_by_source = dict(
        rows.groupBy("source").agg(_block_count(block_size)).collect()
    )
    counts = [counts_by_source.get(source, 0) for source in range(len(turns))]
    # Schedule one block past the end of each source: the earliest such slot marks the end of the mix.
    period = pfair.SchedulePeriod(turns, [count + 1 for count in counts])
    end = max(
        (
            period.deadline(source, count)
            for source, count in enumerate(counts)
            if turns[source]
        ),
        default=0,
    )
    if end * block_size > _MAX_BIGINT:
        raise ValueError(
            "a weight is so small that the positions of its source do not fit 64 bits"
        )
    sources = spark.createDataFrame(_build_source_table(period, counts))
    salt = F.explode(
        F.sequence(F.lit(0), F.expr(f"blocks div turns div {_PERIODS_PER_REPLICA}"))
    )
    schedule = (
        pfair.build_schedule(spark, period)
        .join(F.broadcast(sources), "source")
        .select("source", "turn", salt.alias("copy"), "release", "deadline", "slot")
    )

    def with_slot(blocks: DataFrame) -> DataFrame:
        # Clamping is safe: if the period length overflows a bigint, every block is in the first period.
        period_start = F.expr(f"block div turns * {min(period.length, _MAX_BIGINT)}")
        return (
            blocks.join(F.broadcast(sources.drop("blocks")), "source")
            # Zero-weight blocks have no match, but a null join key would skew them all onto one task.
            .withColumn("turn", F.expr("coalesce(block % turns, block)"))
            .withColumn("copy", F.expr(f"block div turns div {_PERIODS_PER_REPLICA}"))
            .join(schedule, ["source", "turn", "copy"], "left")
            .withColumns(
                {
                    name: period_start + F.col(name)
                    for name in ("release", "deadline", "slot")
                }
            )
        )

    sentinel_blocks = sources.select("source", F.col("blocks").alias("block"))
    cutoff_slot = with_slot(sentinel_blocks).agg(F.min("slot")).first()[0] or 0

    output_cols = {
        "position": F.expr(f"slot * {block_size} + offset % {block_size}"),
        "on_target": F.coalesce(F.col("slot") < cutoff_slot, F.lit(False)),
        "block": F.when(F.col("turns").isNotNull(), F.col("block")),
    }
    blocks = _with_offsets(_with_shuffle_keys(rows, seed)).withColumn(
        "block", F.expr(f"offset div {block_size}")
    )
    scheduled = with_slot(blocks).withColumns(output_cols)
    return unpack_rows(
        scheduled,
        "target_share",
        "block",
        "release",
        "deadline",
        "slot",
        "position",
        "on_target",
    )


def mix(
    docs: DataFrame,
    weights: SourceWeights,
    block_size: int = BLOCK_SIZE,
    seed: int = 42,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str | None = None,
) -> DataFrame:
    """Return the rows that :func:`interleave` marks ``on_target``, sorted by position and with the input schema."""
    rows = pack_rows(
        docs, id=F.col(id_col), source=F.col(source_col), size=_row_size(size_col)
    )
    scheduled = interleave(rows, weights, block_size, seed, "id", "source", "size")
    return unpack_rows(scheduled.filter("on_target").orderBy("position"))


def with_stored_position(df: DataFrame) -> DataFrame:
    """Add each row's ``position`` in a Parquet table written in sorted order, such as the output of :func:`mix`.

    Spark does not preserve row order on read. The position is null if ``df`` is not read from files.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        packed = pack_rows(df, file=metadata.file_path, place=metadata.row_index)
    except AnalysisException:
        return df.withColumn("position", F.lit(None).cast("bigint"))
    # The global window and broadcast cover one row per file, less than Spark already holds to plan the scan.
    file_offset = F.sum("count").over(Window.orderBy(F.length("file"), "file")) - F.col(
        "count"
    )
    offsets = F.broadcast(
        packed.groupBy("file").count().select("file", file_offset.alias("start"))
    )
    return unpack_rows(
        packed.join(offsets, "file").withColumn(
            "position", F.col("start") + F.col("place")
        ),
        "position",
    )


def schedule_period(turns: Sequence[int]) -> list[int]:
    """Return the source assigned to each slot of one period, where source ``s`` gets ``turns[s]`` slots."""
    return [
        source for source, *_ in pfair.SchedulePeriod(turns, turns).place(0, sum(turns))
    ]


def _with_shuffle_keys(df: DataFrame, seed: int) -> DataFrame:
    """Add the shuffle key ``draw``. Rows with a null id are hashed by content so they do not all land in one range."""
    # With a separate branch for null ids, a scan that needs only the keys can skip the text of files that have none.
    with_id = df.filter(F.col("id").isNotNull()).withColumn(
        "draw", F.xxhash64(F.lit(seed), "id")
    )
    without_id = df.filter(F.col("id").isNull()).withColumn(
        "draw", F.xxhash64(F.lit(seed), row_hash(df))
    )
    return with_id.union(without_id)


def _with_offsets(df: DataFrame) -> DataFrame:
    """Add ``offset``, the total size of the source's preceding rows in shuffle order. No task sorts a whole source."""
    df = df.withColumn("range", F.shiftright("draw", 64 - _RANGE_BITS))
    keys = ["source", "range"]
    sizes = df.groupBy(*keys).agg(F.sum("size").alias("size"))
    ranges = running(
        sizes,
        F.col("range"),
        {"end": total("size")},
        ["source"],
        block_size=1 << _RANGE_BITS // 2,
    )
    starts = ranges.select(*keys, (F.col("end") - F.col("size")).alias("start"))
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("draw", row_hash(df))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.join(starts, keys).withColumn(
        "offset", F.col("start") + F.zeroifnull(F.sum("size").over(preceding))
    )


def _build_source_table(
    period: pfair.SchedulePeriod, block_counts: Sequence[int]
) -> pa.Table:
    """Build a per-source lookup table of ``blocks``, ``turns`` and ``target_share``; the last two are null at weight 0."""
    return pa.table(
        {
            "source": pa.array(range(len(block_counts)), pa.int64()),
            "blocks": pa.array(block_counts, pa.int64()),
            "turns": pa.array([count or None for count in period.blocks], pa.int64()),
            "target_share": pa.array(
                [turns / period.length or None for turns in period.turns], pa.float64()
            ),
        }
    )


def _to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Scale weights to the smallest integers with the same ratios, treating each weight as an exact decimal."""
    shares = [Fraction(str(weight)) for weight in weights]
    if min(shares) < 0:
        raise ValueError("weights must not be negative")
    scale = math.lcm(*(share.denominator for share in shares))
    scale = Fraction(scale, math.gcd(*(int(share * scale) for share in shares)) or 1)
    return [int(share * scale) for share in shares]


def _block_count(block_size: int) -> Column:
    return F.expr(f"(sum(size) + {block_size - 1}) div {block_size}")


def _row_size(size_col: str | None) -> Column:
    return (
        F.greatest(F.col(size_col).cast("bigint"), F.lit(1))
        if size_col
        else F.lit(1).cast("bigint")
    )
