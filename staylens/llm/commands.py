"""Command-line interface for the corpus operators. Each command reads Parquet and writes a new Parquet directory."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staylens.cli.arguments import (
    OUTPUT_ARG,
    CommandGroup,
    argument,
    create_parser,
    run_command,
)
from staylens.llm import (
    context_mixing,
    mixing,
    neighbours,
    pieces,
    quality,
    secret_scan,
    sharding,
    simhash,
    substrings,
    urls,
)
from staylens.sources.dataset import spread

command = CommandGroup()

DOCS_ARG = argument(
    "docs", "table of doc_id and text, with lang and source where they matter"
)
SEED_ARG = argument("--seed", "seed of the draws", type=int, default=42)
TOKENIZER_MODEL_ARG = argument(
    "--model",
    f"SentencePiece model file instead of $TOKENIZER_DIR/{pieces.DEFAULT_MODEL_FILE}",
)


def source_weight(text: str) -> tuple[str | None, float]:
    """Parse a ``source=number`` weight, where ``*`` matches all other sources."""
    source, _, weight = text.rpartition("=")
    return None if source == "*" else source, float(weight)


def url_rule(text: str) -> urls.UrlRule:
    """Parse a ``verdict=host/path`` URL rule."""
    verdict, address = text.split("=", 1)
    host, _, path = address.partition("/")
    return urls.UrlRule(verdict, host.lower(), f"/{path}")


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spread(spark.read.parquet(path), path)


@command(
    DOCS_ARG,
    OUTPUT_ARG,
    argument(
        "--max-distance",
        "the limit for outliers",
        type=float,
        default=quality.DEFAULT_QUALITY_RULES.max_distance,
    ),
)
def filter_quality(spark: SparkSession, args: Namespace) -> None:
    """Drop short or repetitive texts, and outliers within each language and source."""
    quality.filter_by_quality(
        _read(spark, args.docs), quality.QualityRules(max_distance=args.max_distance)
    ).write.parquet(args.output)


@command(
    argument("pages", "table with the column url"),
    argument("labelled", "table of url and blocked"),
    OUTPUT_ARG,
    argument(
        "--rule",
        "allow=host/path or block=host/path; may be repeated",
        type=url_rule,
        action="append",
    ),
)
def judge_urls(spark: SparkSession, args: Namespace) -> None:
    """Allow or block each URL using rules and a classifier trained on the labelled URLs."""
    model = urls.train(spark.read.parquet(args.labelled))
    urls.classify_urls(
        spark.read.parquet(args.pages), args.rule or (), model
    ).write.parquet(args.output)


@command(
    DOCS_ARG,
    OUTPUT_ARG,
    argument(
        "--bits",
        "the most differing bits",
        type=int,
        default=simhash.DEFAULT_SIMHASH_CONFIG.max_distance,
    ),
)
def drop_near_duplicates(spark: SparkSession, args: Namespace) -> None:
    """Keep one document per cluster of near-duplicates, based on SimHash fingerprints."""
    config = simhash.SimHashConfig(max_distance=args.bits)
    simhash.drop_near_duplicates(_read(spark, args.docs), config).write.parquet(
        args.output
    )


@command(
    DOCS_ARG,
    OUTPUT_ARG,
    argument(
        "--window", "the fewest words that count as a repeat", type=int, default=20
    ),
)
def remove_repeats(spark: SparkSession, args: Namespace) -> None:
    """Remove duplicate word sequences, keeping the first occurrence."""
    substrings.remove_repeats(_read(spark, args.docs), args.window).write.parquet(
        args.output
    )


@command(
    DOCS_ARG,
    OUTPUT_ARG,
    argument(
        "--repository",
        "the column that names a repository",
        default=secret_scan.BY_SOURCE.repository_col,
    ),
    argument(
        "--owner",
        "the column that names its owner",
        default=secret_scan.BY_SOURCE.owner_col,
    ),
)
def mask_secrets(spark: SparkSession, args: Namespace) -> None:
    """Redact credentials, distinguishing live secrets from widely copied examples."""
    ownership = secret_scan.Ownership(args.repository, args.owner)
    secret_scan.redact(_read(spark, args.docs), ownership).write.parquet(args.output)


@command(argument("training", "table of the texts to learn from"), DOCS_ARG, OUTPUT_ARG)
def score(spark: SparkSession, args: Namespace) -> None:
    """Score each text in bits per byte under a context-mixing model."""
    model = context_mixing.train(_read(spark, args.training))
    context_mixing.with_scores(_read(spark, args.docs), model).write.parquet(
        args.output
    )


@command(
    DOCS_ARG,
    OUTPUT_ARG,
    SEED_ARG,
    argument(
        "--weight",
        "source=number, or *=number; may be repeated",
        type=source_weight,
        action="append",
    ),
    argument(
        "--block-size",
        "rows in a block, or units of --size",
        type=int,
        default=mixing.BLOCK_SIZE,
    ),
    argument("--size", "the column to measure blocks in, such as a number of tokens"),
)
def mix(spark: SparkSession, args: Namespace) -> None:
    """Interleave sources by weight until one is exhausted. Without weights, only the largest are downsampled."""
    docs = spark.read.parquet(args.docs)
    weights = dict(args.weight or ()) or mixing.compute_capped_weights(
        docs, block_size=args.block_size, size_col=args.size
    )
    mixing.mix(
        docs, weights, args.block_size, args.seed, size_col=args.size
    ).write.parquet(args.output)


@command(
    DOCS_ARG,
    OUTPUT_ARG,
    SEED_ARG,
    TOKENIZER_MODEL_ARG,
    argument("--alpha", "lower is more varied", type=float, default=0.5),
)
def encode(spark: SparkSession, args: Namespace) -> None:
    """Replace each text with a sampled SentencePiece segmentation."""
    encoded_df = pieces.encode(
        _read(spark, args.docs),
        pieces.load_vocabulary(args.model),
        args.alpha,
        args.seed,
    )
    encoded_df.drop("text").write.parquet(args.output)


@command(
    argument("encoded", "table with the column piece_ids"),
    OUTPUT_ARG,
    TOKENIZER_MODEL_ARG,
)
def decode(spark: SparkSession, args: Namespace) -> None:
    """Decode piece ids back into text."""
    decoded_df = pieces.decode(
        _read(spark, args.encoded), pieces.load_vocabulary(args.model)
    )
    decoded_df.drop("piece_ids").write.parquet(args.output)


@command(
    DOCS_ARG,
    argument("map", "folder of the slot map's versions"),
    argument("shards", "how many", type=int),
    OUTPUT_ARG,
)
def shard(spark: SparkSession, args: Namespace) -> None:
    """Write shards balanced by byte size, moving as few rows as possible from the previous slot map version."""
    sharding.write_shards(
        sharding.assign_shards(spark.read.parquet(args.docs), args.map, args.shards),
        args.output,
    )


@command(argument("vectors", "table of vec_id and embedding"), OUTPUT_ARG)
def index(spark: SparkSession, args: Namespace) -> None:
    """Build an HNSW index over the embeddings."""
    neighbours.build_index(spark.read.parquet(args.vectors)).write.parquet(args.output)


@command(
    argument("index", "what the command index wrote"),
    argument("queries", "table of vec_id and embedding"),
    OUTPUT_ARG,
    argument("--k", "neighbours for each query", type=int, default=5),
)
def search(spark: SparkSession, args: Namespace) -> None:
    """Find each query's nearest neighbours by cosine similarity."""
    neighbours_df = neighbours.search(
        spark.read.parquet(args.index), spark.read.parquet(args.queries), args.k
    )
    neighbours_df.write.parquet(args.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    run_command(
        create_parser(
            [command], prog="staylens.llm", description="Prepare a corpus for training."
        ),
        argv,
    )
