"""Subcommand registration and shared CLI arguments."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from staylens.session import build_session, get_local_settings
from staylens.sources.dataset import MAX_BATCH_BYTES
from staylens.sources.topics import Topic, open_topic
from staylens.streaming.runner import Progress

Argument = tuple[str, dict[str, Any]]
Command = Callable[[SparkSession, Namespace], StreamingQuery | None]


class CommandGroup:
    """Decorator that registers a function as a subcommand, using its name as the command and its docstring as help."""

    def __init__(self) -> None:
        self._commands: dict[Command, Sequence[Argument]] = {}

    def __call__(self, *arguments: Argument) -> Callable[[Command], Command]:
        def register(handler: Command) -> Command:
            self._commands[handler] = arguments
            return handler

        return register

    def add_to(self, add_parser: Callable[..., ArgumentParser]) -> None:
        """Add a subparser for each command."""
        for handler, arguments in self._commands.items():
            description = inspect.getdoc(handler)
            parser = add_parser(
                handler.__name__.replace("_", "-"),
                help=description,
                description=description,
            )
            parser.set_defaults(run=handler)
            for name, options in arguments:
                parser.add_argument(name, **options)


def create_parser(
    groups: Sequence[CommandGroup], **parser_kwargs: str
) -> ArgumentParser:
    """Create a parser for the commands in ``groups``, passing ``parser_kwargs`` to ``ArgumentParser``."""
    parser = ArgumentParser(**parser_kwargs)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with so many cores",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for group in groups:
        group.add_to(subparsers.add_parser)
    return parser


def run_command(parser: ArgumentParser, argv: Sequence[str] | None) -> None:
    """Start a Spark session and run the command in ``argv``. Exit with a short message on invalid input."""
    args = parser.parse_args(argv)
    app_name = f"{parser.prog} {args.command}"
    spark = build_session(
        app_name, get_local_settings(args.local) if args.local else None
    )
    try:
        if query := args.run(spark, args):
            query.awaitTermination()
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"{app_name}: {error}") from error


def argument(name: str, description: str, **options: Any) -> Argument:
    """Define an argument with ``argparse`` options, appending the default (if any) to its help text."""
    return name, {
        "help": description
        + (" (default: %(default)s)" if "default" in options else ""),
        **options,
    }


def seconds(text: str) -> timedelta:
    """Parse a duration in seconds."""
    return timedelta(seconds=float(text))


def instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, assuming UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


REVIEWS_ARG = argument("reviews", "the review topic")
RATINGS_ARG = argument("ratings", "the rating topic")
STATISTICS_ARG = argument("statistics", "the statistics topic")
RAW_ARG = argument("raw", "folder of raw CSV files")
TRAIN_ARG = argument("train", "folder of labelled training CSV files")
MODEL_ARG = argument("model", "the model folder")
MODEL_VERSION_ARG = argument(
    "--model-version", "a version to use instead of the newest", type=int
)
TABLE_ARG = argument("table", "the result table")
OUTPUT_ARG = argument("output", "a new folder for the results")
STREAM_ARGS = (
    argument(
        "--progress", "shared folder for the stream's position and state", required=True
    ),
    argument(
        "--follow",
        "wait for new input instead of stopping when caught up",
        action="store_true",
    ),
    argument(
        "--interval",
        "least seconds between batches when following",
        type=seconds,
        default=timedelta(0),
    ),
    argument(
        "--max-batch-bytes",
        "the most that one batch reads from a folder",
        type=int,
        default=MAX_BATCH_BYTES,
    ),
)


def period_argument(default: timedelta) -> Argument:
    """Define ``--period``, the time partition size of a table that a stream merges into."""
    return argument(
        "--period",
        "seconds of data in each folder of a new table",
        type=seconds,
        default=default,
    )


def topic_from_args(spark: SparkSession, args: Namespace, name: str) -> Topic:
    """Open the topic specified by the argument ``name``."""
    return open_topic(
        spark, getattr(args, name), getattr(args, "max_batch_bytes", None)
    )


def progress_from_args(args: Namespace) -> Progress:
    """Build the checkpoint and trigger configuration from the parsed ``STREAM_ARGS``."""
    return Progress(args.progress, args.follow, args.interval)
