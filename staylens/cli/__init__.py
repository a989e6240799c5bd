"""Command-line interface: one subcommand per batch or streaming job, plus ``query`` for predefined queries."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from staylens.cli import browsing, monitoring, reviews, training
from staylens.cli.arguments import create_parser, run_command


def build_parser() -> argparse.ArgumentParser:
    """Build the top-level parser. Parsing stores the selected command's handler in ``run``."""
    return create_parser(
        [module.command for module in (training, reviews, monitoring, browsing)],
        prog="staylens",
        description="Rate streams of hotel reviews and monitor the system that carries them.",
        epilog="A topic is a folder, or an address such as kafka://broker:9092/hotel-reviews.",
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. If it starts a streaming query, block until the query terminates."""
    run_command(build_parser(), argv)
