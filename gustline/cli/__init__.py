"""Command-line interface with one subcommand per job. Each prints its report as JSON."""

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gustline.cli.commands import COMMANDS
from gustline.cli.options import CommandContext, add_options
from gustline.session import session_builder


def parse(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse and validate the arguments without starting a Spark session."""
    parser = argparse.ArgumentParser(
        prog="gustline",
        description="From hourly weather forecasts to airport delay figures.",
        epilog="@FILE reads further arguments from FILE, one per line. Use it for secrets.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        summary = command.work.__doc__
        add_options(
            subparsers.add_parser(name, help=summary, description=summary),
            command.options,
        )
    return parser.parse_args(argv)


def execute(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Run the parsed command in ``spark`` and return its report."""
    return COMMANDS[options.command].work(CommandContext(spark, options))


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session. Exit with an error if the job fails."""
    options = parse(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    with session_builder().getOrCreate() as spark:
        print(json.dumps(execute(spark, options), indent=2, ensure_ascii=False))
