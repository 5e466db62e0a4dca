"""Command-line interface with one subcommand per job."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallymill.cli import exports, reports, tables
from tallymill.sources.editions import Edition

PREVIEW_ROWS = 20


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(prog="tallymill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (*reports.COMMANDS, *exports.COMMANDS, *tables.COMMANDS):
        command.add_to(subparsers)
    return parser


def _print_result(result: Edition | DataFrame | str) -> None:
    if isinstance(result, Edition):
        print(f"Wrote {', '.join(sorted(result.tables))} to {result.folder}")
    elif isinstance(result, DataFrame):
        result.show(PREVIEW_ROWS, truncate=60)
    else:
        print(result)
