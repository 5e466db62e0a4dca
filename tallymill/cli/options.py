"""Command registration helpers and shared CLI options."""

import argparse
import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from tallymill.functions.fernet import FernetKey
from tallymill.functions.masking import Codebook
from tallymill.runtime.session import build_session

Option = tuple[str, dict[str, object]]
Handler = Callable[[argparse.Namespace], object]


@dataclass(frozen=True)
class Command:
    """A CLI subcommand. The handler's name and docstring supply its name and help text."""

    handler: Handler
    options: tuple[Option, ...]

    def add_to(self, subparsers: argparse._SubParsersAction) -> None:
        """Register the command as a subparser."""
        name = self.handler.__name__.replace("_", "-")
        help_text = self.handler.__doc__
        parser = subparsers.add_parser(name, help=help_text, description=help_text)
        parser.set_defaults(run=self.handler)
        for flag, kwargs in self.options:
            parser.add_argument(flag, **kwargs)


class CommandRegistry(list[Command]):
    """Registry of the commands defined in a module."""

    def add(self, *options: Option) -> Callable[[Handler], Handler]:
        """Return a decorator that registers a command handler with the given options."""

        def register(handler: Handler) -> Handler:
            self.append(Command(handler, options))
            return handler

        return register


def option(flag: str, help_text: str, **kwargs: object) -> Option:
    """Define an option, which is required unless it has a ``default`` or an ``action``."""
    required = "default" not in kwargs and "action" not in kwargs
    return flag, {"help": help_text, "required": required, **kwargs}


def flag_option(flag: str, help_text: str) -> Option:
    """Define a boolean flag."""
    return option(flag, help_text, action="store_true")


def file_option_type(parse: Callable[[str], object]) -> Callable[[str], object]:
    """Return an argparse type that parses a local file, keeping secrets off the command line."""

    def load(path: str) -> object:
        try:
            return parse(Path(path).read_text(encoding="utf-8"))
        except (OSError, ValueError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return load


def read_parquet(path: str) -> DataFrame:
    """Read a Parquet table from a path given on the command line."""
    return build_session().read.parquet(path)


KEY_FILE_TYPE = file_option_type(FernetKey.from_text)
CODEBOOK_FILE_TYPE = file_option_type(lambda text: Codebook(json.loads(text)))

OUTPUT_OPTION = option("--output", "folder that receives the results")
AS_OF_OPTION = option(
    "--date", "the day to run for", type=date.fromisoformat, default=date.today()
)
SEED_OPTION = option("--seed", "equal seeds give equal rows", type=int, default=42)
SINGLE_LINE_OPTION = flag_option(
    "--single-line", "no CSV cell holds a line break, which can save a pass"
)
ROWS_OPTION = option("--rows", "how many rows to generate", type=int)
