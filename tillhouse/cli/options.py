"""Shared CLI helpers: docstring-based help text and options common to all commands."""

import argparse
import inspect
from collections.abc import Callable


def add_command(subparsers, name: str, func: Callable) -> argparse.ArgumentParser:
    """Add a subparser with the common options, using ``func``'s docstring as its help text."""
    parser = subparsers.add_parser(
        name,
        help=get_docstring_summary(func).replace("%", "%%"),
        description=inspect.getdoc(func).replace("``", ""),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    group = parser.add_argument_group("general options")
    group.add_argument(
        "--output", help="write the resulting rows to this new Parquet folder"
    )
    group.add_argument(
        "--rows", type=int, default=50, help="rows to show without --output"
    )
    group.add_argument(
        "--conf",
        type=assignment,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; can be repeated",
    )
    return parser


def get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def assignment(text: str) -> tuple[str, str]:
    """Split ``name=value`` at its first equals sign."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form name=value")
    return name.strip(), value.strip()
