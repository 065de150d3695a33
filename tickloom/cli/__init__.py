"""Command-line interface: ``python -m tickloom COMMAND ...``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from tickloom.cli import capture, history, live, tables
from tickloom.cli.options import OPTIONS, Call

COMMANDS = [*tables.commands, *capture.commands, *live.commands, *history.commands]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tickloom", description="Market-data analytics on Spark."
    )
    parser.add_argument("--conf", **OPTIONS["--conf"])
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in COMMANDS:
        name = handler.__name__.replace("_", "-")
        docstring = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(command=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. If it returns a DataFrame, write it to ``--out`` or show its first rows."""
    args = _build_parser().parse_args(argv, Call())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    result = args.command(args)
    if result is not None and args.out:
        result.write.parquet(args.out)
    elif result is not None:
        result.show(truncate=False)
