"""CLI that exposes each function in ``COMMANDS`` as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from emberwatch.commands import COMMANDS
from emberwatch.errors import EmberwatchError
from emberwatch.session import build_session
from emberwatch.sources.lake import Lake

PREVIEW_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its result and return the exit code."""
    options = vars(_parser().parse_args(argv))
    command = options.pop("command")
    lake_dir = options.pop("lake")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("emberwatch").setLevel(logging.INFO)
    try:
        result = command(Lake(build_session(), lake_dir), **options)
    except EmberwatchError as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        result.show(PREVIEW_ROWS, truncate=60)
    else:
        print(result)
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "emberwatch", description="Employee burnout analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = _to_kebab_case(command.__name__)
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_command_options(subparser, command)
    return parser


def _add_command_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    parser.add_argument(
        "--lake", required=True, help="the folder that holds the tables"
    )
    for parameter in list(inspect.signature(command).parameters.values())[1:]:
        option = f"--{_to_kebab_case(parameter.name)}"
        annotation = parameter.annotation
        if annotation is bool:
            parser.add_argument(option, action="store_true")
            continue
        type_args = typing.get_args(annotation) or [annotation]
        is_choice = typing.get_origin(annotation) is typing.Literal
        kwargs = {"choices": type_args} if is_choice else {"type": type_args[0]}
        if parameter.default is parameter.empty:
            parser.add_argument(option, required=True, **kwargs)
        else:
            parser.add_argument(
                option, default=parameter.default, help="default: %(default)s", **kwargs
            )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
