"""Command-line interface with one subcommand per job or command. Arguments are derived from function signatures."""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from types import UnionType

from pyspark.sql import DataFrame

from curul.commands import COMMANDS
from curul.jobs import find_jobs
from curul.operators.constraints import ValidationError
from curul.plans.rebuild import RebuildFailed
from curul.session import build_session
from curul.sources.warehouse import ConcurrentChange
from curul.streaming.backfill import ArchiveChanged

PREVIEW_ROWS = 20
PREVIEW_WIDTH = 48

# Help text for parameters shared across subcommands. Other parameters are described in their function's docstring.
PARAMETER_HELP = {
    "source": "the folder of raw tables",
    "target": "the warehouse folder to publish in; without it the job is a trial run",
    "warehouse": "the warehouse folder",
    "shared": "the folder through which tables are exchanged",
    "backups": "a separate folder for backup copies",
    "strict": "fail, and publish nothing, when a check fails",
    "batches": "the number of batches in which the archive is replayed",
    "training_ends": "the first day that is predicted rather than learned from",
}


def main(argv: Sequence[str] | None = None, functions: Sequence[Callable] = ()) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 if publishing failed or a version was not found."""
    args = vars(build_parser(functions).parse_args(argv))
    function, master, output_path, num_rows = (
        args.pop(name) for name in ("function", "master", "output", "rows")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("curul").setLevel(logging.INFO)
    try:
        result = function(build_session(master), **args)
    except (
        ValidationError,
        RebuildFailed,
        ConcurrentChange,
        ArchiveChanged,
        FileNotFoundError,
    ) as exc:
        print(
            f"curul: {exc}", *filter(None, [exc.__cause__]), sep="\n", file=sys.stderr
        )
        return 1
    if not isinstance(result, DataFrame):
        print(result)
    elif output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=PREVIEW_WIDTH)
    return 0


def build_parser(functions: Sequence[Callable] = ()) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per function, defaulting to all jobs and commands."""
    parser = argparse.ArgumentParser(
        "curul", description="Load, check and analyse the open data of a parliament."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in functions or (*find_jobs().values(), *COMMANDS):
        description = inspect.getdoc(function).replace("``", "").replace("%", "%%")
        summary = description.partition("\n")[0]
        subparser = subparsers.add_parser(
            function.__name__, help=summary, description=description
        )
        subparser.set_defaults(function=function)
        _add_parameters(subparser, function)
        subparser.add_argument(
            "--output",
            help="write the result as Parquet to this new folder instead of showing it",
        )
        subparser.add_argument(
            "--rows",
            type=int,
            default=PREVIEW_ROWS,
            help="how many rows of the result to show",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    return parser


def _add_parameters(subparser: argparse.ArgumentParser, function: Callable) -> None:
    """Add a CLI argument for each parameter after ``spark``: positional if required, otherwise an option."""
    for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
        param_type = parameter.annotation
        if isinstance(param_type, UnionType):
            param_type = typing.get_args(param_type)[0]
        if param_type is bool:
            arg_options = {"action": argparse.BooleanOptionalAction}
        else:
            arg_options = (
                {"nargs": "+"}
                if typing.get_origin(param_type) is Sequence
                else {"type": param_type}
            )
        help_text = PARAMETER_HELP.get(name, "")
        if parameter.default is parameter.empty:
            subparser.add_argument(name, help=help_text, **arg_options)
        else:
            help_text += "" if parameter.default is None else " (default: %(default)s)"
            subparser.add_argument(
                "--" + name.replace("_", "-"),
                default=parameter.default,
                help=help_text,
                **arg_options,
            )
