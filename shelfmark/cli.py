"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from shelfmark.errors import MissingDataError, SchemaError, SplitSizeError
from shelfmark.jobs import Job, get_all_commands
from shelfmark.session import build_session


def main(
    arguments: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run the selected job and preview its result or write it as Parquet. ``jobs`` defaults to the service's jobs."""
    jobs = jobs or get_all_commands()
    options = vars(build_parser(jobs).parse_args(arguments))
    job = jobs[options["job"]]
    spark = build_session(options["master"])
    try:
        result_df = job(spark, **_build_kwargs(job, options))
    except (MissingDataError, SchemaError, SplitSizeError) as error:
        print(f"shelfmark: {error}", file=sys.stderr)
        return 1
    if options["result_dir"]:
        result_df.write.parquet(options["result_dir"])
    else:
        result_df.show(options["show"])
    return 0


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job and module docstrings as help text."""
    parser = argparse.ArgumentParser(
        "shelfmark", description="Run one of these Spark jobs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (jobs or get_all_commands()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=inspect.getdoc(inspect.getmodule(job)).partition("\n\n")[2],
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, job)
        run_group = subparser.add_argument_group("running")
        run_group.add_argument(
            "--master", help="Spark's master address, unless spark-submit sets it"
        )
        run_group.add_argument(
            "--result-dir", help="write the whole result to this new folder as Parquet"
        )
        run_group.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise (default: 20)"
        )
    return parser


def _iter_parameters(func: Callable) -> Iterator[tuple[str, type, Any]]:
    """Yield the name, type and default of each parameter except ``spark``, unwrapping ``X | None`` to ``X``."""
    hints = get_type_hints(func)
    for name, parameter in inspect.signature(func).parameters.items():
        if name != "spark":
            param_type = hints[name]
            yield name, (
                get_args(param_type)[0]
                if isinstance(param_type, UnionType)
                else param_type
            ), parameter.default


def _add_options(
    parser: argparse.ArgumentParser, func: Callable, defaults: object = None
) -> None:
    """Add an option for each parameter, expanding dataclass parameters into one option per field."""
    for name, param_type, default in _iter_parameters(func):
        default = getattr(defaults, name, default)
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type, default)
            continue
        if param_type is bool:
            option_kwargs = {"action": argparse.BooleanOptionalAction}
        elif get_origin(param_type) is tuple:
            option_kwargs = {"nargs": "+"}
        else:
            option_kwargs = {"type": number if param_type is float else param_type}
        # Require output_dir because a temporary directory would be deleted on exit, along with the output.
        if default is inspect.Parameter.empty or name == "output_dir":
            option_kwargs["required"] = True
        elif default is not None:
            option_kwargs |= {"default": default, "help": "default: %(default)s"}
        parser.add_argument(f"--{name.replace('_', '-')}", **option_kwargs)


def _build_kwargs(func: Callable, options: dict[str, Any]) -> dict[str, Any]:
    return {
        name: (
            param_type(**_build_kwargs(param_type, options))
            if dataclasses.is_dataclass(param_type)
            else options[name]
        )
        for name, param_type, _ in _iter_parameters(func)
    }


def number(text: str) -> float:
    """Parse a number, preserving integers so that '1' can mean one row and '1.0' all rows."""
    return int(text) if text.isdecimal() else float(text)
