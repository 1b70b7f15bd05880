"""Command-line interface with one subcommand per job and one option per job function parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime
from types import NoneType, UnionType
from typing import NamedTuple, get_args, get_origin

from tidevault.jobs import JOBS
from tidevault.model import Model, load_model
from tidevault.session import build_session

_TYPE_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}
# Help text for parameters shared across jobs.
_OPTION_HELP = {
    "data_dir": "the folder with the change log and the extracts",
    "source": "a data folder with the change log, or kafka://host:port",
    "target": "the folder of the store",
    "model": "model files or bundled models; later ones extend earlier ones",
    "checkpoint": "the stream's checkpoint folder; by default it lies in the store",
    "interval": "how often to start a batch, such as '10 seconds'; without it the stream ends when caught up",
    "max_files": "the most files in a batch",
    "max_offsets": "the most broker messages in a batch",
    "merge_after": "after how many small batches a table's files are merged",
    "grace_seconds": "how long files that the stream has replaced stay for their readers",
}


class _Parameter(NamedTuple):
    name: str
    kind: type
    default: object
    is_required: bool


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser for `jobs` (the warehouse jobs by default), using their docstrings as help text."""
    parser = argparse.ArgumentParser(
        prog="tidevault", description="Runs one Spark job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_options(subparser, job)
        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--show",
            type=int,
            default=20,
            help="how many result rows to show (default: 20)",
        )
        output_group.add_argument(
            "--output", help="a new folder to write the result to as Parquet"
        )
        output_group.add_argument(
            "--output-table",
            help="a new catalog table for the result; see also publish_tables",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    job = jobs[args.job]
    job_kwargs = _build_arguments(job, args)
    result_df = job(build_session(), **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    elif args.output_table:
        result_df.write.saveAsTable(args.output_table)
    else:
        result_df.show(args.show, truncate=60)


def _get_parameters(func: Callable) -> list[_Parameter]:
    parameters = []
    for name, param in inspect.signature(func, eval_str=True).parameters.items():
        param_types = (
            get_args(param.annotation)
            if isinstance(param.annotation, UnionType)
            else [param.annotation]
        )
        has_default = param.default is not param.empty
        if name != "spark":
            is_required = not has_default and NoneType not in param_types
            parameters.append(
                _Parameter(
                    name,
                    param_types[0],
                    param.default if has_default else None,
                    is_required,
                )
            )
    return parameters


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    for name, param_type, default, is_required in _get_parameters(func):
        flag = f"--{name.replace('_', '-')}"
        help_parts = [_OPTION_HELP.get(name), default and f"(default: {default})"]
        common_kwargs = {
            "default": default,
            "required": is_required,
            "help": " ".join(filter(None, help_parts)),
        }
        if param_type is Model or get_origin(param_type) is Sequence:
            parser.add_argument(flag, nargs="+", **common_kwargs)
        elif is_dataclass(param_type):
            _add_options(parser, param_type)
        elif param_type is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        else:
            parser.add_argument(
                flag, type=_TYPE_PARSERS.get(param_type, param_type), **common_kwargs
            )


def _build_arguments(func: Callable, args: argparse.Namespace) -> dict[str, object]:
    def resolve_value(parameter: _Parameter) -> object:
        if parameter.kind is Model:
            return args.model and load_model(*args.model)
        if is_dataclass(parameter.kind):
            return parameter.kind(**_build_arguments(parameter.kind, args))
        return getattr(args, parameter.name)

    return {
        parameter.name: resolve_value(parameter) for parameter in _get_parameters(func)
    }
