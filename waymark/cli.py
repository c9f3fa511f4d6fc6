"""Command-line interface: `python -m waymark JOB --source FOLDER [options]`.

CLI options are generated from each job's keyword arguments, so the two always stay in sync.
"""

import argparse
import inspect
import pkgutil
import types
import typing
from collections.abc import Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from waymark.jobs import JOBS, Jobs
from waymark.session import get_session
from waymark.storage.tables import Table

MAX_DISPLAY_ROWS = 20


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run one job, then save its result or show the first rows."""
    args = make_parser(jobs).parse_args(argv)
    spark = get_session(args.master)
    result_df = run_job(spark, args, jobs)
    if args.save_result:
        Table(spark, args.save_result).replace(result_df)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=80)


def make_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="waymark", description="Sitemap jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--source", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--master", help="Spark master; leave out under spark-submit"
        )
        subparser.add_argument(
            "--save-result", metavar="TABLE", help="table to write the result to"
        )
        for parameter in _parameters(job):
            if is_dataclass(parameter.default):
                for field in fields(parameter.default):
                    default = getattr(parameter.default, field.name)
                    _add_option(subparser, field.name, field.type, default)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def run_job(
    spark: SparkSession, args: argparse.Namespace, jobs: Jobs = JOBS
) -> DataFrame:
    """Run the job selected by the parsed arguments."""
    job, arg_values = jobs[args.job], vars(args)

    def resolve_arg(parameter: inspect.Parameter):
        default = parameter.default
        if is_dataclass(default):
            return replace(
                default,
                **{field.name: arg_values[field.name] for field in fields(default)},
            )
        return arg_values[parameter.name]

    return job(
        spark,
        args.source,
        **{param.name: resolve_arg(param) for param in _parameters(job)},
    )


def _parameters(job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(parser: argparse.ArgumentParser, name: str, arg_type, default) -> None:
    flag = f"--{name.replace('_', '-')}"
    if arg_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
        return
    if typing.get_origin(arg_type) in (types.UnionType, typing.Union):
        arg_type = typing.get_args(arg_type)[0]
    is_list = typing.get_origin(arg_type) is Sequence
    if is_list:
        arg_type = typing.get_args(arg_type)[0]
    converters = {
        str: str,
        int: int,
        float: float,
        date: date.fromisoformat,
        datetime: _parse_timestamp,
    }
    # Always require --output: a temporary directory would be deleted when the process exits.
    required = default is inspect.Parameter.empty or name == "output"
    show_default = arg_type in converters and not required and default not in (None, ())
    parser.add_argument(
        flag,
        type=converters.get(arg_type, pkgutil.resolve_name),
        nargs="*" if is_list else None,
        metavar=None if arg_type in converters else "MODULE:NAME",
        required=required,
        default=default,
        help="default: %(default)s" if show_default else None,
    )


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
