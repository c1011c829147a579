"""Command-line interface. Each job is a subcommand with options derived from its signature."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import UTC, date, datetime, timedelta
from typing import get_args, get_origin

from shelfwright.jobs import Job, all_jobs
from shelfwright.session import start_session
from shelfwright.upkeep import compact_table, output_versions, table_rows

DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as `90s`, `30m`, `36h` or `7d`."""
    match = re.fullmatch(r"([0-9]+)([smhd])", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{DURATION_UNITS[match[2]]: int(match[1])})


def time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, or `now`, into a naive UTC datetime."""
    value = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def day(text: str) -> date:
    """Parse an ISO 8601 date."""
    return date.fromisoformat(text)


def setting(text: str) -> tuple[str, str]:
    """Parse a Spark config entry of the form `key=value`."""
    key, value = text.split("=", 1)
    return key, value


ARGUMENT_PARSERS = {timedelta: duration, datetime: time, date: day}


def get_commands() -> dict[str, Job]:
    """Return all jobs and table maintenance commands, keyed by name."""
    maintenance_commands = (table_rows, output_versions, compact_table)
    return all_jobs() | {command.__name__: command for command in maintenance_commands}


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfwright", description="Run a data job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (jobs or get_commands()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="the folder to read")
        subparser.add_argument(
            "--result", help="a new folder for the result; else its top is shown"
        )
        subparser.add_argument(
            "--conf",
            type=setting,
            action="append",
            default=[],
            help="a Spark setting: key=value",
        )
        for parameter in _get_cli_parameters(job):
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse the arguments and run the selected job. `jobs` defaults to `get_commands()`."""
    jobs = jobs or get_commands()
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    job = jobs[args.job]
    spark = start_session(args.job, dict(args.conf))
    result_df = job(spark, args.data_dir, **_build_kwargs(job, args))
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=80)


def _get_cli_parameters(func: Callable) -> list[inspect.Parameter]:
    """Return the parameters of a dataclass or job, excluding a job's `spark` and `data_dir`."""
    parameters = list(inspect.signature(func).parameters.values())
    return parameters if is_dataclass(func) else parameters[2:]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if is_dataclass(parameter.annotation):
        for field in _get_cli_parameters(parameter.annotation):
            _add_option(parser, field)
        return
    # For `X | None` and `Sequence[X]`, values are parsed as X.
    value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    converter = ARGUMENT_PARSERS.get(value_type, value_type)
    # Scheduled runs need `output_dir` to find their previous output, and default to the current time.
    required = parameter.default is parameter.empty or parameter.name == "output_dir"
    default = "now" if parameter.name == "as_of" else parameter.default
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=converter,
        metavar=converter.__name__.upper(),
        nargs="+" if get_origin(parameter.annotation) is Sequence else None,
        required=required,
        default=default,
        help="required" if required else "default: %(default)s",
    )


def _build_kwargs(func: Callable, args: argparse.Namespace) -> dict:
    def resolve_value(parameter: inspect.Parameter):
        if is_dataclass(parameter.annotation):
            return parameter.annotation(**_build_kwargs(parameter.annotation, args))
        return getattr(args, parameter.name)

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_cli_parameters(func)
    }
