"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from typing import get_args, get_origin

from tillworks.jobs import JOBS
from tillworks.session import build_session
from tillworks.sources.scratch import discarding_intermediates


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


CONVERTERS = {date: date.fromisoformat, datetime: _parse_timestamp}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type = (get_args(parameter.annotation) or (parameter.annotation,))[0]
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is parameter.empty:
        parser.add_argument(flag, type=arg_type, required=True)
    else:
        nargs = "+" if get_origin(parameter.annotation) is tuple else None
        converter = CONVERTERS.get(arg_type, arg_type)
        parser.add_argument(
            flag,
            type=converter,
            nargs=nargs,
            default=parameter.default,
            help="default: %(default)s",
        )


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillworks", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument(
            "data_dir", help="a store, or a folder with one NAME.parquet per table"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="otherwise, print this many rows",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    save_path = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    spark = build_session()
    with discarding_intermediates(spark):
        result = job(spark, **options)
        if save_path:
            result.write.parquet(save_path)
        else:
            result.show(num_rows, truncate=60)
