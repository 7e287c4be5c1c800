"""Command-line interface: `sluiceway COMMAND --option value ...`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from sluiceway.cli.commands import COMMANDS
from sluiceway.cli.options import (
    Job,
    add_options,
    build_job_arguments,
    parse_name_value,
)
from sluiceway.session import build_session, apply_tuning_defaults
from sluiceway.sources.storage import write_parquet


def build_parser(jobs: Mapping[str, Job] = COMMANDS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using its parameters as options and its docstring as help."""
    parser = argparse.ArgumentParser(
        "sluiceway", description="Load, clean, check, publish and consume data."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=parse_name_value,
        metavar="NAME=VALUE",
    )
    parser.add_argument(
        "--kafka",
        action="append",
        default=[],
        type=parse_name_value,
        metavar="OPTION=VALUE",
    )
    parser.add_argument(
        "--send-log",
        metavar="PATH",
        help="where finished sends to Kafka are recorded by --send-id",
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="overwrite this Parquet folder with a report; else it is shown",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        formatter = argparse.RawDescriptionHelpFormatter
        add_options(
            subparsers.add_parser(
                name,
                help=doc.split("\n")[0],
                description=doc,
                formatter_class=formatter,
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = COMMANDS) -> int:
    """Run one command. The exit status is 1 if the job or one of its data tests failed."""
    options = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sluiceway").setLevel(logging.INFO)
    spark = build_session(options.master, dict(options.conf))
    job = jobs[options.command]
    with apply_tuning_defaults(spark):
        result = job(**build_job_arguments(spark, job, options))
        if isinstance(result, DataFrame) and options.save:
            write_parquet(result, options.save)
        elif isinstance(result, DataFrame):
            result.show(truncate=60)
    return 1 if result is False else 0
