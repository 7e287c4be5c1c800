"""Generate command-line options from a job's signature. Type hints determine how values are parsed."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from sluiceway.functions.numbers import parse_integer_parameter
from sluiceway.sources.csv_files import MAX_COLUMNS, CsvFiles
from sluiceway.sources.databases import Database, open_database
from sluiceway.sources.topics import Topic, open_topic
from sluiceway.streaming.runs import StreamRunConfig

Job = Callable[..., Any]

# Metavar and parser for each option type. These parsers run before the Spark session exists.
_OPTION_TYPES = {
    str: ("TEXT", str),
    int: ("INTEGER", parse_integer_parameter),
    float: ("NUMBER", float),
    date: ("YYYY-MM-DD", date.fromisoformat),
    datetime: ("YYYY-MM-DDTHH:MM:SS", datetime.fromisoformat),
    Topic: ("FOLDER#NAME|kafka://SERVERS#NAME", str),
    CsvFiles: ("CSV_PATH", str),
    DataFrame: ("TABLE|PARQUET_PATH|TOPIC", str),
    Database: ("JDBC_URL|NAMESPACE", str),
}


def add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add options for `job`'s parameters. Those without a default are required, except dates, which default to today."""
    for name, param_type, default in _iter_parameters(job):
        flag = "--" + name.replace("_", "-")
        if param_type is StreamRunConfig:
            parser.add_argument(
                "--checkpoint",
                required=True,
                metavar="PATH",
                help="the same path resumes the job",
            )
            parser.add_argument(
                "--every",
                metavar="INTERVAL",
                help="keep running, with a batch per '1 minute', say",
            )
            parser.add_argument(
                "--start",
                default="earliest",
                type=_parse_starting_offsets,
                help="earliest, latest or as in 0=15,1=9",
            )
            _add_value_option(
                parser, "--files-per-batch", int, StreamRunConfig.files_per_batch
            )
            _add_value_option(
                parser, "--messages-per-batch", int, StreamRunConfig.messages_per_batch
            )
            parser.add_argument(
                "--source-options",
                nargs="+",
                default=[],
                type=parse_name_value,
                metavar="NAME=VALUE",
            )
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif param_type is not SparkSession:
            _add_value_option(parser, flag, param_type, default)
        if param_type is CsvFiles:
            parser.add_argument(
                "--multiline", action="store_true", help="cells may hold line breaks"
            )
            parser.add_argument(
                "--types",
                nargs="+",
                default=[],
                type=parse_name_value,
                metavar="COLUMN=TYPE",
            )
            _add_value_option(parser, "--max-cells", int, MAX_COLUMNS)


def build_job_arguments(
    spark: SparkSession, job: Job, options: argparse.Namespace
) -> dict[str, Any]:
    """Build the keyword arguments for `job` from the options declared by `add_options`."""

    def resolve_topic(address: str) -> Topic:
        return open_topic(address, dict(options.kafka), options.send_log)

    def read_source(source: str) -> DataFrame:
        if "#" in source:
            return resolve_topic(source).read(spark)
        return spark.read.parquet(source) if "/" in source else spark.table(source)

    def build_stream_config(_: None) -> StreamRunConfig:
        batch_limits = options.files_per_batch, options.messages_per_batch
        return StreamRunConfig(
            spark,
            options.checkpoint,
            options.every,
            options.start,
            *batch_limits,
            dict(options.source_options),
        )

    resolvers = {
        SparkSession: lambda _: spark,
        StreamRunConfig: build_stream_config,
        CsvFiles: lambda path: CsvFiles(
            path, options.multiline, False, dict(options.types), options.max_cells
        ),
        DataFrame: read_source,
        Database: lambda address: open_database(spark, address),
        Topic: resolve_topic,
        Sequence[Topic]: lambda addresses: list(map(resolve_topic, addresses)),
    }

    def resolve_argument(name: str, param_type: Any) -> Any:
        value = getattr(options, name, None)
        return resolvers[param_type](value) if param_type in resolvers else value

    return {
        name: resolve_argument(name, param_type)
        for name, param_type, _ in _iter_parameters(job)
    }


def parse_name_value(text: str) -> tuple[str, str]:
    """Split `NAME=VALUE` into a (name, value) tuple."""
    name, value = text.split("=", 1)
    return name, value


def _iter_parameters(job: Job) -> Iterator[tuple[str, Any, Any]]:
    """Yield each parameter's name, type and default, skipping callbacks. Unions resolve to their first type."""
    hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        param_type = (
            get_args(hints[name])[0]
            if isinstance(hints[name], UnionType)
            else hints[name]
        )
        if get_origin(param_type) is not Callable:
            yield name, param_type, parameter.default


def _add_value_option(
    parser: argparse.ArgumentParser, flag: str, param_type: Any, default: Any
) -> None:
    is_list = get_origin(param_type) is Sequence
    metavar, parse_value = _OPTION_TYPES[
        get_args(param_type)[0] if is_list else param_type
    ]
    if param_type is date and default is inspect.Parameter.empty:
        default = date.today()
    if default is inspect.Parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": default, "help": "default: %(default)s"}
    parser.add_argument(
        flag,
        type=parse_value,
        metavar=metavar,
        nargs="+" if is_list else None,
        **kwargs,
    )


def _parse_starting_offsets(text: str) -> str | dict[int, int]:
    if text in ("earliest", "latest"):
        return text
    return {
        int(partition): int(offset)
        for partition, offset in map(parse_name_value, text.split(","))
    }
