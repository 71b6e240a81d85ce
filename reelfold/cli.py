"""Command-line interface: one subcommand per job, plus `indexer` for the long-running service."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from reelfold.indexing.service import run_indexer
from reelfold.jobs.registry import discover_jobs
from reelfold.session import build_session
from reelfold.sources.cursors import Cursor


def main(
    argv: Sequence[str] | None = None, commands: dict[str, Callable] | None = None
) -> None:
    """Run a job and write its result to `--result` if given; otherwise show the first rows."""
    commands = commands or {"indexer": run_indexer, **discover_jobs()}
    options = vars(_build_parser(commands).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelfold").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    spark = build_session(options.pop("master"), spark_conf)
    command = commands[options.pop("command")]
    result_dir = options.pop("result", None)
    result = command(spark, **options)
    if result_dir:
        result.write.parquet(result_dir)
    elif isinstance(result, DataFrame):
        result.show()


def parse_cursor(text: str) -> Cursor:
    """Parse a cursor from `TIME` or `TIME,ID`. Naive timestamps are treated as UTC."""
    time_str, _, row_id = text.partition(",")
    timestamp = datetime.fromisoformat(time_str)
    timestamp = timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc)
    return Cursor(timestamp, row_id) if row_id else Cursor.end_of(timestamp)


def _build_parser(commands: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelfold", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, command in commands.items():
        docstring = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        signature = inspect.signature(command)
        for parameter in list(signature.parameters.values())[1:]:
            _add_option(subparser, parameter)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--result", help="a new folder for the result, as Parquet"
            )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    if arg_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    default = parameter.default
    if isinstance(default, Cursor):
        arg_type = parse_cursor
        default = f"{default.modified:%Y-%m-%d}; written TIME or TIME,ID"
    parser.add_argument(
        flag,
        type=arg_type,
        required=default is parameter.empty,
        default=argparse.SUPPRESS,
        help=None if default in (None, parameter.empty) else f"default: {default}",
    )
