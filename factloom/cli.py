"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from factloom.catalog import JOBS, Job, create_views
from factloom.session import build_session


def sql(
    spark: SparkSession,
    query: str,
    data_dir: str | None = None,
    tables_dir: str | None = None,
) -> DataFrame:
    """Run a Spark SQL query with the sources and loaded tables registered as views by name."""
    create_views(spark, data_dir, tables_dir)
    return spark.sql(query)


COMMANDS = {**JOBS, "sql": sql}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    value_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    if value_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, required=True)
    else:
        parse = date.fromisoformat if value_type is date else value_type
        parser.add_argument(
            flag, type=parse, default=parameter.default, help="default: %(default)s"
        )


def build_parser(commands: Mapping[str, Job] = COMMANDS) -> argparse.ArgumentParser:
    """Build the argument parser from the commands' signatures and docstrings."""
    parser = argparse.ArgumentParser(prog="factloom", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, function in commands.items():
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save-to",
            help="write the result to this new Parquet folder, instead of showing it",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Job] = COMMANDS
) -> None:
    """Parse the arguments, run the selected command, and show or save its result."""
    arguments = vars(build_parser(commands).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("factloom").setLevel(logging.INFO)
    command = commands[arguments.pop("command")]
    save_to = arguments.pop("save_to")
    result = command(build_session(), **arguments)
    if save_to is None:
        result.show(truncate=120)
    else:
        result.write.parquet(save_to)
