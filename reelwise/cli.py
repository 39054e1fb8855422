"""Command-line interface: ``python -m reelwise <command> <data folder> [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from reelwise.commands import JOBS, QUERIES, Command
from reelwise.settings import Settings
from reelwise.sources.scratch import scratch_scope


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Command] = JOBS | QUERIES
) -> None:
    """Run one command, then show or save its result. The Spark master and resources come from ``spark-submit``."""
    parser = build_parser(commands)
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    result_path = options.pop("save_result")
    n_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelwise").setLevel(logging.INFO)
    try:
        kwargs = _build_command_kwargs(command, options)
        spark = _get_spark_session(command.__name__)
        with scratch_scope(spark):
            result_df = command(spark, **kwargs)
            if result_path:
                result_df.write.parquet(result_path)
            else:
                result_df.show(n_rows, truncate=60)
    except (FileExistsError, FileNotFoundError, LookupError, ValueError) as error:
        parser.exit(1, f"reelwise: {error}\n")


def build_parser(commands: Mapping[str, Command]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job or query, deriving its options from the function signature."""
    parser = argparse.ArgumentParser(
        prog="reelwise", description="Run a job or query on a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in commands.items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "data_dir",
            help="folder of CSV inputs" if name in JOBS else "folder of Parquet tables",
        )
        for parameter in list(inspect.signature(command).parameters.values())[2:]:
            if parameter.name == "settings":
                subparser.add_argument(
                    "--settings",
                    metavar="TOML",
                    default=argparse.SUPPRESS,
                    help="file of settings",
                )
                for field in fields(Settings):
                    _add_option(subparser, field.name, field.default)
            else:
                _add_option(subparser, parameter.name, parameter.default)
        subparser.add_argument(
            "--save-result", metavar="PATH", help="write the result there as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows to show if the result is not saved",
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    """Add an option whose type is inferred from ``default``. If it is omitted, the function's own default applies."""
    if default is inspect.Parameter.empty or default is None:
        option_kwargs = {"required": default is not None}
    elif isinstance(default, bool):
        option_kwargs = {
            "action": argparse.BooleanOptionalAction,
            "help": f"default: {default}",
        }
    elif default == ():
        option_kwargs = {
            "type": int,
            "nargs": "+",
            "metavar": "ID",
            "help": "default: all",
        }
    elif isinstance(default, tuple):
        option_kwargs = {
            "type": type(default[0]),
            "nargs": "+",
            "help": f"default: {' '.join(map(str, default))}",
        }
    else:
        option_kwargs = {"type": type(default), "help": f"default: {default}"}
    parser.add_argument(
        f"--{name.replace('_', '-')}", default=argparse.SUPPRESS, **option_kwargs
    )


def _build_command_kwargs(command: Command, options: dict) -> dict:
    """Convert parsed options to keyword arguments, merging the settings file and any overrides into ``settings``."""
    if "settings" not in inspect.signature(command).parameters:
        return options
    overrides = {
        field.name: options[field.name]
        for field in fields(Settings)
        if field.name in options
    }
    kwargs = {name: value for name, value in options.items() if name not in overrides}
    if overrides or "settings" in options:
        kwargs["settings"] = Settings.load(options.get("settings"), **overrides)
    return kwargs


def _get_spark_session(command_name: str) -> SparkSession:
    return (
        SparkSession.builder.appName(f"reelwise {command_name}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
