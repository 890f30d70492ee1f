"""Command-line interface: each function in ``tickframe.queries`` is a subcommand, with its parameters as options."""

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType

from pyspark.sql import DataFrame

from tickframe import queries
from tickframe.session import build_session
from tickframe.workspace import scratch_scope

Query = Callable[..., DataFrame]

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the modules of ``tickframe.queries``, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if function.__module__ == module_info.name and not name.startswith("_"):
                queries_by_name[name] = function
    return queries_by_name


def build_parser(
    commands: Mapping[str, Query] | None = None,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickframe", description="Run a job or report on a folder of tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, query in sorted((commands or discover_queries()).items()):
        description = inspect.getdoc(query)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="otherwise print this many rows",
        )
        subparser.add_argument(
            "--conf",
            metavar="KEY=VALUE",
            action="append",
            default=[],
            help="a Spark setting",
        )
        for option in _get_option_parameters(query):
            if dataclasses.is_dataclass(option.annotation):
                group = subparser.add_argument_group(
                    option.name, inspect.getdoc(option.annotation)
                )
                for field in dataclasses.fields(option.annotation):
                    _add_option(
                        group.add_argument, field.name, field.type, field.default
                    )
            else:
                _add_option(
                    subparser.add_argument,
                    option.name,
                    option.annotation,
                    option.default,
                )
    return parser


def get_query_options(args: argparse.Namespace) -> dict:
    """Build the keyword arguments for the selected query from the parsed arguments."""
    arg_values = vars(args)
    options = {}
    for option in _get_option_parameters(args.query):
        if dataclasses.is_dataclass(option.annotation):
            fields = dataclasses.fields(option.annotation)
            options[option.name] = option.annotation(
                **{field.name: arg_values[field.name] for field in fields}
            )
        else:
            options[option.name] = arg_values[option.name]
    return options


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Query] | None = None
) -> None:
    args = build_parser(commands).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tickframe").setLevel(logging.INFO)
    spark = build_session(conf=dict(setting.split("=", 1) for setting in args.conf))
    with scratch_scope(spark):
        result = args.query(spark, args.data_dir, **get_query_options(args))
        if args.save:
            result.write.parquet(args.save)
        elif args.show:
            result.show(args.show, truncate=False)


def _get_option_parameters(query: Query) -> list[inspect.Parameter]:
    """Return the query's parameters, excluding the leading Spark session and data directory."""
    return list(inspect.signature(query).parameters.values())[2:]


def _add_option(add_argument: Callable, name: str, kind, default) -> None:
    if isinstance(kind, UnionType):
        (kind,) = set(typing.get_args(kind)) - {NoneType}
    if kind is bool:
        parse_kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(kind) is Sequence:
        parse_kwargs = {"nargs": "+"}
    else:
        parse_kwargs = {"type": _PARSERS.get(kind, kind)}
    usage_kwargs = (
        {"required": True}
        if default is inspect.Parameter.empty
        else {"help": "default: %(default)s"}
    )
    add_argument(
        "--" + name.replace("_", "-"), default=default, **usage_kwargs, **parse_kwargs
    )
