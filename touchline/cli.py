"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, is_dataclass, replace
from types import ModuleType
from typing import Any, get_type_hints

from pyspark.sql import DataFrame

from touchline.plans import (
    analysis,
    betting,
    cycle,
    folders,
    forecasts,
    ingest,
    live,
    markets,
    matches,
    modelling,
    ratings,
    stages,
)
from touchline.plans.inputs import MATCH_TABLE_SETTING
from touchline.session import default_settings, get_session

_ARGPARSE_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    Sequence[int]: {"nargs": "*", "type": int},
    Sequence[str]: {"nargs": "*"},
    Sequence[str] | None: {"nargs": "*"},
}


def discover_jobs(
    modules: Sequence[ModuleType], input_param: str
) -> dict[str, Callable]:
    """Return functions defined in ``modules`` whose first parameters are ``spark`` and ``input_param``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", input_param]
    }


def discover_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs that read the input tables, keyed by name."""
    modules = (
        ingest,
        matches,
        ratings,
        analysis,
        modelling,
        forecasts,
        markets,
        betting,
        cycle,
        live,
        stages,
    )
    return discover_jobs(modules, "tables_dir")


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser for ``jobs``, defaulting to the football analytics jobs."""
    parser = argparse.ArgumentParser(
        prog="touchline", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (
        jobs or discover_jobs([folders], "data_dir") | discover_table_jobs()
    ).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--save-to",
            help="write the result to this new Parquet folder instead of showing it",
        )
        if jobs is None and name in discover_table_jobs():
            subparser.add_argument(
                "--match-table",
                help="start from this stored match table instead of the log",
            )
        _add_parameters(subparser, job)
    return parser


def _add_parameters(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add CLI arguments for the job's parameters, expanding dataclass parameters into one option per field."""
    hints = get_type_hints(job)
    _, input_param, *options = inspect.signature(job).parameters.values()
    parser.add_argument(input_param.name)
    for option in options:
        if is_dataclass(option.default):
            field_types = get_type_hints(type(option.default))
            for name, default in asdict(option.default).items():
                _add_option(parser, name, field_types[name], default)
        elif hints[option.name] in _ARGPARSE_KWARGS_BY_TYPE:
            _add_option(parser, option.name, hints[option.name], option.default)


def _add_option(
    parser: argparse.ArgumentParser, name: str, kind: Any, default: Any
) -> None:
    help_text = None if default is None else "default: %(default)s"
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help=help_text,
        **_ARGPARSE_KWARGS_BY_TYPE[kind],
    )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    args = vars(build_parser(jobs).parse_args(argv))
    job, save_to, match_table = (
        args.pop(name, None) for name in ("job", "save_to", "match_table")
    )
    for name, option in inspect.signature(job).parameters.items():
        if is_dataclass(option.default):
            overrides = {field: args.pop(field) for field in asdict(option.default)}
            args[name] = replace(option.default, **overrides)
    spark = get_session()
    with default_settings(
        spark, {MATCH_TABLE_SETTING: match_table} if match_table else {}
    ):
        result = job(spark, **args)
    if not isinstance(result, DataFrame):
        for league, path in result.items():
            print(f"{league}\t{path}")
    elif save_to:
        result.write.parquet(save_to)
    else:
        result.show()
