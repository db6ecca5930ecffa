"""Command-line interface: ``python -m newsloom COMMAND --tables DIR --state DIR``."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from newsloom.learning import embedding, same_event, text_models
from newsloom.plans import (
    backtest,
    calibration,
    cycle,
    diagnostics,
    duplicates,
    editorial,
    ingest,
    keywords,
    lifecycle,
    models,
    neighbours,
    publishing,
    ranking,
    site,
    sitemap,
    thresholds,
    triage,
    vectors,
    writes,
)
from newsloom.session import build_session
from newsloom.settings import DEFAULT_SETTINGS, Settings
from newsloom.streaming import articles, feeds, monitoring, repeats
from newsloom.streaming.runner import Pace

MODULES = (
    *(
        cycle,
        ingest,
        keywords,
        triage,
        models,
        duplicates,
        neighbours,
        calibration,
        ranking,
        publishing,
    ),
    *(
        vectors,
        thresholds,
        backtest,
        editorial,
        writes,
        lifecycle,
        site,
        sitemap,
        diagnostics,
    ),
    *(feeds, articles, repeats, monitoring),
    *(embedding, text_models, same_event),
)


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, reports and streams by name: the functions in `MODULES` with a ``tables_dir`` parameter."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and "tables_dir" in inspect.signature(function).parameters
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="newsloom", description="News curation jobs and reports on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in discover_commands().items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=function)
        _add_common_options(subparser)
        for parameter in _command_parameters(function):
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("newsloom").setLevel(logging.INFO)
    run_settings = {
        "as_of": args.run_time,
        "state_dir": args.state,
        "site_dir": args.site,
    }
    try:
        settings = Settings(
            **{**run_settings, "base_url": args.base_url, **dict(args.set)}
        )
    except ValueError as error:
        parser.error(str(error))
    if "files_per_batch" in args:
        args.pace = Pace(args.files_per_batch, args.every)
    command_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _command_parameters(args.function)
    }

    spark = build_session(f"newsloom {args.function.__name__}")
    result_df = args.function(spark, args.tables, settings, **command_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    elif args.show:
        result_df.show(args.show, truncate=60)


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--tables",
        required=True,
        metavar="DIR",
        help="folder of the landed tables; only read",
    )
    add(
        "--state",
        metavar="DIR",
        help="folder for changes to tables; without it, changes are discarded",
    )
    add(
        "--site",
        metavar="DIR",
        help="folder for Markdown and sitemap files (default: STATE/site)",
    )
    add(
        "--base-url",
        default=DEFAULT_SETTINGS.base_url,
        metavar="URL",
        help="scheme and host of the public site",
    )
    add(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC).replace(microsecond=0),
        metavar="TIME",
        help="ISO 8601 with a zone; give a stopped run's time to resume it (default: now)",
    )
    add(
        "--set",
        action="append",
        type=_setting,
        default=[],
        metavar="NAME=VALUE",
        help="any other setting",
    )
    add(
        "--output", metavar="DIR", help="write the result as Parquet to this new folder"
    )
    add(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="otherwise print this many rows (default: 20)",
    )


def _command_parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())[3:]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    add = parser.add_argument
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if parameter.name == "pace":
        add(
            "--files-per-batch",
            type=int,
            metavar="N",
            help="most landed files in one batch",
        )
        add(
            "--every",
            metavar="INTERVAL",
            help="keep running, with a batch every e.g. '30 seconds'",
        )
    elif (
        isinstance(default, int | float | str | tuple)
        or parameter.annotation == str | None
    ):
        add(
            flag,
            type=lambda text: _parse_like(default, text),
            default=default,
            help=f"default: {default!r}",
        )
    else:
        add(
            flag,
            type=_imported,
            default=default,
            metavar="MODULE:NAME",
            help="a Python object to import",
        )


def _parse_like(example: object, text: str) -> object:
    """Parse ``text`` as the same type as ``example``. Tuple elements are comma-separated."""
    if isinstance(example, tuple):
        return tuple(
            _parse_like(example[0], part.strip())
            for part in text.split(",")
            if part.strip()
        )
    try:
        return (
            text
            if example is None
            else (float if isinstance(example, float) else type(example))(text)
        )
    except (ValueError, ArithmeticError):
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a value like {example}"
        ) from None


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    valid_names = [field.name for field in fields(Settings) if field.name != "as_of"]
    if name not in valid_names:
        raise argparse.ArgumentTypeError(
            f"unknown setting {name!r}; choose from {', '.join(valid_names)}"
        )
    return name, _parse_like(getattr(DEFAULT_SETTINGS, name), value)


def _imported(text: str) -> object:
    module_name, _, attr_name = text.partition(":")
    try:
        return getattr(importlib.import_module(module_name), attr_name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"can't import {text!r}: {error}") from None
