"""Command line: load source files, run the whole forecast, or run one plan."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from duecast import plans
from duecast.jobs.end_to_end import run_forecast
from duecast.jobs.ingest import load_source_files
from duecast.session import build_session
from duecast.sources.delimited import write_delimited

MAX_DISPLAY_ROWS = 50


def get_available_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``duecast.plans`` whose only required parameters are ``spark`` and ``folder``."""
    plans_by_name = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            required = [
                p.name
                for p in inspect.signature(function).parameters.values()
                if p.default is p.empty
            ]
            if (
                function.__module__ == module.name
                and required == ["spark", "folder"]
                and not name.startswith("_")
            ):
                plans_by_name[name] = function
    return dict(sorted(plans_by_name.items()))


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("duecast").setLevel(logging.INFO)
    arguments.command(arguments)


def _list(_: argparse.Namespace) -> None:
    for name, plan in get_available_plans().items():
        print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")


def _ingest(arguments: argparse.Namespace) -> None:
    column_profile = load_source_files(
        build_session(arguments.master), arguments.files, arguments.book
    )
    column_profile.show(MAX_DISPLAY_ROWS, truncate=False)


def _forecast(arguments: argparse.Namespace) -> None:
    run = run_forecast(
        build_session(arguments.master), arguments.book, arguments.output
    )
    run.validation_score.show(truncate=False)
    print(f"forecast: {run.stage_folders['forecast']}/forecast.csv")


def _run(arguments: argparse.Namespace) -> None:
    plan = get_available_plans()[arguments.plan]
    if arguments.output and "output" not in inspect.signature(plan).parameters:
        raise SystemExit(
            f"{arguments.plan} writes nothing of its own; use --parquet or --csv for its result"
        )
    options = {"output": arguments.output} if arguments.output else {}
    result = plan(build_session(arguments.master), arguments.book, **options)
    if arguments.parquet:
        result.write.parquet(arguments.parquet)
    elif arguments.csv:
        write_delimited(result, arguments.csv)
    else:
        result.show(MAX_DISPLAY_ROWS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="duecast", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="describe the plans").set_defaults(command=_list)

    ingest_parser = subparsers.add_parser(
        "ingest", help="turn the source CSV files into a loan book"
    )
    ingest_parser.add_argument("files", help="folder of <table>.csv files")
    ingest_parser.add_argument("book", help="folder for the typed tables")
    ingest_parser.set_defaults(command=_ingest)

    forecast_parser = subparsers.add_parser(
        "forecast", help="fit all models and forecast daily cash"
    )
    forecast_parser.add_argument("book", help="folder of the loan book")
    forecast_parser.add_argument(
        "output", help="folder for all stages; name it again to resume"
    )
    forecast_parser.set_defaults(command=_forecast)

    run_parser = subparsers.add_parser(
        "run", help="run one plan and show or write its result"
    )
    run_parser.add_argument(
        "plan",
        choices=get_available_plans(),
        metavar="plan",
        help="a name that 'list' prints",
    )
    run_parser.add_argument("book", help="folder of the loan book")
    run_parser.add_argument(
        "--output", help="folder for what the plan itself writes, such as models"
    )
    format_group = run_parser.add_mutually_exclusive_group()
    format_group.add_argument("--parquet", help="new folder for the result")
    format_group.add_argument("--csv", help="new folder for the result")
    run_parser.set_defaults(command=_run)
    return parser
