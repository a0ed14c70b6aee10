"""CLI commands that print or save query results."""

import inspect
from argparse import Namespace
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cabinpulse.cli import options
from cabinpulse.cli.options import Command, option, required_option
from cabinpulse.plans.serving import Dashboard
from cabinpulse.queries import (
    archive,
    history,
    listings,
    live,
    messages,
    models,
    streams,
)
from cabinpulse.sources.database import read_jdbc
from cabinpulse.sources.store import TableStore


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public DataFrame-returning functions in `cabinpulse.queries`, keyed by name."""
    return {
        name: query_fn
        for module in (archive, history, listings, live, messages, models, streams)
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__
        and query_fn.__annotations__.get("return") is DataFrame
        and not name.startswith("_")
    }


def _output_result(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=60)


def _run_report(report_fn: Callable[..., DataFrame], args: Namespace) -> None:
    kwargs = {
        name: vars(args)[name]
        for name in ("airline", "limit", "seconds")
        if vars(args)[name] is not None
    }
    try:
        inspect.signature(report_fn).bind(**kwargs)
    except TypeError as error:
        raise SystemExit(f"{args.name}: {error}") from error
    _output_result(report_fn(**kwargs), args)


def show(spark: SparkSession, args: Namespace) -> None:
    """Print a stored table, or save it as plain Parquet."""
    _output_result(TableStore(spark, args.store).read(args.table), args)


def panel(spark: SparkSession, args: Namespace) -> None:
    """Run a dashboard panel's query against a table store or a database."""
    source = (
        TableStore(spark, args.store)
        if args.store
        else partial(read_jdbc, spark, options.make_database(args))
    )
    _run_report(getattr(Dashboard(source), args.name), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a data directory."""
    _run_report(partial(named_queries()[args.name], spark, args.data), args)


_PANELS = [
    name
    for name, _ in inspect.getmembers(Dashboard, inspect.isfunction)
    if not name.startswith("_")
]
_PARAMETER_OPTIONS = [
    option("--airline", "the airline, where one can be chosen"),
    option("--limit", "how many of the newest comments", type=int),
    option("--seconds", "the bucket width of a trend", type=int),
]
_RESULT_OPTIONS = [
    option("--save", "new folder for the whole result as Parquet"),
    option("--rows", "how many rows to print otherwise", type=int, default=20),
]

COMMANDS = [
    Command(
        show, [options.store, option("table", "name of the table"), *_RESULT_OPTIONS]
    ),
    Command(
        panel,
        [
            option("name", "one of: %(choices)s", choices=_PANELS, metavar="NAME"),
            partial(options.database, or_store=True),
            *_PARAMETER_OPTIONS,
            *_RESULT_OPTIONS,
        ],
    ),
    Command(
        query,
        [
            option(
                "name",
                "one of: %(choices)s",
                choices=sorted(named_queries()),
                metavar="NAME",
            ),
            required_option("--data", "folder of the input tables"),
            *_PARAMETER_OPTIONS,
            *_RESULT_OPTIONS,
        ],
    ),
]
