"""Load and maintain a sales warehouse, and report on it.

A SOURCE or WAREHOUSE is a folder, `catalog:NAMESPACE`, a JDBC URL, or a TOML file with the settings
of a database.
"""

import argparse
import inspect
import logging
import sys
import tomllib
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from tallystar.clock import TRAINING_CUTOFF
from tallystar.errors import JobError
from tallystar.incremental.customers import merge_customer_changes
from tallystar.incremental.fact import merge_order_changes, reload_months
from tallystar.plans.report.job import write_sales_report
from tallystar.quality.audit import audit_tables
from tallystar.quality.orphans import count_warehouse_orphans
from tallystar.queries import QUERIES
from tallystar.session import build_session, tune_shuffle_partitions
from tallystar.sources import (
    Catalog,
    Database,
    ParquetFolder,
    open_source,
    open_store,
    open_target,
)
from tallystar.warehouse.refresh import warehouse_full_refresh
from tallystar.warehouse.star import FACT_SALES, STAR_SCHEMA

_TABLES = {spec.name: spec for spec in STAR_SCHEMA}

# The parameters through which queries are told what time it is.
_TIME_PARAMETERS = ("load_time", "merge_time", "report_time", "as_of")


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32} {_get_docstring_summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallystar").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    tune_shuffle_partitions(spark, _get_largest_table_bytes(spark, options))
    try:
        options.run(spark, options)
    except JobError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the star schema from the source tables."""
    specs = [_TABLES[name] for name in options.tables]
    if options.null_text is not None:
        specs = [spec.with_null_text(options.null_text) for spec in specs]
    source = _resolve_location(spark, options.source)
    warehouse = _resolve_location(spark, options.warehouse)
    warehouse_full_refresh(
        spark, source, warehouse, options.time, options.strict, specs
    ).show()


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the sales report of a warehouse."""
    warehouse = _resolve_location(spark, options.warehouse)
    report = write_sales_report(
        spark, warehouse, options.output, options.time, options.time_axis
    )
    report.read("headline").show(truncate=False, vertical=True)


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """List a warehouse's tables with their row counts."""
    stored = open_target(spark, _resolve_location(spark, options.warehouse)).snapshot()
    tables = audit_tables(stored)
    tables.show(tables.count(), truncate=False)
    if options.orphans:
        count_warehouse_orphans(stored).show(truncate=False)


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the source's change logs into the customer dimension and the fact."""
    tables = open_source(spark, _resolve_location(spark, options.source))
    store = open_store(spark, _resolve_location(spark, options.warehouse))
    merge_customer_changes(store, tables.customer_updates, options.time)
    merge_order_changes(store, tables.order_details, tables.order_updates, options.time)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reload a range of order months into the fact."""
    tables = open_source(spark, _resolve_location(spark, options.source))
    store = open_store(spark, _resolve_location(spark, options.warehouse))
    reload_months(store, tables, options.time, options.first_month, options.last_month)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Gather the small files that merges and streams have added to a table."""
    open_store(spark, _resolve_location(spark, options.warehouse)).compact(
        options.table
    )


def _retired(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders of a warehouse that its newest versions no longer read."""
    store = open_store(spark, _resolve_location(spark, options.warehouse))
    for folder in store.retired_folders(options.keep):
        print(folder)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the listed queries or streams."""
    query = QUERIES[options.query]
    accepted = inspect.signature(query).parameters
    # A stream that keeps running reads the clock for every batch.
    time = None if options.interval else options.time
    settings = {name: time for name in _TIME_PARAMETERS if name in accepted}
    for name in ("target", "interval", "cutoff"):
        if (value := getattr(options, name)) is not None:
            if name not in accepted:
                raise JobError(f"{options.query} takes no --{name}")
            settings[name] = value
    source = _resolve_location(spark, options.source)
    if "interval" in accepted and not isinstance(source, str):
        raise JobError("A stream reads from a folder")
    result = query(spark, source, **settings)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _get_largest_table_bytes(spark: SparkSession, options: argparse.Namespace) -> int:
    """The size of the largest table that a command reads, if that is in a folder."""
    has_source = "source" in options
    location = _resolve_location(
        spark, options.source if has_source else options.warehouse
    )
    if not isinstance(location, str):
        return 0
    if has_source:
        return ParquetFolder(spark, location).size("order_details")
    return open_store(spark, location).snapshot().size(FACT_SALES.name)


def _resolve_location(spark: SparkSession, location: str) -> str | Catalog | Database:
    if location.startswith("catalog:"):
        return Catalog(spark, location.removeprefix("catalog:"))
    if location.startswith("jdbc:"):
        return Database(spark, location)
    if location.endswith(".toml"):
        with open(location, "rb") as settings:
            return Database(spark, **tomllib.load(settings))
    return location


def _month(text: str) -> int:
    month = datetime.strptime(text, "%Y-%m")
    return month.year * 100 + month.month


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallystar", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the queries and streams.")

    def command(
        run: Callable, *locations: str, timed: bool = True
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=_get_docstring_summary(run)
        )
        added.set_defaults(run=run)
        for location in locations:
            added.add_argument(location, metavar=location.upper())
        if timed:
            added.add_argument(
                "--time",
                type=datetime.fromisoformat,
                default=datetime.now(),
                help="the time to work for, like 2024-08-15T12:00 (default: now)",
            )
        return added

    refresh = command(_refresh, "source", "warehouse")
    refresh.add_argument(
        "--strict", action="store_true", help="refuse the load on any bad row"
    )
    refresh.add_argument("--tables", nargs="+", choices=_TABLES, default=list(_TABLES))
    refresh.add_argument("--null-text", help="text to store in place of null strings")

    report = command(_report, "warehouse", "output")
    report.add_argument("--time-axis", choices=("load", "order"), default="load")

    audit = command(_audit, "warehouse", timed=False)
    audit.add_argument(
        "--orphans", action="store_true", help="also count sales without a member"
    )

    command(_merge, "source", "warehouse")

    backfill = command(_backfill, "source", "warehouse")
    backfill.add_argument(
        "--first-month", type=_month, metavar="YYYY-MM", required=True
    )
    backfill.add_argument("--last-month", type=_month, metavar="YYYY-MM")

    command(_compact, "warehouse", "table", timed=False)

    retired = command(_retired, "warehouse", timed=False)
    retired.add_argument(
        "--keep", type=int, default=2, help="versions to keep readable"
    )

    run = command(_run)
    run.add_argument("query", choices=QUERIES, metavar="QUERY")
    run.add_argument("source", metavar="SOURCE")
    run.add_argument(
        "--output", help="a new folder for the result, instead of showing its start"
    )
    run.add_argument(
        "--target", help="the folder in which a load or stream keeps its tables"
    )
    run.add_argument(
        "--interval", help='keep a stream running at this pace, like "1 minute"'
    )
    run.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        help=f"a model learns from before this time and predicts on (default: {TRAINING_CUTOFF})",
    )
    return parser
