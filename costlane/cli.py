"""Load freight records into a store of Parquet tables, and allocate their costs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from costlane.catalog.freight import FREIGHT_CATALOG, LOCATIONS
from costlane.catalog.mart import EXPENSE_KINDS, MART, MART_REJECTS
from costlane.functions.months import Period
from costlane.operators.bases import Policy, by_kilograms, by_value
from costlane.plans import load, recalculate, refresh
from costlane.plans.delete import UNDECLARED_TOMBSTONES, apply_deletion_queue
from costlane.plans.job_status import last_successes
from costlane.queries import (
    allocation,
    costs,
    deletion,
    feed,
    freight,
    loading,
    mart,
    models,
    streams,
    tables,
)
from costlane.runtime import session_builder, temporary_spools
from costlane.sources.database import Database, publish_mart, synchronise
from costlane.sources.store import Store
from costlane.sources.tables import PACKAGES, TableFolder, export_tables
from costlane.streaming import expense_totals, packages, scans
from costlane.streaming.runner import catch_up, read_inbox

Command = Callable[[SparkSession, argparse.Namespace], None]

EXPENSE_KINDS_BY_CODE = {kind.code: kind for kind in EXPENSE_KINDS}
WEIGHT_FUNCTIONS = {"value": by_value, "kilograms": by_kilograms}

# Maps each streaming job name to its function and input table.
STREAMING_JOBS = {
    "tables": (packages.keep_tables_current, PACKAGES),
    "mart": (packages.keep_mart_current, PACKAGES),
    "expense-totals": (expense_totals.keep_expense_totals, PACKAGES),
    "monitor": (packages.monitor_feed, PACKAGES),
    "copies": (packages.number_copies, PACKAGES),
    "positions": (scans.keep_positions, LOCATIONS),
    "arrivals": (scans.match_arrivals, LOCATIONS),
}

FILE_LOADERS = {"tables": load.load_packages, "mart": refresh.load_and_refresh}

BUILTIN_JOBS = {
    name: function
    for module in (
        allocation,
        costs,
        deletion,
        feed,
        freight,
        loading,
        mart,
        models,
        streams,
        tables,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def import_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Initialise a store from a directory containing one <table>.parquet per table."""
    load.import_tables(Store(spark, options.store), TableFolder(spark, options.folder))


def export_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the store's tables and mart to a new directory, one <table>.parquet per table."""
    export_tables(
        Store(spark, options.store),
        [*FREIGHT_CATALOG, MART, MART_REJECTS],
        options.folder,
    )


def load_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load unprocessed packages from a Parquet log into the store."""
    store = Store(spark, options.store)
    package_log = spark.read.schema(PACKAGES.schema).parquet(options.packages)
    if options.mart == "keep":
        load.load_packages(store, package_log, atomic=options.atomic)
    else:
        job = (
            refresh.load_and_refresh
            if options.mart == "refresh"
            else refresh.load_and_recalculate
        )
        job(store, package_log, policy=_build_policy(options), atomic=options.atomic)
    store.read(load.PACKAGE_STATUS).groupBy("status").count().show()


def load_files_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a directory of *.json packages, continuing past invalid files."""
    store = Store(spark, options.store)
    load.load_folder(store, options.folder, with_tombstones=options.delete)
    store.read(load.FILE_STATUS).groupBy("status").count().show()


def delete_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply queued tombstones and show how many remain for each undeclared source."""
    store = Store(spark, options.store)
    apply_deletion_queue(store)
    store.read(UNDECLARED_TOMBSTONES).groupBy("name_metadata").count().show(
        truncate=False
    )


def recalculate_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recalculate the cost mart for every calendar month that overlaps the date range."""
    period = Period(options.start, options.end)
    report = recalculate.recalculate_period(
        Store(spark, options.store),
        period,
        [EXPENSE_KINDS_BY_CODE[code] for code in options.kinds],
        months_at_once=options.months_at_once,
        policy=_build_policy(options),
        keep_stale=options.keep_stale,
        strict=options.strict,
    )
    report.show(len(period.months))


def stream_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on an input directory, resuming from its checkpoint."""
    store, (job, input_table) = Store(spark, options.store), STREAMING_JOBS[options.job]
    job_kwargs = {"policy": _build_policy(options)} if options.job == "mart" else {}
    if not options.json:
        writer = job(store, read_inbox(spark, options.inbox, input_table), **job_kwargs)
    elif options.job in FILE_LOADERS:
        writer = packages.load_arriving_files(
            store, options.inbox, partial(FILE_LOADERS[options.job], **job_kwargs)
        )
    else:
        raise ValueError(f"only the {' and '.join(FILE_LOADERS)} jobs take JSON files")
    if options.every:
        writer.trigger(
            processingTime=f"{options.every} seconds"
        ).start().awaitTermination()
    else:
        catch_up(writer)


def publish_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Sync the store's tables to a relational database, including deletes, or publish the mart."""
    store = Store(spark, options.store)
    database = Database(
        options.url,
        json.loads(options.properties.read_text()) if options.properties else {},
    )
    if options.table == "mart":
        publish_mart(
            database, store.read(MART), options.period and Period(*options.period)
        )
    for source in FREIGHT_CATALOG:
        # Skip tables missing from the store, since syncing them would empty the target table.
        if options.table in ("all", source.table_name) and source in store:
            synchronise(database, source, store.read(source))


def status_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show when each expense kind was last allocated."""
    registers = [kind.register.table_name for kind in EXPENSE_KINDS]
    last_successes(Store(spark, options.store), registers).show(truncate=False)


def compact_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact small files left by incremental loads. Do not run concurrently with other writers."""
    store = Store(spark, options.store)
    for table in (
        *FREIGHT_CATALOG,
        load.PACKAGE_STATUS,
        load.PACKAGE_QUARANTINE,
        load.FILE_STATUS,
        load.FILE_QUARANTINE,
    ):
        store.compact(table)


def run_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in job on a directory of exported tables, and write or show its result."""
    result = BUILTIN_JOBS[options.name](spark, options.folder)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="costlane", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *, requires_store: bool = True
    ) -> Callable[..., argparse.Action]:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if requires_store:
            subparser.add_argument("store", help="the store's folder")
        return subparser.add_argument

    def add_policy_arguments(add_argument: Callable[..., argparse.Action]) -> None:
        add_argument(
            "--weight",
            choices=WEIGHT_FUNCTIONS,
            default="value",
            help="what a good's share follows",
        )
        add_argument(
            "--proportional", action="store_true", help="weigh each expense alone"
        )

    add_command("import", import_command)("folder")
    add_command("export", export_command)("folder")

    add_argument = add_command("load", load_command)
    add_argument("packages", help="Parquet with package_id, received_at and body")
    add_argument(
        "--atomic",
        action="store_true",
        help="apply no block of a package that has a bad one",
    )
    add_argument(
        "--mart",
        choices=["keep", "refresh", "all"],
        default="keep",
        help="leave the mart alone, recalculate the slices that the packages affect, or recalculate all",
    )
    add_policy_arguments(add_argument)

    add_argument = add_command("load-files", load_files_command)
    add_argument("folder")
    add_argument(
        "--delete",
        action="store_true",
        help="apply tombstones after each good file; else they are only queued",
    )

    add_command("delete", delete_command)

    add_argument = add_command("recalculate", recalculate_command)
    add_argument("start", type=date.fromisoformat)
    add_argument("end", type=date.fromisoformat)
    add_argument(
        "--kinds",
        nargs="+",
        choices=EXPENSE_KINDS_BY_CODE,
        default=list(EXPENSE_KINDS_BY_CODE),
    )
    add_policy_arguments(add_argument)
    add_argument("--months-at-once", type=int, default=recalculate.MONTHS_AT_ONCE)
    add_argument(
        "--keep-stale",
        action="store_true",
        help="leave a slice as it is if there are no new rows for it",
    )
    add_argument(
        "--strict", action="store_true", help="fail on money that the mart cannot hold"
    )

    add_argument = add_command("stream", stream_command)
    add_argument("job", choices=STREAMING_JOBS)
    add_argument("inbox", help="the folder in which Parquet files arrive")
    add_argument(
        "--json",
        action="store_true",
        help="packages arrive as <package_id>.json instead",
    )
    add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running; else stop after catching up",
    )
    add_policy_arguments(add_argument)

    add_argument = add_command("publish", publish_command)
    table_choices = ["all", "mart", *(source.table_name for source in FREIGHT_CATALOG)]
    add_argument(
        "table",
        choices=table_choices,
        metavar="table",
        help="a loaded table, all of them, or the mart",
    )
    add_argument("url", help="a JDBC URL")
    add_argument(
        "--properties", type=Path, help="a JSON file with the connection's properties"
    )
    add_argument(
        "--period",
        nargs=2,
        type=date.fromisoformat,
        metavar=("START", "END"),
        help="the mart's months",
    )

    add_command("status", status_command)
    add_command("compact", compact_command)

    add_argument = add_command("run", run_command, requires_store=False)
    add_argument(
        "name", choices=BUILTIN_JOBS, metavar="name", help=", ".join(BUILTIN_JOBS)
    )
    add_argument("folder")
    add_argument("--output", help="a new folder for the result, as Parquet")
    return parser


def _build_policy(options: argparse.Namespace) -> Policy:
    return Policy(
        WEIGHT_FUNCTIONS[options.weight], strictly_proportional=options.proportional
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig()
    logging.getLogger("costlane").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    try:
        with temporary_spools(spark):
            options.command(spark, options)
    except (ValueError, FileNotFoundError, recalculate.UnallocatableExpenses) as error:
        parser.exit(1, f"costlane: {error}\n")
