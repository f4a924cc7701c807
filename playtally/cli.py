"""Command-line interface. See `python -m playtally --help`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from playtally import streaming
from playtally.jobs import loading, merging, transfer
from playtally.notices import logger
from playtally.plans.catalog import discover_plans
from playtally.schemas import ASSIGNMENTS, EVENTS, INCOMING, PLAYERS, SESSIONS
from playtally.session import build_session
from playtally.sources.csv_exports import CsvExports
from playtally.sources.database import Database
from playtally.sources.dataset import Dataset

Command = Callable[[argparse.Namespace], DataFrame | None]

# Job name -> (job class, streaming input tables, static input tables).
STREAMS = {
    "event_intake": (streaming.EventIntakeStream, [INCOMING[EVENTS]], [PLAYERS]),
    "daily_kpis": (streaming.DailyKpiStream, [SESSIONS, EVENTS], []),
    "spend_alerts": (streaming.SpendAlertStream, [EVENTS], []),
    "user_milestones": (streaming.MilestoneStream, [SESSIONS, EVENTS], [PLAYERS]),
    "activity_spells": (streaming.ActivitySpellStream, [SESSIONS], []),
    "ab_monitor": (streaming.AbMonitorStream, [EVENTS], [ASSIGNMENTS]),
}


def _list_plans(_: argparse.Namespace) -> None:
    """List the plans that `run` accepts."""
    for name, plan in sorted(discover_plans().items()):
        print(f"{name:28} {inspect.getdoc(plan).splitlines()[0]}")


def _run_plan(arguments: argparse.Namespace) -> DataFrame:
    """Run an analysis, model or job on the tables at a location."""
    plan = discover_plans()[arguments.plan]
    options = {
        name: value
        for name in ("output", "as_of", "iterations")
        if (value := getattr(arguments, name))
    }
    if unknown := options.keys() - inspect.signature(plan).parameters.keys():
        raise SystemExit(
            f"{arguments.plan} does not take: {', '.join(sorted(unknown))}"
        )
    return plan(build_session(arguments.master), arguments.location, **options)


def _run_sql(arguments: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL query over the four stored tables."""
    spark = build_session(arguments.master)
    Dataset(spark, arguments.location).create_views()
    return spark.sql(arguments.query)


def _load_exports(arguments: argparse.Namespace) -> DataFrame:
    """Load CSV exports into typed, constraint-checked tables."""
    spark = build_session(arguments.master)
    if arguments.quarantine:
        return loading.load_with_quarantine(
            CsvExports.from_folder(spark, arguments.source), arguments.destination
        )
    if arguments.kpis:
        return loading.csv_to_daily_kpis(spark, arguments.source, arguments.destination)
    return loading.load_dataset(
        spark, arguments.source, arguments.destination, resume=arguments.resume
    )


def _create_warehouse(arguments: argparse.Namespace) -> None:
    """Copy the stored tables to a folder that the merge jobs can change and the analyses can read."""
    merging.Warehouse(
        Dataset(build_session(arguments.master), arguments.location), arguments.folder
    ).dataset()


def _export_to_database(arguments: argparse.Namespace) -> None:
    """Load the four tables into the configured database, each whole or not at all; rerun it after a stop."""
    spark = build_session(arguments.master)
    transfer.export_dataset(
        Dataset(spark, arguments.location),
        Database.from_configuration(spark),
        arguments.name,
    )


def _import_from_database(arguments: argparse.Namespace) -> None:
    """Copy the four tables from the configured database to a location."""
    transfer.import_dataset(
        Database.from_configuration(build_session(arguments.master)), arguments.location
    )


def _run_stream(arguments: argparse.Namespace) -> DataFrame:
    """Keep a table current from the Parquet files that arrive in <inbox>/<table name>."""
    spark = build_session(arguments.master)
    job_class, streaming_tables, static_tables = STREAMS[arguments.job]
    job = job_class(spark, arguments.destination, arguments.interval)
    streams = [
        streaming.read_stream(spark, f"{arguments.inbox}/{table.name}", table)
        for table in streaming_tables
    ]
    job.start(
        *streams, *map(Dataset(spark, arguments.location).table, static_tables)
    ).awaitTermination()
    return job.result()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playtally", description="Product analytics for online games on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, if the launcher does not set one"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows of the result to print"
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new folder as Parquet",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, action: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _list_plans)

    run = add_command("run", _run_plan)
    run.add_argument("plan", choices=sorted(discover_plans()), metavar="plan")
    run.add_argument("location")
    run.add_argument("--output", help="where a job keeps its tables")
    run.add_argument(
        "--as-of", type=date.fromisoformat, help="the date that RFM scores refer to"
    )
    run.add_argument(
        "--iterations",
        type=int,
        help="resamples for a bootstrap interval, such as 5000",
    )

    sql = add_command("sql", _run_sql)
    sql.add_argument("location")
    sql.add_argument("query")

    load = add_command("load", _load_exports)
    load.add_argument("source")
    load.add_argument("destination")
    mode = load.add_mutually_exclusive_group()
    mode.add_argument(
        "--resume", action="store_true", help="finish a load that was stopped"
    )
    mode.add_argument(
        "--quarantine",
        action="store_true",
        help="set faulty lines aside instead of failing files",
    )
    mode.add_argument(
        "--kpis",
        action="store_true",
        help="load only sound exports and publish their daily KPIs",
    )

    warehouse = add_command("warehouse", _create_warehouse)
    warehouse.add_argument("location")
    warehouse.add_argument("folder")

    export = add_command("to-database", _export_to_database)
    export.add_argument("location")
    export.add_argument(
        "--name", default=transfer.FIRST_LOAD, help="tells this load from earlier ones"
    )

    add_command("from-database", _import_from_database).add_argument("location")

    stream = add_command("stream", _run_stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("inbox")
    stream.add_argument("destination")
    stream.add_argument(
        "--location", help="where the static tables are, for the jobs that need one"
    )
    stream.add_argument(
        "--interval", help="keep running, with a batch this often, such as '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then print or save its result if it has one."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    result = arguments.action(arguments)
    if result is None:
        return
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.show, truncate=40)
