"""The command line: fetch answers, run jobs, streams and queries, and look at stored tables."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from atrium.files.category_tables import query_with_categories, read_category
from atrium.files.drop_ingest import LOOKBACK_DAYS
from atrium.files.mailing_lists import STREAMS as LIST_STREAMS
from atrium.functions.times import local_now
from atrium.plans.fetching import DAYS_BACK, FetchRun
from atrium.plans.loads import JOBS, Setup, run_loads
from atrium.plans.streams import STREAMS, open_stream
from atrium.session import build_session
from atrium.sinks import upkeep
from atrium.sinks.warehouse import Warehouse
from atrium.sources.folder_stream import FILES_PER_BATCH
from atrium.sources.jdbc import DatabaseSource
from atrium.sources.services import configured_service
from atrium.sources.tables import read_tables
from atrium.streaming.drops import drop_folder
from atrium.vehicles.tables import PLATES
from atrium.vehicles.work_queue import get_next_batch

QUERY_PACKAGES = (
    "files",
    "vehicles",
    "parking",
    "footfall",
    "weather",
    "stores",
    "quality",
    "streaming",
    "plans",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = (
        importlib.import_module(f"atrium.{package}.queries")
        for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("atrium").setLevel(logging.INFO)
    return args.command(args) or 0


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _run(args: argparse.Namespace) -> int:
    databases = json.loads(args.databases.read_text("utf-8")) if args.databases else {}
    config = Setup(
        Warehouse(_get_spark_session(), args.warehouse),
        args.data,
        files_folder=args.files,
        files_inventory=args.inventory,
        databases={
            name: DatabaseSource(**settings) for name, settings in databases.items()
        },
        fetched=args.fetched,
        fetch_runs=args.fetch_runs,
        list_streams=args.list_streams,
        look_back_days=args.look_back_days,
        categories=args.categories,
        reads_since=args.reads_since,
        batch_size=args.batch_size,
        mall_codes=args.malls,
        organization_id=args.organization_id,
        payload_folder=args.payloads,
        report_sql=args.sql and args.sql.read_text("utf-8"),
    )
    summary_df = run_loads(
        config, {job: [args.at or JOBS[job].now()] for job in args.jobs}
    )
    summary_df.show(truncate=False, vertical=True)
    return (
        0
        if summary_df.filter("status = 'failed' OR size(failed_parts) > 0").isEmpty()
        else 1
    )


def _fetch(args: argparse.Namespace) -> int:
    warehouse = Warehouse(_get_spark_session(), args.warehouse)
    service_configs = json.loads(args.services.read_text("utf-8"))
    services = {
        endpoint: configured_service(**config)
        for endpoint, config in service_configs.items()
    }
    malls_df, catalog_df = read_tables(
        warehouse.spark, args.data, "malls", "price_catalog"
    )
    queue_df = warehouse.read(PLATES)
    if args.batch_size:
        queue_df = get_next_batch(queue_df, PLATES.key, args.batch_size)
    fetch_run = FetchRun(warehouse, services, args.at or local_now(), args.days_back)
    return 1 if fetch_run.everything(malls_df, queue_df, catalog_df).failures else 0


def _stream(args: argparse.Namespace) -> None:
    warehouse = Warehouse(_get_spark_session(), args.warehouse)
    open_stream(args.name, warehouse, args.data, args.files_per_batch).run(
        warehouse, args.every
    )


def _watch(args: argparse.Namespace) -> None:
    warehouse = Warehouse(_get_spark_session(), args.warehouse)
    quiet_period = timedelta(seconds=args.quiet_seconds)
    job = drop_folder(
        warehouse, args.folder, args.files_per_batch, quiet_period, args.inventory
    )
    job.run(warehouse, args.every)


def _query(args: argparse.Namespace) -> None:
    queries = discover_queries()
    if args.name is None:
        print(
            *(f"{name}: {query.__doc__}" for name, query in queries.items()), sep="\n"
        )
    elif args.output:
        queries[args.name](_get_spark_session(), args.data).write.parquet(args.output)
    else:
        queries[args.name](_get_spark_session(), args.data).show()


def _show(args: argparse.Namespace) -> None:
    warehouse = Warehouse(_get_spark_session(), args.warehouse)
    if args.table in warehouse.table_names():
        warehouse.read(args.table).show()
    elif args.table:
        read_category(warehouse, args.table).show()
    elif name := args.describe:
        upkeep.build_data_dictionary(warehouse, {name: name}).show(
            len(warehouse.read(name).columns), truncate=False
        )
    elif args.sql:
        query_with_categories(warehouse, args.sql).show()
    elif args.keys:
        upkeep.audit_keys(warehouse).show(len(warehouse.table_names()), truncate=False)
    else:
        print(
            *(
                upkeep.find_unused_paths(warehouse)
                if args.unused
                else warehouse.table_names()
            ),
            sep="\n",
        )


def _compact(args: argparse.Namespace) -> None:
    print(*upkeep.compact(Warehouse(_get_spark_session(), args.warehouse)), sep="\n")


def _build_parser() -> argparse.ArgumentParser:
    data = argparse.ArgumentParser(add_help=False)
    warehouse = argparse.ArgumentParser(add_help=False)
    data.add_argument("--data", default=".", help="folder of the raw tables")
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    parser = argparse.ArgumentParser(prog="atrium", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    run = subparsers.add_parser("run", parents=[data, warehouse], help="run batch jobs")
    run.set_defaults(command=_run)
    run.add_argument(
        "jobs", nargs="+", choices=JOBS, metavar="JOB", help=", ".join(JOBS)
    )
    run.add_argument(
        "--at", type=datetime.fromisoformat, help="the run time; by default now"
    )
    run.add_argument(
        "--files",
        help="folder with lists/ and drop/, in place of the table landed_files",
    )
    run.add_argument(
        "--inventory",
        help="Parquet inventory report of the store, read in place of listing --files",
    )
    run.add_argument(
        "--databases",
        type=Path,
        help="JSON file of parking databases, in place of gate_reads",
    )
    run.add_argument(
        "--fetched",
        action="store_true",
        help="load the answers that the fetch command has landed",
    )
    run.add_argument(
        "--fetch-runs",
        type=datetime.fromisoformat,
        nargs="+",
        help="load only these runs' answers",
    )
    run.add_argument(
        "--list-streams", nargs="+", choices=LIST_STREAMS, default=LIST_STREAMS
    )
    run.add_argument(
        "--look-back-days",
        type=int,
        default=LOOKBACK_DAYS,
        help="how old a dropped file may be",
    )
    run.add_argument(
        "--categories",
        nargs="+",
        help="categories to rebuild; by default those that are outdated",
    )
    run.add_argument(
        "--reads-since",
        type=datetime.fromisoformat,
        help="take only gate reads received from then on",
    )
    run.add_argument(
        "--batch-size",
        type=int,
        help="items per queue cycle; by default all that are pending",
    )
    run.add_argument(
        "--malls", nargs="+", help="mall codes to report; by default all listed ones"
    )
    run.add_argument(
        "--organization-id", type=int, default=1, help="written into the JSON export"
    )
    run.add_argument(
        "--payloads", help="folder for the JSON payloads; by default in the warehouse"
    )
    run.add_argument(
        "--sql",
        type=Path,
        help="file with a query to export in place of the store report",
    )

    fetch = subparsers.add_parser(
        "fetch",
        parents=[data, warehouse],
        help="ask the services and land their answers",
    )
    fetch.set_defaults(command=_fetch)
    fetch.add_argument(
        "services", type=Path, help="JSON file with the URL and limits of each endpoint"
    )
    fetch.add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="the run time; give an earlier one to resume it",
    )
    fetch.add_argument(
        "--days-back",
        type=int,
        default=DAYS_BACK,
        help="days before yesterday to count again",
    )
    fetch.add_argument(
        "--batch-size",
        type=int,
        help="plates to ask about; by default all that are pending",
    )

    stream = subparsers.add_parser(
        "stream", parents=[data, warehouse], help="run a stream"
    )
    stream.set_defaults(command=_stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; by default catch up",
    )
    stream.add_argument("--files-per-batch", type=int)

    watch = subparsers.add_parser(
        "watch", parents=[warehouse], help="load the CSV files that appear in a folder"
    )
    watch.set_defaults(command=_watch)
    watch.add_argument("folder")
    watch.add_argument(
        "--every",
        help="keep looking at this interval, such as '1 minute'; by default catch up",
    )
    watch.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    watch.add_argument(
        "--quiet-seconds",
        type=int,
        default=0,
        help="how long a file must have been left alone",
    )
    watch.add_argument(
        "--inventory",
        help="path or glob of the store's inventory reports, read in place of listing",
    )

    query = subparsers.add_parser(
        "query", parents=[data], help="run a ready-made query, or list them"
    )
    query.set_defaults(command=_query)
    query.add_argument("name", nargs="?", choices=discover_queries(), metavar="NAME")
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet; by default its first rows are shown",
    )

    show = subparsers.add_parser(
        "show", parents=[warehouse], help="show a stored table, or list them"
    )
    show.set_defaults(command=_show)
    mode_group = show.add_mutually_exclusive_group()
    mode_group.add_argument("table", nargs="?")
    mode_group.add_argument(
        "--sql", help="show the result of a query over the stored tables"
    )
    mode_group.add_argument(
        "--describe", metavar="TABLE", help="show a table's columns and what they mean"
    )
    mode_group.add_argument(
        "--keys", action="store_true", help="check the stored tables' keys"
    )
    mode_group.add_argument(
        "--unused",
        action="store_true",
        help="list what superseded versions have left behind",
    )

    compact = subparsers.add_parser(
        "compact", parents=[warehouse], help="gather tables that appends have scattered"
    )
    compact.set_defaults(command=_compact)
    return parser
