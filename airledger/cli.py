"""Ingest, archive, repair and audit air-quality telemetry.

Input tables are read from --data. Jobs keep their tables, archives and state under --target.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from airledger.commands import ENDPOINTS, STREAM_JOBS, Deployment
from airledger.jobs.service import utc_now
from airledger.plans.index import get_all_plans
from airledger.session import build_session
from airledger.sources.remote import RemoteService


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


_OPTIONS = {
    "--data": dict(required=True, help="folder with one NAME.parquet per input table"),
    "--target": dict(required=True, help="folder for the job's tables and state"),
    "--now": dict(type=_instant, help="ISO time to use instead of the clock"),
    "--rows": dict(type=int, default=20, help="rows of the result to print"),
    "--output": dict(help="new folder to write the whole result to, as Parquet"),
    "--once": dict(action="store_true", help="run one poll and stop"),
    "--legacy": dict(
        action="store_true", help="older slot order, 24-hour windows and a single write"
    ),
    "--all-sessions": dict(
        action="store_true", help="every owned session of the year, not only the first"
    ),
    "--windows-per-write": dict(
        type=int, help="store a long backfill after every so many 12-hour windows"
    ),
    "--urls": dict(
        nargs=3,
        metavar=ENDPOINTS,
        help="URL templates, to fetch from the service instead of --data",
    ),
    "--connections": dict(
        type=int,
        default=RemoteService.connections,
        help="clients that ask the service at once",
    ),
    "--pause-seconds": dict(
        type=float,
        default=RemoteService.pause_seconds,
        help="each client's pause per request",
    ),
    "--reclaim": dict(
        action="store_true",
        help="free replaced rows after each poll; readers must be done by then",
    ),
    "--keep-versions": dict(
        type=int, default=1, help="latest versions whose folders count as used"
    ),
    "--snapshot": dict(
        required=True,
        help="Parquet table with sensor_id, measured_at and the five metrics",
    ),
    "--keys": dict(
        nargs="+",
        action="extend",
        help="node keys; write --keys=KEY for one that starts with a hyphen",
    ),
    "--exports": dict(required=True, help="folder of ID.json backups of the node tree"),
    "--into": dict(required=True, help="new folder for the files"),
    "--jdbc-url": dict(
        required=True, help="address of a database that the executors can reach"
    ),
    "--files-per-batch": dict(
        type=int, help="work off a backlog in batches of so many input files"
    ),
    "name": dict(choices=STREAM_JOBS),
}
_COMMON_OPTIONS = ("--data", "--now", "--rows", "--output")
_API_OPTIONS = ("--urls", "--connections", "--pause-seconds")
_FETCH_OPTIONS = ("--once", "--windows-per-write", *_API_OPTIONS)
_JOB_OPTIONS = {
    Deployment.import_tables: (),
    Deployment.service: (*_FETCH_OPTIONS, "--legacy"),
    Deployment.sync_nodes: ("--once", "--files-per-batch"),
    Deployment.sync_stations: (*_FETCH_OPTIONS, "--legacy", "--reclaim"),
    Deployment.sync_archive: (*_FETCH_OPTIONS, "--all-sessions"),
    Deployment.stream: ("name", "--once", "--files-per-batch"),
    Deployment.bootstrap_cursor: (),
    Deployment.replay_nodes: ("--keys",),
    Deployment.restore_readings: ("--exports",),
    Deployment.load_responses: (),
    Deployment.refetch: _API_OPTIONS,
    Deployment.restore_stations: (),
    Deployment.archive_embedded: (),
    Deployment.compact_archive: ("--into",),
    Deployment.recover_late: (),
    Deployment.repair: (),
    Deployment.repair_coordinates: (),
    Deployment.load_database: ("--jdbc-url",),
    Deployment.sync_nodes_database: ("--jdbc-url", "--once"),
    Deployment.apply_snapshot: ("--snapshot",),
    Deployment.export: (),
    Deployment.truncate: (),
    Deployment.rebuild: (),
    Deployment.unused_folders: ("--keep-versions",),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airledger", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(
        name: str, description: str, flags: Sequence[str]
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for flag in flags:
            command.add_argument(flag, **_OPTIONS[flag])
        return command

    add("list", "List the ready-made plans.", ())
    run = add("run", "Run a plan. Jobs work on scratch copies.", _COMMON_OPTIONS)
    run.add_argument("plan", choices=get_all_plans(), metavar="PLAN")
    for job, flags in _JOB_OPTIONS.items():
        add(
            job.__name__.replace("_", "-"),
            job.__doc__,
            (*_COMMON_OPTIONS, "--target", *flags),
        ).set_defaults(job=job)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and print its result or write it to ``--output``."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, plan in get_all_plans().items():
            print(f"{name:31} {plan.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airledger").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if options.command == "run":
        plan = get_all_plans()[options.plan]
        clock = (
            {"now": options.now or utc_now()}
            if "now" in inspect.signature(plan).parameters
            else {}
        )
        result = plan(spark, options.data, **clock)
    else:
        result = options.job(Deployment(spark, options))

    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.rows, truncate=False)
