"""Command-line interface: ``python -m creatorloom <command> --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from creatorloom import settings
from creatorloom.catalog import JOBS
from creatorloom.plans.analytics import search_index
from creatorloom.plans.discovery import handle_map
from creatorloom.plans.discovery.roster import PLATFORMS
from creatorloom.plans.operations import dashboard, publish, reconciliation, refresh
from creatorloom.plans.platforms.loading import LoadOptions
from creatorloom.session import build_session
from creatorloom.sources.database import Database
from creatorloom.sources.handle_csv import read_handles
from creatorloom.sources.inputs import ROSTER
from creatorloom.sources.tables import (
    CORE_TABLES,
    HANDLE_MAP,
    INSTAGRAM_POSTS,
    INSTAGRAM_USERS,
)
from creatorloom.sources.warehouse import Warehouse
from creatorloom.streaming import discovery, health, profiles, videos

STREAMS = {
    "creators": discovery.creator_registry,
    "users": profiles.user_upserts,
    "follower-alerts": profiles.follower_alerts,
    "health": health.hourly_health,
    "sessions": health.retry_sessions,
    "uploads": videos.upload_pairing,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("creatorloom").setLevel(logging.INFO)
    if arguments.command is None:
        for name, job in JOBS.items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
    else:
        arguments.command(spark or build_session(arguments.master), arguments)


def _run_discover(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Find creators in search pages, match them across platforms and rebuild the handle map."""
    warehouse = Warehouse(spark, arguments.warehouse)
    handle_map.rebuild(warehouse, **_get_kwargs_for(handle_map.rebuild, arguments))


def _run_load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Upsert the users and posts of roster accounts."""
    warehouse = Warehouse(spark, arguments.warehouse)
    kwargs = _get_kwargs_for(refresh.load_platforms, arguments)
    refresh.load_platforms(
        warehouse, roster=_read_roster(warehouse, arguments), **kwargs
    )


def _run_refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Rebuild the handle map, then load the platforms from it."""
    job = refresh.refresh_all_platforms
    job(spark, **_get_kwargs_for(job, arguments)).show(truncate=False)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a job and preview the result or write it to a new Parquet directory."""
    job = JOBS[arguments.job]
    result_df = job(spark, **_get_kwargs_for(job, arguments))
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=40)


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Update a table continuously as files arrive, or process the backlog once and stop."""
    job_factory = STREAMS[arguments.stream]
    job = job_factory(**_get_kwargs_for(job_factory, arguments))
    warehouse = Warehouse(spark, arguments.warehouse)
    if arguments.every:
        query = job.follow(
            warehouse, arguments.data, arguments.every, arguments.batch_bytes
        )
        query.awaitTermination()
    else:
        job.catch_up(warehouse, arguments.data, bytes_per_batch=arguments.batch_bytes)


def _run_dashboard(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Join loaded accounts to roster creators and publish their monthly metrics."""
    warehouse = Warehouse(spark, arguments.warehouse)
    output = Warehouse(spark, arguments.output or arguments.warehouse)
    dashboard.publish_dashboard(warehouse, ROSTER.read(spark, arguments.data), output)


def _run_reconcile(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Reconcile the roster against the warehouse; fail if any accepted accounts are missing."""
    warehouse = Warehouse(spark, arguments.warehouse)
    written = reconciliation.reconcile(
        warehouse,
        roster=_read_roster(warehouse, arguments),
        output=Warehouse(spark, arguments.output or arguments.warehouse),
        **_get_kwargs_for(reconciliation.reconcile, arguments),
    )
    if written[reconciliation.MISSING_ACCOUNTS.name]:
        raise SystemExit("Some accepted accounts are missing from the warehouse.")


def _index(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Rebuild the search index of the warehouse's Instagram creators."""
    snapshot = Warehouse(spark, arguments.warehouse).snapshot(INSTAGRAM_USERS.area)
    index = Warehouse(spark, arguments.output or arguments.warehouse)
    search_index.build_index(
        index, snapshot.read(INSTAGRAM_USERS), snapshot.read(INSTAGRAM_POSTS)
    )


def _run_search(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Print the creators that best match a search query, using only the index."""
    index = Warehouse(spark, arguments.warehouse)
    for hit in search_index.search(index, arguments.words, arguments.limit).collect():
        print(f"{hit.user_id}\t{hit.score:.3f}\t{' '.join(hit.terms)}")


def _run_publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish the handle map, user and post tables to the database set in the environment."""
    publish.publish_warehouse(Warehouse(spark, arguments.warehouse), _get_database())


def _run_compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Compact each core table into one Parquet directory and print the active directories."""
    warehouse = Warehouse(spark, arguments.warehouse)
    for area in dict.fromkeys(table.area for table in CORE_TABLES):
        with warehouse.transaction(area) as transaction:
            for table in filter(transaction.exists, CORE_TABLES):
                transaction.compact(table)
        for folder in transaction.live_folders():
            print(folder)


def _read_roster(warehouse: Warehouse, arguments: argparse.Namespace) -> DataFrame:
    if arguments.handles_csv:
        handles_df = read_handles(warehouse.spark, arguments.handles_csv)
        return handles_df.selectExpr(
            *(f"handle AS {platform}_username" for platform in PLATFORMS)
        )
    if arguments.roster == "warehouse":
        return warehouse.read(HANDLE_MAP)
    if arguments.roster == "database":
        return _get_database().read(warehouse.spark, HANDLE_MAP)
    return ROSTER.read(warehouse.spark, arguments.data)


def _get_database() -> Database:
    database = Database.from_environment()
    if database is None:
        raise SystemExit("Set CREATORLOOM_JDBC_URL to the database's JDBC URL.")
    return database


def _get_kwargs_for(function: Callable, arguments: argparse.Namespace) -> dict:
    """Map the command-line options to the keyword arguments that ``function`` accepts."""
    hosts = settings.Hosts(
        **{
            host.name: getattr(arguments, f"{host.name}_host")
            for host in fields(settings.Hosts)
        }
    )
    options = LoadOptions(
        recent_days=arguments.recent_days,
        posts_per_response=arguments.posts_per_response,
        tweets_per_response=arguments.tweets_per_response,
        keep_profiles_without_posts=arguments.keep_profiles_without_posts,
        fetched_since=arguments.fetched_since,
        hosts=hosts,
        from_start=arguments.from_start,
    )
    all_kwargs = vars(options) | {
        "data_dir": arguments.data,
        "warehouse_dir": arguments.warehouse,
        "platforms": arguments.platform or PLATFORMS,
        "run_id": arguments.run_id,
        "min_followers": arguments.min_followers,
        "keywords": arguments.keyword,
        "places": arguments.place,
        "archive_dir": arguments.archive,
        "as_of": arguments.as_of,
        "options": options,
    }
    parameters = inspect.signature(function).parameters
    return {name: value for name, value in all_kwargs.items() if name in parameters}


def _parse_iso_datetime(written: str) -> datetime:
    """Parse an ISO 8601 date or datetime, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(written)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--data", required=True, help="folder of the input tables")
    common.add_argument(
        "--platform", action="append", choices=PLATFORMS, help="default: all"
    )
    common.add_argument(
        "--run-id", help="lets a restarted refresh skip its finished stages"
    )
    common.add_argument("--min-followers", type=int, default=settings.MIN_FOLLOWERS)
    common.add_argument("--recent-days", type=int, default=settings.RECENT_DAYS)
    common.add_argument(
        "--posts-per-response", type=int, default=settings.POSTS_PER_RESPONSE
    )
    common.add_argument(
        "--tweets-per-response", type=int, default=settings.TWEETS_PER_RESPONSE
    )
    common.add_argument("--keep-profiles-without-posts", action="store_true")
    period_group = common.add_mutually_exclusive_group()
    period_group.add_argument(
        "--fetched-since",
        type=_parse_iso_datetime,
        help="load all fetches since this time",
    )
    period_group.add_argument(
        "--from-start", action="store_true", help="load all fetches again"
    )
    common.add_argument(
        "--keyword", action="append", help="a keyword to plan searches for"
    )
    common.add_argument("--place", action="append", help="a place to plan searches for")
    common.add_argument("--archive", help="folder of the archive of landed fetches")
    common.add_argument(
        "--as-of",
        type=_parse_iso_datetime,
        help="the time from which retention counts back",
    )
    for host in fields(settings.Hosts):
        common.add_argument(f"--{host.name}-host", default=host.default)

    roster = argparse.ArgumentParser(add_help=False)
    source_group = roster.add_mutually_exclusive_group()
    source_group.add_argument(
        "--roster", choices=("data", "warehouse", "database"), default="data"
    )
    source_group.add_argument(
        "--handles-csv", help="take the accounts from CSV files instead"
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--output", help="default: the warehouse")

    parser = argparse.ArgumentParser(prog="creatorloom")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the jobs that 'run' knows.").set_defaults(
        command=None
    )

    def add_command(name: str, command: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=command.__doc__, parents=parents)
        subparser.add_argument(
            "--warehouse", required=name != "run", help="folder of stored tables"
        )
        subparser.add_argument(
            "--master", help="such as 'local[8]'; not needed with spark-submit"
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("discover", _run_discover, common)
    add_command("load", _run_load, common, roster)
    add_command("refresh", _run_refresh, common)
    run_parser = add_command("run", _run_job, common)
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("--output", help="a new folder for the result")
    stream_parser = add_command("stream", _stream, common)
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help="keep running at an interval such as '1 minute'"
    )
    stream_parser.add_argument(
        "--batch-bytes", type=int, default=settings.STREAM_BATCH_BYTES
    )
    add_command("dashboard", _run_dashboard, common, output)
    add_command("reconcile", _run_reconcile, common, roster, output)
    add_command("index", _index, output)
    search_parser = add_command("search", _run_search)
    search_parser.add_argument("words")
    search_parser.add_argument("--limit", type=int, default=20)
    add_command("publish", _run_publish)
    add_command("compact", _run_compact)
    return parser
