"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from geomarts.functions.clock import utc_instant
from geomarts.incremental import deliveries, messages, users, zones
from geomarts.jobs import compaction, directory, erasure, loading, marts, refresh
from geomarts.operators.homes import HOME_STREAK_DAYS
from geomarts.operators.recommendations import RADIUS_KM
from geomarts.plans.catalog import discover_plans
from geomarts.session import job_session
from geomarts.sources.lake import Lake
from geomarts.sources.marts import write_mart
from geomarts.sources.versioned import VersionedTables
from geomarts.streaming import conversations, intake
from geomarts.streaming import marts as streaming_marts
from geomarts.streaming.runtime import Stream

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], object]

STREAMS = {
    "late-events": intake.start_late_intake,
    "message-sessions": conversations.start_message_sessions,
    "message-replies": conversations.start_message_replies,
}
STREAMS_WITH_CITIES = {
    "closest-city": streaming_marts.start_closest_city,
    "user-last-city": streaming_marts.start_user_last_city,
    "home-city": streaming_marts.start_home_city,
    "geo-zones": streaming_marts.start_geo_zones,
    "friend-recommend": streaming_marts.start_friend_recommend,
    "city-windows": conversations.start_city_windows,
}

_DATE_OPTION = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}
OPTIONS = {
    "--root": {"required": True, "help": "the lake's root folder"},
    "--events": {"help": "the event layer (default: ROOT/events)"},
    "--cities": {"help": "the city directory (default: ROOT/cities)"},
    "--output": {
        "help": "where the result goes (for a mart, default: ROOT/analytics/NAME)"
    },
    "--start": {
        **_DATE_OPTION,
        "help": "the first day to read (default: the earliest)",
    },
    "--end": {**_DATE_OPTION, "help": "the last day to read (default: the latest)"},
    "--day": {**_DATE_OPTION, "required": True, "help": "the day that the run is for"},
    "--zone-days": {
        "type": int,
        "default": refresh.ZONE_INTERVAL_DAYS,
        "help": "zone interval",
    },
    "--file-bytes": {
        "type": int,
        "default": compaction.TARGET_FILE_BYTES,
        "help": "target size",
    },
    "--accounts": {"required": True, "help": "a Parquet table with the column user_id"},
    "--as-of": {
        "type": dt.datetime.fromisoformat,
        "help": "the run's UTC instant (default: now)",
    },
    "--streak-days": {
        "type": int,
        "default": HOME_STREAK_DAYS,
        "help": "days that make a home",
    },
    "--radius-km": {
        "type": float,
        "default": RADIUS_KM,
        "help": "how near neighbours must be",
    },
    "--raw": {"required": True, "help": "the raw input"},
    "--delivery": {"required": True, "help": "a Parquet table of late events"},
    "--late": {
        "help": "a Parquet table of late events that are not among the days read"
    },
    "--borders": {"required": True, "help": "a Parquet table of time-zone outlines"},
    "--tables": {
        "required": True,
        "help": "the root of an incremental or streaming job's tables",
    },
    "--table": {"required": True, "help": "the name of one of those tables"},
    "--to": {"required": True, "help": "the folder to replace"},
    "--quarantine": {
        "required": True,
        "help": "the folder to replace with the rejected rows",
    },
    "--fraction": {
        "type": float,
        "default": 0.1,
        "help": "the share of each city's users",
    },
    "--seed": {"type": int, "default": 0, "help": "the same seed draws the same users"},
    "--inbox": {"required": True, "help": "the folder into which event files arrive"},
    "--interval": {"help": "such as '5 minutes' (default: work off the inbox and end)"},
    "--files-per-batch": {"type": int, "help": "the most files in one batch"},
    "--data": {"required": True, "help": "an export with one Parquet table per input"},
    "job": {"choices": ["stage-events", *STREAMS, *STREAMS_WITH_CITIES]},
    "name": {
        "choices": list(discover_plans()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}
_LAKE = ("--root", "--events", "--cities")
_RANGE = ("--start", "--end")
_commands: dict[Handler, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand named after it, using its docstring as help text."""

    def register(handler: Handler) -> Handler:
        _commands[handler] = options
        return handler

    return register


def _build_lake(
    spark: SparkSession, args: Arguments, **path_overrides: str | None
) -> Lake:
    paths = {"events": args.events, "cities": args.cities, **path_overrides}
    return Lake(spark, args.root, {name: path for name, path in paths.items() if path})


@_register_command(*_LAKE, *_RANGE, "--streak-days", "--as-of")
def refresh_marts(spark: SparkSession, args: Arguments) -> None:
    """Run the daily refresh of all three marts. Rerun with the same --as-of to resume."""
    lake = _build_lake(spark, args)
    run = refresh.DailyRun(
        utc_instant(args.as_of), args.streak_days, args.start, args.end
    )
    refresh.refresh_marts(lake, run)
    refresh.build_run_report(lake, run).show(truncate=False)


@_register_command(*_LAKE, "--raw", "--streak-days", "--as-of")
def raw_to_marts(spark: SparkSession, args: Arguments) -> None:
    """Load raw partitions, quarantine invalid rows, and rebuild the marts from the clean layer."""
    run = refresh.DailyRun(utc_instant(args.as_of), args.streak_days)
    refresh.run_daily_pipeline(_build_lake(spark, args), args.raw, run)


@_register_command(*_LAKE, "--day", "--zone-days", "--streak-days")
def publish_marts(spark: SparkSession, args: Arguments) -> None:
    """Publish the daily marts, and the zone mart too if it is --zone-days old."""
    refresh.publish_marts(
        _build_lake(spark, args), args.day, args.zone_days, args.streak_days
    )


@_register_command(*_LAKE, *_RANGE, "--streak-days", "--output")
def user_activity(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the user mart, the geocoded messages and users' latest cities."""
    lake = _build_lake(spark, args, user_activity=args.output)
    marts.run_user_activity(lake, args.streak_days, args.start, args.end)


@_register_command(*_LAKE, *_RANGE, "--output")
def geo_zones(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the zone mart and the flattened events. Runs after user-activity."""
    marts.run_geo_zones(
        _build_lake(spark, args, geo_zones=args.output), args.start, args.end
    )


@_register_command(*_LAKE, "--as-of", "--radius-km", "--output")
def friend_recommend(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the recommendation mart. Runs after geo-zones."""
    lake = _build_lake(spark, args, friend_recommend=args.output)
    marts.build_friend_recommend(lake, args.as_of, args.radius_km)


@_register_command(*_LAKE, *_RANGE, "--raw")
def stage_events(spark: SparkSession, args: Arguments) -> None:
    """Load raw date partitions into the event layer, overwriting only those partitions."""
    loading.stage_events(
        spark, args.raw, _build_lake(spark, args).events_path, args.start, args.end
    )


@_register_command(*_LAKE, "--delivery")
def merge_late(spark: SparkSession, args: Arguments) -> None:
    """Merge late-arriving rows into the event layer's date partitions without duplicating them."""
    loading.merge_late_events(
        spark.read.parquet(args.delivery), _build_lake(spark, args).events_path
    )


@_register_command(*_LAKE, *_RANGE, "--file-bytes")
def compact_lake(spark: SparkSession, args: Arguments) -> None:
    """Compact small files in the event layer's date partitions without changing the data."""
    events_path = _build_lake(spark, args).events_path
    compaction.compact_partitions(
        spark, events_path, args.file_bytes, args.start, args.end
    )


@_register_command(*_LAKE, "--accounts", "--streak-days", "--as-of")
def erase_accounts(spark: SparkSession, args: Arguments) -> None:
    """Erase accounts from the event layer, and rebuild the marts without them."""
    run = refresh.DailyRun(utc_instant(args.as_of), args.streak_days)
    erasure.erase_accounts(
        _build_lake(spark, args), spark.read.parquet(args.accounts), run
    )


@_register_command(*_LAKE, *_RANGE, "--to", "--quarantine")
def validate(spark: SparkSession, args: Arguments) -> None:
    """Split the events into a clean table and a quarantine table."""
    events = marts.load_events(_build_lake(spark, args), args.start, args.end)
    report = loading.validate_events(events, args.to, args.quarantine)
    report.groupBy("verdict").sum("row_count").show()


@_register_command(*_LAKE, "--to", "--fraction", "--seed")
def sample_users(spark: SparkSession, args: Arguments) -> None:
    """Write sampled users' full histories as a small event layer. Runs after user-activity."""
    lake = _build_lake(spark, args)
    events = marts.load_events(lake)
    latest_locations = lake.read("user_last_city")
    loading.sample_users(events, latest_locations, args.to, args.fraction, args.seed)


@_register_command(*_LAKE, "--raw", "--borders")
def build_cities(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the city directory from a raw semicolon-delimited file."""
    borders = spark.read.parquet(args.borders)
    directory.build_city_directory(
        args.raw, borders, _build_lake(spark, args).cities_path
    )


@_register_command(*_LAKE)
def restate_cities(spark: SparkSession, args: Arguments) -> None:
    """Re-geocode stored messages with the current city directory and show the top reassignments."""
    lake = _build_lake(spark, args)
    reassignments = directory.restate_messages(lake, marts.load_cities(lake))
    reassignments.filter("NOT old_city <=> new_city").sort(
        "messages", ascending=False
    ).show(truncate=False)


@_register_command(*_LAKE, "--tables", "--day", "--streak-days")
def add_day(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update the user mart through --day, backfilling any missing earlier days."""
    tables = VersionedTables(spark, args.tables)
    users.add_days(tables, _build_lake(spark, args), None, args.day, args.streak_days)


def _run_incremental_load(
    spark: SparkSession, args: Arguments, merge_fn: deliveries.MergeFunction
) -> VersionedTables:
    tables = VersionedTables(spark, args.tables)
    late_events = spark.read.parquet(args.late) if args.late else None
    deliveries.ingest_new_batches(
        tables, _build_lake(spark, args), merge_fn, args.start, args.end, late_events
    )
    return tables


@_register_command(*_LAKE, *_RANGE, "--late", "--tables")
def upsert_messages(spark: SparkSession, args: Arguments) -> None:
    """Upsert new partitions or late events into the geocoded messages and users' latest cities."""
    _run_incremental_load(spark, args, messages.fold_last_city)


@_register_command(*_LAKE, *_RANGE, "--late", "--tables", "--output")
def refresh_zones(spark: SparkSession, args: Arguments) -> None:
    """Merge new partitions or late events into the zone mart; publish it beside the daily marts."""
    tables = _run_incremental_load(spark, args, zones.fold_zone_mart)
    _build_lake(spark, args, geo_zones=args.output).write(
        zones.MART, tables.read(zones.MART)
    )


@_register_command(
    "job", *_LAKE, "--inbox", "--tables", "--interval", "--files-per-batch"
)
def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job."""
    config = Stream(spark, args.inbox, args.tables, args.interval, args.files_per_batch)
    if args.job in STREAMS:
        query = STREAMS[args.job](config)
    elif args.job in STREAMS_WITH_CITIES:
        query = STREAMS_WITH_CITIES[args.job](
            config, marts.load_cities(_build_lake(spark, args))
        )
    else:
        query = intake.start_staging(config, _build_lake(spark, args).events_path)
    query.awaitTermination()


@_register_command("--tables", "--table", "--to")
def export_table(spark: SparkSession, args: Arguments) -> None:
    """Export an incremental or streaming job's table as plain Parquet for other tools."""
    write_mart(VersionedTables(spark, args.tables).read(args.table), args.to)


@_register_command("--tables")
def list_superseded(spark: SparkSession, args: Arguments) -> None:
    """Print the directories that a job's tables no longer use, for storage retention tooling."""
    for path in VersionedTables(spark, args.tables).superseded():
        print(path)


@_register_command("name", "--data", "--output")
def plan(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined plan on an export, and write or show its result."""
    result = discover_plans()[args.name](spark, args.data)
    if args.output:
        write_mart(result, args.output)
    else:
        result.show()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    parser = argparse.ArgumentParser("geomarts", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, options in _commands.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("geomarts").setLevel(logging.INFO)
    args.handler(job_session(f"geomarts {args.command}"), args)
