"""The command line: `python -m velolake <job> <data folder> [options]`."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from velolake.functions.times import TimeRange
from velolake.jobs import discover_jobs
from velolake.plans.compaction import compact
from velolake.plans.continuity import overall_health
from velolake.plans.dashboards import follow_dashboard
from velolake.plans.retention import expire
from velolake.session import build_session
from velolake.settings import POLL_INTERVAL_S, LoadSettings
from velolake.streaming import collector, log_shipping, rollups
from velolake.streaming.runner import read_inbox

# The continuous jobs, and the table whose rows each one expects in its inbox, or in each of two.
STREAMS = {
    "ingest": (collector.start_ingest, "live_polls"),
    "all_feeds": (collector.start_all_feeds, "live_polls", "meta_feeds"),
    "movements": (collector.start_movements, "bike_status"),
    "gaps": (collector.start_gaps, "snapshots"),
    "trip_rollup": (rollups.start_trip_rollup, "bike_movement"),
    "active_bikes": (rollups.start_active_bikes, "bike_status"),
    "station_hotspots": (rollups.start_station_hotspots, "bike_status"),
    "log_events": (log_shipping.start_log_events, "log_lines"),
}

_TIME_OPTION = {"type": datetime.fromisoformat, "metavar": "TIME"}
_BOOLEAN_OPTION = {"action": argparse.BooleanOptionalAction, "default": True}
_OPTIONS = {
    "output": {
        "help": "the warehouse to write to; the data folder itself unless named"
    },
    "as_of": {**_TIME_OPTION, "help": "the instant to report on; now unless named"},
    "start": {**_TIME_OPTION, "help": "the first instant to include"},
    "end": {**_TIME_OPTION, "help": "the last instant to include"},
    "split": {
        **_TIME_OPTION,
        "required": True,
        "help": "learn from before this time and predict from it on",
    },
    "poll_interval_s": {
        "type": int,
        "default": POLL_INTERVAL_S,
        "help": "seconds between polls",
    },
    "min_distance_m": {"type": float, "help": "the shortest shift that counts"},
    "min_absence_s": {
        "type": int,
        "help": "seconds off the feed after which a bike is missing",
    },
    "store_raw_json": {**_BOOLEAN_OPTION, "help": "archive each poll's payload"},
    "zones": {**_BOOLEAN_OPTION, "help": "load the zone documents"},
    "vehicle_types": {**_BOOLEAN_OPTION, "help": "load the vehicle-type descriptions"},
    "time_zone": {"help": "the zone whose clock hours to use instead of UTC"},
    "text": {"default": "", "help": "the text to search for; every line unless named"},
    "every_s": {
        "type": float,
        "help": "keep running, with this many seconds between batches",
    },
    "compact_every": {
        "type": int,
        "metavar": "BATCHES",
        "help": "merge the small files after this many batches",
    },
    "last_hours": {
        "type": int,
        "help": "show only this many hours before each refresh",
    },
    "refreshes": {"type": int, "help": "stop after this many"},
    "retention_hours": {
        "type": int,
        "help": "how long rows are kept; 14 days unless named",
    },
    "file_bytes": {"type": int, "help": "the size of the files to aim for"},
    "lateness": {
        "help": "ignore rows later than this, such as '7 days', so that state stays bounded"
    },
}
_COMPOUND_OPTIONS = {
    "during": ("start", "end"),
    "settings": ("poll_interval_s", "min_distance_m", "store_raw_json"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("velolake").setLevel(logging.INFO)
    return args.run(SparkSession.getActiveSession() or build_session(), args)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> int:
    result: DataFrame = args.function(spark, **_command_kwargs(args))
    if args.save:
        result.write.format(args.format).option("header", True).save(args.save)
    else:
        result.show(args.show, truncate=False)
    return 0


def _run_health(spark: SparkSession, args: argparse.Namespace) -> int:
    verdict = overall_health(spark, **_command_kwargs(args))
    print(json.dumps(verdict))
    return 0 if verdict["status"] == "ok" else 1


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> int:
    inboxes = zip(args.inbox, args.tables)
    streams = [
        read_inbox(spark, *inbox, args.max_files, args.inbox_format, args.archive)
        for inbox in inboxes
    ]
    args.function(*streams, **_command_kwargs(args)).awaitTermination()
    return 0


def _run_upkeep(spark: SparkSession, args: argparse.Namespace) -> int:
    args.function(spark, **_command_kwargs(args))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "velolake",
        description="Times are ISO 8601, and UTC unless they name an offset.",
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def command(
        name: str, function: Callable, run: Callable, **defaults: object
    ) -> argparse.ArgumentParser:
        """A command with an option for each of the function's parameters."""
        about = inspect.getdoc(function)
        options = commands.add_parser(
            name, help=about.splitlines()[0], description=about
        )
        options.add_argument(
            "data_dir", help="a warehouse, or a folder of <table>.parquet"
        )
        for parameter in inspect.signature(function).parameters:
            for option in _COMPOUND_OPTIONS.get(parameter, [parameter]):
                if option in _OPTIONS:
                    options.add_argument(
                        f"--{option.replace('_', '-')}", **_OPTIONS[option]
                    )
        options.set_defaults(function=function, run=run, **defaults)
        return options

    command("health", overall_health, _run_health)
    for upkeep in (compact, expire, follow_dashboard):
        command(upkeep.__name__, upkeep, _run_upkeep)
    for name, (start, *tables) in STREAMS.items():
        options = command(f"follow_{name}", start, _run_stream, tables=tables)
        about = "the folder in which each table's files land"
        options.add_argument(
            "--inbox",
            required=True,
            nargs=len(tables),
            metavar=tuple(tables),
            help=about,
        )
        options.add_argument(
            "--inbox-format", choices=("parquet", "json"), default="parquet"
        )
        options.add_argument(
            "--archive",
            metavar="FOLDER",
            help="move loaded files here, to keep the inbox short",
        )
        options.add_argument(
            "--max-files", type=int, help="the most files to take into one batch"
        )
    for name, job in discover_jobs().items():
        options = command(name, job, _run_job)
        options.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        options.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to a new folder instead",
        )
        options.add_argument(
            "--format",
            choices=("parquet", "json", "csv"),
            default="parquet",
            help="for --save",
        )
    return parser


def _command_kwargs(args: argparse.Namespace) -> dict:
    """The keyword arguments for the command's function. Options that were left out keep its defaults."""
    given = {name: value for name, value in vars(args).items() if value is not None}
    given = {"output": args.data_dir, "as_of": datetime.now(UTC), **given}
    for name, kind in (("during", TimeRange), ("settings", LoadSettings)):
        given[name] = kind(
            **{part: given[part] for part in _COMPOUND_OPTIONS[name] if part in given}
        )
    return {
        name: given[name]
        for name in inspect.signature(args.function).parameters
        if name in given
    }
