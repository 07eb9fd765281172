"""Command-line interface. Job failures propagate so the scheduler sees a non-zero exit status."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from waymarts.catalog import discover_queries
from waymarts.functions.clock import utc_now
from waymarts.operators.events import EVENT_TYPES
from waymarts.operators.proximity import METRICS
from waymarts.plans.incremental import updates
from waymarts.plans.incremental.friends import FRIEND_MART, update_friend_mart
from waymarts.plans.inputs import MartInputs
from waymarts.plans.marts import jobs
from waymarts.plans.marts.friends import WITHIN_1_KM, ProximityThreshold
from waymarts.plans.marts.refresh import MartRefresh
from waymarts.session import session_builder
from waymarts.sources.events import stream_log
from waymarts.sources.files import require_disjoint_paths
from waymarts.sources.sinks import publish_table
from waymarts.sources.store import Store
from waymarts.streaming import marts as live_marts
from waymarts.streaming.load import zone_load
from waymarts.streaming.timelines import CityChanges, MessageReplies, MessageSessions

_INCREMENTAL_TABLES = {
    "messages": (updates.MESSAGES, updates.merge_messages),
    "user_mart": (updates.USER_MART, updates.update_user_mart),
    "zone_mart": (updates.ZONE_MART, updates.update_zone_mart),
    "friend_mart": (
        FRIEND_MART,
        lambda *args: update_friend_mart(*args, as_of=utc_now()),
    ),
}
_STREAMED_TABLES = {
    "events": live_marts.geocoded_events,
    "current_city": live_marts.current_cities,
    "zone_mart": live_marts.zone_mart,
    "friend_mart": live_marts.friend_mart,
    "zone_load": zone_load,
    "city_changes": lambda log, cities, root: CityChanges(cities).job(log, root),
    "sessions": lambda log, cities, root: MessageSessions(cities).job(log, root),
    "replies": lambda log, cities, root: MessageReplies().job(log, root),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command in its own Spark session."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("waymarts").setLevel(logging.INFO)
    with session_builder(f"waymarts {options.command}").getOrCreate() as spark:
        run(spark, options)


def run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a parsed command and return its output table."""
    result = options.action(spark, options)
    if options.show:
        result.show(options.show, truncate=60)
    return result


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        "waymarts", description="Marts from a log of geolocated events."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, *option_groups: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for add_options in option_groups:
            add_options(subparser)
        subparser.add_argument(
            "--output", required=True, help="the folder to store the result in"
        )
        subparser.add_argument(
            "--show", type=int, metavar="N", help="print N rows of the result"
        )
        return subparser

    refresh = add_command(
        "refresh",
        _run_refresh,
        _add_location_arguments,
        _add_selection_arguments,
        _add_as_of_argument,
    )
    refresh.add_argument(
        "--run-id", help="lets a retry keep the marts that are complete"
    )
    refresh.add_argument(
        "--separate-history",
        action="store_true",
        help="store histories as a table, not as arrays",
    )
    add_command(
        "user-mart", _run_user_mart, _add_location_arguments, _add_selection_arguments
    )
    add_command(
        "current-city",
        _run_current_city,
        _add_location_arguments,
        _add_selection_arguments,
    )
    add_command(
        "zone-mart", _run_zone_mart, _add_location_arguments, _add_selection_arguments
    ).add_argument("--event-types", nargs="+", choices=EVENT_TYPES, default=EVENT_TYPES)
    friends = add_command(
        "friend-mart",
        _run_friend_mart,
        _add_location_arguments,
        _add_selection_arguments,
        _add_as_of_argument,
    )
    friends.add_argument(
        "--positions", help="a table of user_id, lat, lon (default: last message)"
    )
    friends.add_argument("--radius-km", type=float, default=WITHIN_1_KM.radius_km)
    friends.add_argument("--metric", choices=METRICS, default=WITHIN_1_KM.metric)

    deliver = add_command(
        "deliver",
        _run_incremental_update,
        _add_location_arguments,
        _add_selection_arguments,
    )
    deliver.add_argument("table", choices=_INCREMENTAL_TABLES)
    deliver.add_argument(
        "--delivery-id", required=True, help="each id takes effect only once"
    )
    stream = add_command("stream", _run_stream, _add_location_arguments)
    stream.add_argument("table", choices=_STREAMED_TABLES)
    stream.add_argument(
        "--every", help="keep running, e.g. '5 minutes' (default: catch up, stop)"
    )
    stream.add_argument("--files-per-batch", type=int)
    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument("--tables", required=True, help="the folder of input tables")
    return parser


def _add_location_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--events", action="append", required=True, help="the log; may be repeated"
    )
    parser.add_argument(
        "--cities", required=True, help="the city list, as CSV or *.parquet"
    )
    parser.add_argument(
        "--separator", default=",", help="the field separator of the city CSV"
    )
    parser.add_argument("--timezones", help="a Parquet table of city, timezone")
    parser.add_argument(
        "--allowed-cities", nargs="+", metavar="CITY", help="use only these"
    )


def _add_selection_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--first-day", type=date.fromisoformat, help="the first log date to use"
    )
    parser.add_argument(
        "--last-day", type=date.fromisoformat, help="the last log date to use"
    )
    parser.add_argument(
        "--sample", type=float, help="the fraction of users, for a trial run"
    )
    parser.add_argument(
        "--time-field", default="datetime", help="the payload's UTC time"
    )


def _add_as_of_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="UTC stamp (default: now)"
    )


def _build_inputs(options: Namespace) -> MartInputs:
    field_names = {field.name for field in fields(MartInputs)}
    return MartInputs(
        **{name: value for name, value in vars(options).items() if name in field_names}
    )


def _run_refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild the user, zone and friend marts under one root."""
    settings = options.as_of, options.run_id, options.separate_history
    return MartRefresh(_build_inputs(options), options.output, *settings).run(spark)


def _run_user_mart(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild the user mart."""
    return jobs.publish_user_mart(spark, _build_inputs(options), options.output)


def _run_current_city(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild the table of users' latest positions."""
    return jobs.publish_current_cities(spark, _build_inputs(options), options.output)


def _run_zone_mart(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild the zone mart."""
    return jobs.publish_zone_mart(
        spark, _build_inputs(options), options.output, options.event_types
    )


def _run_friend_mart(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild the friend mart."""
    threshold = ProximityThreshold(options.radius_km, options.metric)
    return jobs.publish_friend_mart(
        spark,
        _build_inputs(options),
        options.output,
        options.as_of,
        options.positions,
        threshold,
    )


def _run_incremental_update(spark: SparkSession, options: Namespace) -> DataFrame:
    """Apply a delivery of log rows to the table under a root of its own."""
    table, update_fn = _INCREMENTAL_TABLES[options.table]
    batch, cities = _build_inputs(options).open(spark, options.output)
    store = Store(spark, options.output)
    store.apply(options.delivery_id, lambda update: update_fn(update, batch, cities))
    return store.read(table)


def _run_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Keep the table under a root of its own current as log files arrive."""
    require_disjoint_paths(spark, options.output, _build_inputs(options).locations)
    streams = [
        stream_log(spark, path, options.files_per_batch) for path in options.events
    ]
    log = reduce(DataFrame.unionByName, streams)
    cities = _build_inputs(options).gazetteer(spark)
    job = _STREAMED_TABLES[options.table](log, cities, options.output)
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()
    return job.read()


def _run_query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Store the result of a ready-made query over a folder of tables."""
    require_disjoint_paths(spark, options.output, [options.tables])
    return publish_table(
        discover_queries()[options.name](spark, options.tables), options.output
    )
