"""Streaming aggregations for dashboard tables. By default, late data is never dropped.

Trip aggregates are kept in Spark's state store, one row per hour. Distinct bike counts must track every bike
in every window, so those visits are stored in a table partitioned by day, and each batch reads only the affected data.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from velolake.functions.times import HOUR, MINUTE, period_index, period_start
from velolake.operators.fleet import ACTIVE_WINDOW_S
from velolake.operators.frames import stack, summarize
from velolake.operators.places import stations
from velolake.operators.trips import TRIP_STATS
from velolake.plans import state
from velolake.session import session_options
from velolake.sources.catalog import TABLES
from velolake.sources.scratch import cached
from velolake.sources.warehouse import Warehouse
from velolake.streaming.runner import replay, start_loading

_VISIT_COLUMNS = ("snapshot_id", "fetched_at", "bike_number", "place_uid")
_SLIDE_S = 5 * MINUTE
_HOUR_PARTITIONS = 4


def start_trip_rollup(
    movements: DataFrame,
    output: str,
    lateness: str | None = None,
    every_s: float | None = None,
) -> StreamingQuery:
    """Maintain `hourly_trips`: trip count, mean distance and mean duration per hour.

    `lateness`, such as "7 days", sets a watermark that evicts old hours from the state and drops rows arriving later.
    """

    def upsert(warehouse: Warehouse, updates: DataFrame, receipt: str) -> None:
        with cached(updates):
            existing = state.Stretches.of(updates, "hour_start").read_periods(
                warehouse, "hourly_trips"
            )
            merged = stack(existing.join(updates, "hour_start", "left_anti"), updates)
            warehouse.commit(replace_periods={"hourly_trips": merged}, receipt=receipt)

    stream = (
        movements.withWatermark("end_fetched_at", lateness) if lateness else movements
    )
    hourly_stats = summarize(
        stream.withColumn("window", window("end_fetched_at", "1 hour")),
        ["window"],
        *TRIP_STATS,
    )
    hourly_stats = hourly_stats.selectExpr(
        "window.start AS hour_start", "* EXCEPT (window)"
    )
    # Use few state partitions: each writes a file per batch, and a year has under 9,000 hourly rows.
    with session_options(
        movements.sparkSession, {"spark.sql.shuffle.partitions": str(_HOUR_PARTITIONS)}
    ):
        return start_loading(
            hourly_stats, output, "hourly_trips", upsert, every_s, mode="update"
        )


def start_active_bikes(
    sightings: DataFrame, output: str, every_s: float | None = None
) -> StreamingQuery:
    """Maintain `active_bike_windows`: distinct bike counts over a 15-minute window sliding every 5 minutes."""

    def process_batch(warehouse: Warehouse, batch: DataFrame, receipt: str) -> None:
        slot_expr = f"{period_index('fetched_at', _SLIDE_S)} AS slot"
        slot_counts = summarize(
            batch, [slot_expr, "bike_number"], "count(*) AS sightings"
        )
        window_ends = f"transform(sequence(1, {ACTIVE_WINDOW_S // _SLIDE_S}), n -> timestamp_seconds((slot + n) * {_SLIDE_S}))"
        visits = slot_counts.selectExpr(
            f"explode({window_ends}) AS window_end", "bike_number", "sightings"
        )
        _add_visits(
            warehouse, visits, "active_bike_visits", "active_bike_windows", receipt
        )

    return start_loading(
        sightings.select("fetched_at", "bike_number"),
        output,
        "active_bike_windows",
        process_batch,
        every_s,
    )


def start_station_hotspots(
    sightings: DataFrame, output: str, data_dir: str, every_s: float | None = None
) -> StreamingQuery:
    """Maintain `hourly_hotspots`: sighting and distinct bike counts per place and hour.

    Stations are reloaded from `data_dir` for each batch to set the name and station flag in the updated days.
    Other places are counted too, so no data is lost if a new station arrives late in the places table.
    """

    def add_station_details(hourly_counts: DataFrame) -> DataFrame:
        places = Warehouse(hourly_counts.sparkSession, data_dir).read("places")
        station_lookup = stations(places).selectExpr(
            "place_uid", "name AS place", "spot AS is_station"
        )
        return hourly_counts.join(station_lookup, "place_uid", "left").fillna(
            False, "is_station"
        )

    def process_batch(warehouse: Warehouse, batch: DataFrame, receipt: str) -> None:
        _add_visits(
            warehouse,
            batch,
            "hotspot_visits",
            "hourly_hotspots",
            receipt,
            add_station_details,
        )

    visits = sightings.filter("place_uid IS NOT NULL").selectExpr(
        "place_uid",
        f"{period_start('fetched_at', HOUR)} AS hour_start",
        "bike_number",
        "1L AS sightings",
    )
    return start_loading(visits, output, "hourly_hotspots", process_batch, every_s)


def stream_trip_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the stored movements as a stream and return hourly trip counts and means."""
    warehouse = replay(
        Warehouse(spark, data_dir),
        {"bike_movement": "movement_id"},
        start_trip_rollup,
        output,
    )
    return warehouse.read("hourly_trips")


def stream_active_bikes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the sightings as a stream and return distinct bike counts per 15-minute sliding window."""
    warehouse = replay(
        Warehouse(spark, data_dir),
        {"bike_status": "snapshot_id"},
        start_active_bikes,
        output,
        _VISIT_COLUMNS,
    )
    return warehouse.read("active_bike_windows").selectExpr(
        "window_end", "bikes AS active_bikes"
    )


def stream_station_hotspots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the sightings as a stream and return hourly sighting and distinct bike counts per station."""
    job = partial(start_station_hotspots, data_dir=data_dir)
    warehouse = replay(
        Warehouse(spark, data_dir),
        {"bike_status": "snapshot_id"},
        job,
        output,
        _VISIT_COLUMNS,
    )
    return warehouse.read("hourly_hotspots").filter("is_station").drop("is_station")


def _add_visits(
    warehouse: Warehouse,
    visits: DataFrame,
    state_table: str,
    rollup_table: str,
    receipt: str,
    enrich: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Add the visits' `sightings` to `rollup_table`, and increment `bikes` for visits not yet in `state_table`."""
    visit_keys = TABLES[state_table].schema.names
    group_keys = [column for column in visit_keys if column != "bike_number"]
    with cached(
        summarize(visits, visit_keys, "sum(sightings) AS sightings")
    ) as visit_counts:
        time_ranges = state.Stretches.of(visit_counts, TABLES[rollup_table].time_column)
        new_visits = visit_counts.select(visit_keys).join(
            time_ranges.read(warehouse, state_table), visit_keys, "left_anti"
        )
        counts = stack(
            time_ranges.read_periods(warehouse, rollup_table),
            visit_counts,
            new_visits.selectExpr("*", "1L AS bikes"),
        )
        totals = summarize(
            counts, group_keys, "sum(sightings) AS sightings", "sum(bikes) AS bikes"
        )
        warehouse.commit(
            append={state_table: new_visits},
            replace_periods={rollup_table: enrich(totals)},
            receipt=receipt,
        )
