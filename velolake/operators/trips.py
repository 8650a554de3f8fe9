"""Reports on movements: volumes, distributions, routes and flows. Movements are attributed to their end time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from velolake.functions.numbers import (
    GRID_DEGREES,
    grid_cell,
    round_coordinate,
    plain_text,
    rounded_ratio,
)
from velolake.functions.times import DAY, HOUR, period_start
from velolake.operators.frames import summarize
from velolake.operators.joins import lookup_endpoints
from velolake.operators.movements import filter_valid_movements
from velolake.operators.places import location

# A bike that covers this distance within this time was probably carried by van.
SUSPECT_MIN_DISTANCE_M = 1500
SUSPECT_MAX_DURATION_S = 600

TRIP_STATS = (
    "count(*) AS trips",
    "avg(distance_m) AS avg_distance_m",
    "avg(duration_seconds) / 60 AS avg_duration_min",
)


def compute_hourly_stats(movements: DataFrame) -> DataFrame:
    """Compute the trip count, mean distance and mean duration per hour, omitting hours without trips."""
    return summarize(
        movements,
        [f"{period_start('end_fetched_at', HOUR)} AS hour_start"],
        *TRIP_STATS,
    )


def count_daily_trips(movements: DataFrame) -> DataFrame:
    """Count trips per day, omitting days without trips."""
    return summarize(
        movements,
        [f"{period_start('end_fetched_at', DAY)} AS day_start"],
        "count(*) AS trips",
    )


def build_distance_histogram(movements: DataFrame) -> DataFrame:
    """Count trips in 1,000 m bins, with an overflow bin labelled 10000."""
    return _build_histogram(movements, "distance_m", "distance_m", width=1000, bins=10)


def build_duration_histogram(movements: DataFrame) -> DataFrame:
    """Count trips in five-minute bins, with an overflow bin labelled 3600."""
    return _build_histogram(
        movements, "duration_seconds", "duration_s", width=300, bins=12
    )


def find_busiest_routes(
    movements: DataFrame, places: DataFrame, limit: int
) -> DataFrame:
    """Return the origin-destination name pairs with the most trips. Names are joined after aggregating by UID pair."""
    per_pair = summarize(
        filter_valid_movements(movements),
        ["start_place_uid", "end_place_uid"],
        "count(*) AS rides",
        "sum(distance_m) AS metres",
        "sum(duration_seconds) AS seconds",
        "count(duration_seconds) AS timed",
    )
    routes = summarize(
        lookup_endpoints(per_pair, places.select("place_uid", "name"), costly=True),
        [
            f"{location('start_name')} AS start_location",
            f"{location('end_name')} AS end_location",
        ],
        "sum(rides) AS trips",
        f"int({rounded_ratio('sum(metres)', 'sum(rides)')}) AS avg_distance_m",
        f"int({rounded_ratio('sum(seconds)', 'sum(timed)')}) AS avg_duration_s",
    )
    return routes.orderBy(desc("trips"), "start_location", "end_location").limit(limit)


def build_flow_lines(movements: DataFrame, limit: int = 100) -> DataFrame:
    """Return the busiest start-to-end lines as GeoJSON, grouping by coordinates first to serialize each line once."""
    coordinates = ("start_lng", "start_lat", "end_lng", "end_lat")
    rounded = movements.selectExpr(
        *(f"{round_coordinate(name)} AS {name}" for name in coordinates)
    )
    template = '{"type":"LineString","coordinates":[[%s,%s],[%s,%s]]}'
    return (
        summarize(rounded, coordinates, "count(*) AS trips")
        .dropna()
        .selectExpr(
            f"format_string('{template}', {', '.join(map(plain_text, coordinates))}) AS geojson",
            "trips",
        )
        .orderBy(desc("trips"), "geojson")
        .limit(limit)
    )


def compute_net_flow(
    movements: DataFrame, places: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the places with the highest net inflow (arrivals minus departures)."""
    events = movements.selectExpr(
        "stack(2, start_place_uid, false, end_place_uid, true) AS (place_uid, arrives)"
    )
    flows = summarize(
        events,
        ["place_uid"],
        "count_if(NOT arrives) AS starts",
        "count_if(arrives) AS ends",
    )
    return (
        places.selectExpr("place_uid", "name AS place")
        .join(flows, "place_uid", "left")
        .fillna(0, ["starts", "ends"])
        .selectExpr("*", "ends - starts AS net")
        .orderBy(desc("net"), "place_uid")
        .limit(limit)
    )


def rebalancing_suspects(
    movements: DataFrame, places: DataFrame, limit: int = 50
) -> DataFrame:
    """Return the latest movements that are too fast to be rides."""
    suspects = movements.filter(
        f"distance_m >= {SUSPECT_MIN_DISTANCE_M} AND duration_seconds <= {SUSPECT_MAX_DURATION_S}"
    )
    return _get_latest_with_place_names(suspects, places, limit).selectExpr(
        "movement_id",
        "bike_number",
        "distance_m",
        "duration_seconds",
        "start_name AS start_place",
        "end_name AS end_place",
        "end_fetched_at",
    )


def recent_movements(
    movements: DataFrame, places: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the latest valid movements with their start and end place names."""
    return _get_latest_with_place_names(
        filter_valid_movements(movements), places, limit
    ).selectExpr(
        "movement_id",
        "bike_number",
        "start_fetched_at",
        "end_fetched_at",
        f"{location('start_name')} AS start_location",
        f"{location('end_name')} AS end_location",
        "distance_m",
        "duration_seconds",
        "confidence",
    )


def with_end_cell(
    movements: DataFrame, cell_degrees: float = GRID_DEGREES
) -> DataFrame:
    """Add the grid cell of each movement's end position, dropping movements without one."""
    cell_exprs = (
        f"{grid_cell(f'end_{axis}', cell_degrees)} AS cell_{axis}"
        for axis in ("lat", "lng")
    )
    return movements.selectExpr("*", *cell_exprs).filter(
        "cell_lat IS NOT NULL AND cell_lng IS NOT NULL"
    )


def build_parking_heatmap(
    movements: DataFrame, cell_degrees: float = GRID_DEGREES
) -> DataFrame:
    """Count the movements that end in each grid cell."""
    return summarize(
        with_end_cell(movements, cell_degrees),
        ["cell_lat", "cell_lng"],
        f"cell_lat * {cell_degrees}D AS latitude",
        f"cell_lng * {cell_degrees}D AS longitude",
        "count(*) AS parking_events",
    )


def _build_histogram(
    movements: DataFrame, column: str, label: str, width: int, bins: int
) -> DataFrame:
    """Count trips in bins labelled by lower bound, plus an underflow bin for negative values and an overflow bin."""
    lower_bound = (
        f"int((width_bucket({column}, 0, {width * bins}, {bins}) - 1) * {width})"
    )
    return summarize(
        movements.filter(f"{column} IS NOT NULL"),
        [f"{lower_bound} AS {label}"],
        "count(*) AS trips",
    )


def _get_latest_with_place_names(
    movements: DataFrame, places: DataFrame, limit: int
) -> DataFrame:
    sort_order = (desc("end_fetched_at"), "movement_id")
    latest = movements.orderBy(*sort_order).limit(limit)
    for endpoint in ("start", "end"):
        place_names = places.selectExpr(
            f"place_uid AS {endpoint}_place_uid", f"name AS {endpoint}_name"
        )
        latest = latest.join(place_names, f"{endpoint}_place_uid", "left")
    return latest.orderBy(*sort_order)
