"""Anomaly detection for bike movements."""

from pyspark.sql import DataFrame

from velolake.functions import geodesy
from velolake.functions.numbers import is_finite
from velolake.functions.times import MINUTE
from velolake.operators.frames import summarize
from velolake.operators.joins import lookup, lookup_all, lookup_endpoints
from velolake.operators.places import stations
from velolake.settings import MIN_DISTANCE_M, POLL_INTERVAL_S
from velolake.sources.scratch import materialize

# Scores are robust z-scores; this is the conventional outlier threshold.
ANOMALY_THRESHOLD = 3.5

_IS_RIDE = f"metres >= {MIN_DISTANCE_M}"
# Ride count at which a peer group's statistics get the same weight as the global statistics.
_PRIOR_RIDES = 30
_MIN_DEVIATION = 0.15
_IQR_PER_STDDEV = 1.349
# The group size, and the distance of an endpoint from its reported station, that score exactly at the threshold.
_GROUP_MOVE_BIKES = 4
_OFF_STATION_M = 500
_IMPOSSIBLE_SCORE = 100
_GROUP_MOVE_CELL_DEGREES = 0.002
_GROUP_MOVE_CELL_S = 14 * MINUTE

_ENDPOINTS = ("start", "end")


def score_movements(
    movements: DataFrame, places: DataFrame, bikes: DataFrame
) -> DataFrame:
    """Score each movement on five anomaly signals, returning the highest as `score` and its name as `finding`.

    too_fast, long_absence: duration compared with the expected duration for the distance and bike type.
    too_far: distance compared with rides in the same city.
    convoy: other bikes made a similar move at about the same time, for example on a van.
    position_fault: an endpoint is at (0, 0), outside the valid coordinate range, or far from its reported station.

    Baselines use medians and quartiles so that they are robust to outliers. A movement with unknown distance is
    never flagged as too fast or too far; its duration is compared with rides of any distance.
    """
    enriched = materialize(_enrich_movements(movements, places, bikes))
    with_pace = enriched.selectExpr(
        "*",
        f"log_duration - ln({_expected_duration_expr(enriched)} + {POLL_INTERVAL_S}) AS pace",
    )
    peer_key_by_metric = {
        "pace": "type_peers",
        "log_duration": "type_peers",
        "log_distance": "city_peers",
    }
    baselines = [
        (_compute_peer_baselines(with_pace, metric, key), [key])
        for metric, key in peer_key_by_metric.items()
    ]
    with_baselines = lookup_all(
        with_pace, [*baselines, (_detect_group_moves(enriched), ["movement_id"])]
    )

    pace_z, duration_z, distance_z = (
        f"({metric} - {metric}_median) / {metric}_spread"
        for metric in peer_key_by_metric
    )
    off_station_score = (
        f"{ANOMALY_THRESHOLD}D * log2(1 + off_station_m / {_OFF_STATION_M})"
    )
    signals = {
        "too_fast": f"-{pace_z}",
        "long_absence": f"coalesce({pace_z}, {duration_z})",
        "too_far": distance_z,
        "convoy": f"{ANOMALY_THRESHOLD}D * log({_GROUP_MOVE_BIKES}, moved_together)",
        "position_fault": f"if(is_impossible, {_IMPOSSIBLE_SCORE}, {off_station_score})",
    }
    signal_structs = ", ".join(
        f"struct(greatest({signal}, 0D) AS score, '{name}' AS name)"
        for name, signal in signals.items()
    )
    return with_baselines.selectExpr(
        "*", f"greatest({signal_structs}) AS strongest"
    ).selectExpr(
        "movement_id",
        "bike_number",
        "end_fetched_at",
        "distance_m",
        "duration_seconds",
        "strongest.score",
        f"strongest.score >= {ANOMALY_THRESHOLD} AS is_unusual",
        f"if(strongest.score >= {ANOMALY_THRESHOLD}, strongest.name, 'ordinary') AS finding",
    )


def _enrich_movements(
    movements: DataFrame, places: DataFrame, bikes: DataFrame
) -> DataFrame:
    station_locations = stations(places).selectExpr(
        "place_uid", "city_uid", "lat AS site_lat", "lng AS site_lng"
    )
    station_distances = (
        geodesy.approx_distance_m(
            f"{end}_lat", f"{end}_lng", f"{end}_site_lat", f"{end}_site_lng"
        )
        for end in _ENDPOINTS
    )
    invalid_position_exprs = (
        f"({end}_lat = 0 AND {end}_lng = 0) OR abs({end}_lat) > 90 OR abs({end}_lng) > 180"
        for end in _ENDPOINTS
    )
    grid_coords = [
        f"{end}_{axis} / {_GROUP_MOVE_CELL_DEGREES}D"
        for end in _ENDPOINTS
        for axis in ("lat", "lng")
    ]
    grid_coords += [
        f"unix_seconds({end}_fetched_at) / {_GROUP_MOVE_CELL_S}" for end in _ENDPOINTS
    ]
    # Derive a missing distance or duration from the coordinates or timestamps.
    fallback_distance = geodesy.approx_distance_m(
        "start_lat", "start_lng", "end_lat", "end_lng"
    )
    duration_expr = "greatest(coalesce(duration_seconds, unix_seconds(end_fetched_at) - unix_seconds(start_fetched_at)), 0)"
    with_bike_type = lookup(
        movements, bikes.select("bike_number", "bike_type_id"), ["bike_number"]
    )
    return lookup_endpoints(with_bike_type, station_locations, costly=True).selectExpr(
        "movement_id",
        "bike_number",
        "end_fetched_at",
        "distance_m",
        "duration_seconds",
        f"nanvl(coalesce(distance_m, {fallback_distance}), NULL) AS metres",
        f"{duration_expr} AS seconds",
        f"array({', '.join(grid_coords)}) AS move",
        "struct(bike_type_id) AS type_peers",
        "struct(coalesce(start_city_uid, end_city_uid) AS city_uid) AS city_peers",
        # The offsets allow for the limited precision of positions and poll times, which matters less on longer rides.
        f"ln(metres + {MIN_DISTANCE_M}) AS log_distance",
        f"ln(seconds + {POLL_INTERVAL_S}) AS log_duration",
        f"greatest({', '.join(station_distances)}) AS off_station_m",
        f"{' OR '.join(invalid_position_exprs)} AS is_impossible",
    )


def _quartiles_expr(metric: str) -> str:
    return f"percentile_approx(if({_IS_RIDE}, {metric}, NULL), array(0.25, 0.5, 0.75), 1000)"


def _expected_duration_expr(enriched: DataFrame) -> str:
    """Return SQL for the expected duration: a line through the medians of the bottom and top distance quartiles."""
    q1, _, q3 = enriched.selectExpr(_quartiles_expr("metres")).first()[0] or (0, 0, 0)
    quartile_filters = (f"metres <= {q1!r}D", f"metres >= {q3!r}D")
    filtered_metrics = (
        f"if({condition}, {metric}, NULL)"
        for metric in ("metres", "seconds")
        for condition in quartile_filters
    )
    medians = (f"{_quartiles_expr(metric)}[1]" for metric in filtered_metrics)
    short_m, long_m, short_s, long_s = (
        median or 0 for median in enriched.selectExpr(*medians).first()
    )
    slope = max(long_s - short_s, 0) / (long_m - short_m) if long_m > short_m else 0
    return f"({max(short_s - slope * short_m, 0)!r}D + {slope!r}D * metres)"


def _compute_peer_baselines(df: DataFrame, metric: str, peer_key: str) -> DataFrame:
    """Compute the median and robust deviation of `metric` over each peer group's rides, shrunk to global values."""
    groups = summarize(
        df,
        [peer_key],
        f"count_if({_IS_RIDE}) AS rides",
        f"{_quartiles_expr(metric)} AS own",
    )
    groups = groups.withColumn(
        "overall", df.selectExpr(_quartiles_expr(metric)).scalar()
    )
    group_weight = f"rides / (rides + {_PRIOR_RIDES})"
    smoothed_quartiles = f"zip_with(coalesce(own, overall), overall, (near, wide) -> wide + (near - wide) * {group_weight})"
    spread = f"greatest((q[2] - q[0]) / {_IQR_PER_STDDEV}D, {_MIN_DEVIATION}D)"
    smoothed = groups.selectExpr(peer_key, f"{smoothed_quartiles} AS q")
    return smoothed.selectExpr(
        peer_key, f"q[1] AS {metric}_median", f"{spread} AS {metric}_spread"
    )


def _detect_group_moves(enriched: DataFrame) -> DataFrame:
    """Return each ride's maximum bike count in a grid cell of endpoint positions and times, omitting solo rides.

    Using one more shifted grid than there are dimensions guarantees that moves within a seventh of a cell of
    each other share a cell in at least one grid.
    """
    rides = enriched.filter(f"{_IS_RIDE} AND forall(move, x -> {is_finite('x')})")
    ride_grids = rides.selectExpr(
        "movement_id", "bike_number", "move", "explode(sequence(0, size(move))) AS grid"
    )
    cells = ride_grids.selectExpr(
        "movement_id",
        "bike_number",
        "xxhash64(grid, transform(move, x -> floor(x + grid / (size(move) + 1)))) AS cell",
    )
    shared_cells = summarize(
        cells, ["cell"], "count(DISTINCT bike_number) AS bikes"
    ).filter("bikes > 1")
    return summarize(
        lookup(cells, shared_cells, ["cell"], "inner"),
        ["movement_id"],
        "max(bikes) AS moved_together",
    )
