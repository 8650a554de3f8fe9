"""Movement inference. The feed has no trips, so movements are derived from position changes between sightings.

Sightings are paired before they are filtered. Small displacements therefore never add up to a movement,
and a sighting without a position breaks the sequence instead of being skipped.
"""

from pyspark.sql import DataFrame

from velolake.functions import geodesy
from velolake.functions.expressions import once
from velolake.functions.times import day_key, rounded_duration
from velolake.operators.frames import stack, summarize
from velolake.operators.joins import lookup, lookup_endpoints
from velolake.operators.places import stations
from velolake.operators.sequences import Timeline
from velolake.settings import MIN_DISTANCE_M
from velolake.sources.scratch import materialize

MOVEMENT_KEY = ["bike_number", "start_snapshot_id", "end_snapshot_id"]
BIKE_TIMELINE = Timeline.by_poll_time("bike_number")

_BIKE_ARRIVAL_TIMELINE = Timeline.by_number(("bike_number",), "arrival_id")
_ENDPOINT_FIELDS = ("snapshot_id", "fetched_at", "place_uid", "lat", "lng")
_PAIR_COORDINATES = ("earlier.lat", "earlier.lng", "later.lat", "later.lng")
_IS_SAME_DAY = f"({day_key('start_fetched_at')} = {day_key('end_fetched_at')})"

# Predicate that is true when the sightings `earlier` and `later` form a movement.
HAS_MOVED = f"{geodesy.may_reach_distance(*_PAIR_COORDINATES, MIN_DISTANCE_M)} AND {geodesy.approx_distance_m(*_PAIR_COORDINATES)} >= {MIN_DISTANCE_M}"


def find_displacements(
    sightings: DataFrame,
    min_distance_m: float = MIN_DISTANCE_M,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Return each bike's pairs of consecutive sightings, in time order, that are at least `min_distance_m` apart.

    Columns listed in `carry` are also passed through with `start_` and `end_` prefixes.
    """
    fields = _ENDPOINT_FIELDS + carry
    pairs = BIKE_TIMELINE.pairs(
        sightings.select("bike_number", *fields),
        geodesy.may_reach_distance(*_PAIR_COORDINATES, min_distance_m),
    )
    return measure_displacements(pairs, min_distance_m, fields)


def arrival_displacements(
    last_status: DataFrame,
    sightings: DataFrame,
    min_distance_m: float = MIN_DISTANCE_M,
    tasks: int | None = None,
) -> DataFrame:
    """Find displacements by pairing each new sighting, in arrival order, with the latest one known when it arrived.

    A late-arriving sighting is therefore paired backwards in time and does not become the bike's status. The
    result does not depend on how sightings are batched. The input must not contain previously paired sightings.
    `tasks` overrides the session's number of shuffle partitions for the sort.
    """
    sighting_struct = f"struct({', '.join(_ENDPOINT_FIELDS)}) AS later"
    stored = last_status.selectExpr(
        "bike_number", sighting_struct, "bigint(NULL) AS arrival_id"
    )
    incoming = sightings.selectExpr(
        "bike_number", sighting_struct, "snapshot_id AS arrival_id"
    )
    # Break timestamp ties in favour of the stored status, then the earliest arrival.
    recency_key = "struct(later.fetched_at, arrival_id IS NULL AS is_stored, ~arrival_id AS earliness, later)"
    pairs = (
        _BIKE_ARRIVAL_TIMELINE.earlier_maxima(
            stored.union(incoming), {"status": recency_key}, tasks
        )
        .filter("arrival_id IS NOT NULL")
        .selectExpr("bike_number", "status.later AS earlier", "later")
        .filter(geodesy.may_reach_distance(*_PAIR_COORDINATES, min_distance_m))
    )
    return measure_displacements(pairs, min_distance_m)


def get_known_stations(
    places: DataFrame, listings: DataFrame | None = None
) -> DataFrame:
    """Return station uids with `since_id`: the snapshot that first listed each, or null for stored stations."""
    stored = stations(places).selectExpr("place_uid", "bigint(NULL) AS since_id")
    if listings is None:
        return stored
    return summarize(
        stored.union(listings),
        ["place_uid"],
        "if(count(since_id) = count(*), min(since_id), NULL) AS since_id",
    )


def classify(displacements: DataFrame, known_stations: DataFrame) -> DataFrame:
    """Add a trip confidence score and reason to each displacement. `known_stations` comes from `get_known_stations`.

    A place counts as a station from its `since_id` onwards, so later polls never change a classification.
    """
    at_station_template = (
        "{0}_is_station AND ({0}_since_id IS NULL OR {0}_since_id <= end_snapshot_id)"
    )
    place_changed = "start_place_uid <> end_place_uid"
    return (
        lookup_endpoints(
            displacements,
            known_stations.selectExpr("place_uid", "since_id", "true AS is_station"),
            costly=True,
        )
        .selectExpr(
            *displacements.columns,
            f"coalesce({at_station_template.format('start')} AND {at_station_template.format('end')}, false) AS is_station_to_station",
        )
        .selectExpr(
            "*",
            f"CASE WHEN is_station_to_station THEN 100 WHEN {place_changed} THEN 75 ELSE 60 END AS confidence",
            f"if(is_station_to_station AND {place_changed}, 'station_change', 'coordinate_change') AS movement_reason",
        )
    )


def not_yet_stored(movements: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the movements whose key (bike, start snapshot, end snapshot) is not in `stored`."""
    return movements.join(stored, MOVEMENT_KEY, "left_anti")


def filter_with_sightings(movements: DataFrame, sightings: DataFrame) -> DataFrame:
    """Keep the movements whose start and end both appear in `sightings`."""
    join_keys = ["bike_number", "snapshot_id"]
    endpoints = movements.selectExpr(
        "bike_number",
        "explode(array(start_snapshot_id, end_snapshot_id)) AS snapshot_id",
    )
    matched = materialize(
        lookup(
            sightings.select(join_keys), endpoints.distinct(), join_keys, "left_semi"
        )
    )
    for snapshot_col in ("start_snapshot_id", "end_snapshot_id"):
        movements = movements.join(
            matched.toDF("bike_number", snapshot_col),
            ["bike_number", snapshot_col],
            "left_semi",
        )
    return movements


def add_storage_columns(movements: DataFrame, is_backfilled: bool) -> DataFrame:
    """Add `is_backfilled` and `movement_id`, a key hash that is stable across reruns and far above legacy serial ids."""
    movement_id = f"shiftrightunsigned(xxhash64({', '.join(MOVEMENT_KEY)}), 2) + {2**62} AS movement_id"
    return movements.selectExpr(movement_id, "*", f"{is_backfilled} AS is_backfilled")


def drop_storage_columns(stored: DataFrame) -> DataFrame:
    """Drop the columns added by `add_storage_columns`."""
    return stored.drop("movement_id", "is_backfilled")


def build_daily_digests(sightings: DataFrame) -> DataFrame:
    """Summarize complete UTC days of sightings for `displacements_from_digests`, each independently of other days.

    A digest holds the day's displacements, plus each bike's first and last sighting as rows with null start columns.
    """
    sighting_struct = "struct(fetched_at, snapshot_id, place_uid, lat, lng)"
    first_and_last = f"array(min({sighting_struct}), max({sighting_struct})) AS ends"
    bike_days = summarize(
        sightings, ["bike_number", day_key("fetched_at")], first_and_last
    )
    boundaries = bike_days.selectExpr("bike_number", "inline(array_distinct(ends))")
    boundaries = boundaries.selectExpr(
        "bike_number", *(f"{name} AS end_{name}" for name in _ENDPOINT_FIELDS)
    )
    return stack(find_displacements(sightings).filter(_IS_SAME_DAY), boundaries)


def displacements_from_digests(digests: DataFrame) -> DataFrame:
    """Combine daily digests into the result that `find_displacements` gives for the underlying sightings."""
    boundaries = digests.filter("start_snapshot_id IS NULL")
    boundaries = boundaries.selectExpr(
        "bike_number", *(f"end_{name} AS {name}" for name in _ENDPOINT_FIELDS)
    )
    return stack(
        digests.filter("start_snapshot_id IS NOT NULL"),
        find_displacements(boundaries).filter(f"NOT {_IS_SAME_DAY}"),
    )


def jitter_profile(sightings: DataFrame, distance_cap_m: int = 200) -> DataFrame:
    """Build a histogram of distances between consecutive sightings, with the movement count for each threshold.

    Nearly all pairs are stationary, so those are counted by run length instead of pair by pair.
    """
    has_changed = "NOT (earlier.lat <=> later.lat AND earlier.lng <=> later.lng AND earlier.is_free = later.is_free)"
    positions = sightings.selectExpr(
        "bike_number",
        "snapshot_id",
        "fetched_at",
        "lat",
        "lng",
        "place_uid IS NULL AS is_free",
    )
    distance_expr = geodesy.distance_m("last.lat", "last.lng", "next.lat", "next.lng")
    pairs = BIKE_TIMELINE.runs(positions, has_changed).selectExpr(f"""stack(2,
            if(last.lat + last.lng IS NULL, NULL, 0), length - 1, last.is_free,
            {distance_expr}, 1L, last.is_free AND next.is_free
        ) AS (shift_m, pairs, is_free)""")
    histogram = summarize(
        pairs.filter("shift_m IS NOT NULL AND pairs > 0"),
        [f"least(shift_m, {distance_cap_m}) AS distance_m"],
        "sum(pairs) AS pairs",
        "sum(if(is_free, pairs, 0)) AS free_floating_pairs",
    )
    # An unpartitioned window is safe here: there is only one row per metre up to the cap.
    return histogram.selectExpr(
        "*", "sum(pairs) OVER (ORDER BY distance_m DESC) AS pairs_at_least"
    )


def filter_valid_movements(movements: DataFrame) -> DataFrame:
    """Drop movements with a null or below-minimum distance, which a legacy collector stored."""
    return movements.filter(f"distance_m >= {MIN_DISTANCE_M}")


def measure_displacements(
    pairs: DataFrame, min_distance_m: float, fields: tuple[str, ...] = _ENDPOINT_FIELDS
) -> DataFrame:
    """Compute distance and duration from `earlier` to `later`, keeping pairs at least `min_distance_m` apart."""

    def endpoint_exprs(*names: str) -> list[str]:
        return [
            f"{struct_col}.{name} AS {prefix}_{name}"
            for struct_col, prefix in (("earlier", "start"), ("later", "end"))
            for name in names
        ]

    endpoint_columns = [
        column
        for name in fields
        if name not in ("lat", "lng")
        for column in endpoint_exprs(name)
    ] + endpoint_exprs("lat", "lng")
    return (
        pairs.selectExpr("bike_number", *endpoint_columns)
        .selectExpr(
            "*",
            f"{once(geodesy.distance_m('start_lat', 'start_lng', 'end_lat', 'end_lng'))} AS distance_m",
            f"int(greatest({rounded_duration('start_fetched_at', 'end_fetched_at')}, 0)) AS duration_seconds",
        )
        .filter(f"distance_m >= {min_distance_m}")
    )
