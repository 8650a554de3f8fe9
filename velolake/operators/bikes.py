"""Per-bike analytics: parking, downtime, battery depletion and utilization."""

from pyspark.sql import DataFrame

from velolake.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    period_index,
    rounded_duration,
)
from velolake.operators.frames import summarize
from velolake.operators.joins import lookup
from velolake.operators.movements import (
    BIKE_TIMELINE,
    HAS_MOVED,
    find_displacements,
    filter_valid_movements,
)
from velolake.sources.scratch import materialize

# Movements above these limits are position faults or absences and do not reflect battery usage.
BATTERY_MAX_DISTANCE_M = 30_000
BATTERY_MAX_DURATION_S = HOUR


def parking_spells(sightings: DataFrame) -> DataFrame:
    """Return each bike's parking intervals between movements. Outages, jitter and missing positions do not end one."""
    positions = sightings.select(
        "bike_number", "snapshot_id", "fetched_at", "place_uid", "lat", "lng"
    )
    spells = BIKE_TIMELINE.runs(positions, HAS_MOVED).selectExpr(
        "bike_number", "first.*", "last.fetched_at AS last_seen_at", "length"
    )
    return BIKE_TIMELINE.running_sums(
        materialize(spells), {"spell_no": "1L"}
    ).selectExpr(
        "bike_number",
        "spell_no",
        "fetched_at AS first_seen_at",
        "last_seen_at",
        f"{rounded_duration('fetched_at', 'last_seen_at')} AS dwell_seconds",
        "place_uid",
        "lat",
        "lng",
        "length AS sightings",
    )


def out_of_service_spells(sightings: DataFrame, bikes: DataFrame) -> DataFrame:
    """Return each bike's runs of consecutive inactive sightings, ignoring rows where `active` is null."""
    statuses = sightings.filter("active IS NOT NULL").select(
        "bike_number", "snapshot_id", "fetched_at", "active", "state"
    )
    spells = BIKE_TIMELINE.runs(statuses, "earlier.active <> later.active").filter(
        "NOT first.active"
    )
    return lookup(
        spells,
        bikes.select("bike_number", "boardcomputer"),
        ["bike_number"],
        costly=True,
    ).selectExpr(
        "bike_number",
        "first.snapshot_id AS first_snapshot_id",
        "boardcomputer",
        "first.fetched_at AS started_at",
        "last.fetched_at AS last_inactive_at",
        "next.fetched_at AS back_at",
        "first.state AS first_state",
        "length AS sightings",
    )


def battery_depletion(sightings: DataFrame, bikes: DataFrame) -> DataFrame:
    """Compute each bike's battery percent used per kilometre. A level increase counts as a recharge, not a ride."""
    levels = sightings.selectExpr(
        "*", "bigint(coalesce(battery_pack_pct, pedelec_battery)) AS level"
    )
    movements = (
        find_displacements(levels, carry=("level",))
        .filter(f"distance_m <= {BATTERY_MAX_DISTANCE_M}")
        .filter(
            f"{micros_between('start_fetched_at', 'end_fetched_at')} <= {BATTERY_MAX_DURATION_S * MICROS_PER_SECOND}"
        )
        .selectExpr("bike_number", "distance_m", "start_level - end_level AS used")
        .filter("used IS NOT NULL")
    )
    per_bike = summarize(
        movements,
        ["bike_number"],
        "count_if(used >= 0) AS rides",
        "count_if(used < 0) AS recharges",
        "sum(if(used >= 0, distance_m, 0)) AS ridden_m",
        "sum(greatest(used, 0)) AS used_pct",
    )
    return per_bike.join(
        bikes.select("bike_number", "bike_type_id"), "bike_number", "left"
    ).selectExpr(
        "bike_number",
        "bike_type_id",
        *per_bike.columns[1:],
        "try_divide(1000 * used_pct, ridden_m) AS pct_per_km",
    )


def compute_utilization(bikes: DataFrame, movements: DataFrame) -> DataFrame:
    """Compute each bike's usage metrics and rank by trip count within its type, including idle bikes.

    The fleet is skewed into a few types, so ranks come from a histogram of trip counts instead of a sort per type.
    """
    usage = summarize(
        filter_valid_movements(movements),
        ["bike_number"],
        "count(*) AS trips",
        "sum(distance_m) AS total_distance_m",
        "sum(duration_seconds) AS total_duration_s",
        f"count(DISTINCT {period_index('end_fetched_at', DAY)}) AS days_ridden",
        "max(end_fetched_at) AS last_trip_at",
    )
    fleet = materialize(
        bikes.select("bike_number", "bike_type_id")
        .join(usage, "bike_number", "left")
        .fillna(0)
    )
    # Wrap the join key in a struct so that null bike types match each other.
    peer_key_expr = "struct(bike_type_id, trips) AS peers"
    ranks = summarize(fleet, ["bike_type_id", "trips"], "count(*) AS n").selectExpr(
        peer_key_expr,
        "1 + sum(n) OVER (PARTITION BY bike_type_id ORDER BY trips DESC) - n AS rank_in_type",
    )
    return lookup(fleet.selectExpr("*", peer_key_expr), ranks, ["peers"]).drop("peers")
