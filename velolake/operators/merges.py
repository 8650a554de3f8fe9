"""Upserts implemented as aggregations. They combine map-side and are unaffected by duplicates or row order.

Each update has a `version`: the source document's fetch time, its id, and the update's position in it.
Stored rows without a version are treated as older than any update.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from velolake.operators.frames import summarize
from velolake.operators.sequences import leading_rows
from velolake.sources.catalog import BIKE_ATTRIBUTES, VEHICLE_TYPE_ATTRIBUTES

# Maximum number of 64-bit words in the Bloom filter of latest sightings, which bounds its broadcast size.
_FILTER_WORDS = 1 << 19


def get_latest_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Return the row with the highest `version` for each key."""
    return summarize(
        rows, [key], "max_by(struct(*), struct(version)) AS newest"
    ).select("newest.*")


def merge_rows(stored: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert whole rows, keeping the latest for each key. A null in the latest row overwrites an older value."""
    return get_latest_by_key(stored.unionByName(updates), key)


def overwrite_rows(stored: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert without comparing versions. `updates` must have one row per key, newer than the stored row."""
    return stored.join(updates, key, "left_anti").unionByName(updates)


def merge_latest_non_null(
    rows: DataFrame, key: str, columns: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Return the latest non-null value of each column per key. `rows.versions` holds a version for each column."""
    version_exprs = {
        column: f"if({column} IS NULL, NULL, struct(versions.{column}))"
        for column in columns
    }
    latest_versions = ", ".join(
        f"max({version_exprs[column]}).{column} AS {column}" for column in columns
    )
    latest_values = [
        f"max_by({column}, {version_exprs[column]}) AS {column}" for column in columns
    ]
    return summarize(
        rows,
        [key],
        *latest_values,
        *extra_aggs,
        f"struct({latest_versions}) AS versions",
    )


def merge_bikes(stored: DataFrame, polled: DataFrame) -> DataFrame:
    """Upsert polled bikes, preserving attributes that a poll omits. Extra columns come from the latest poll."""
    extra_columns = [
        column
        for column in polled.columns
        if column not in ("bike_number", *BIKE_ATTRIBUTES, "version")
    ]
    updates = polled.selectExpr(
        "* EXCEPT (version)",
        "version.fetched_at AS first_seen_at",
        "version.fetched_at AS last_seen_at",
        _uniform_versions_expr(BIKE_ATTRIBUTES),
    )
    seen_at_aggs = (
        "min(first_seen_at) AS first_seen_at",
        "max(last_seen_at) AS last_seen_at",
    )
    extra_aggs = (
        f"max_by({column}, last_seen_at) AS {column}" for column in extra_columns
    )
    return merge_latest_non_null(
        stored.unionByName(updates),
        "bike_number",
        BIKE_ATTRIBUTES,
        *seen_at_aggs,
        *extra_aggs,
    )


def merge_vehicle_types(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert vehicle types. Networks describe the same type differently, so keep the latest non-null attributes."""
    updates = incoming.selectExpr(
        "vehicle_type_id",
        *VEHICLE_TYPE_ATTRIBUTES,
        _uniform_versions_expr(VEHICLE_TYPE_ATTRIBUTES),
    )
    return merge_latest_non_null(
        stored.unionByName(updates), "vehicle_type_id", VEHICLE_TYPE_ATTRIBUTES
    )


def get_types_in_use(stored_bikes: DataFrame, polled_bikes: DataFrame) -> DataFrame:
    """Return the vehicle types that bikes reference, with `is_new` if only polled bikes do. Skip empty polled ids."""
    stored_with_type = stored_bikes.filter(
        "bike_type_id <> '' OR (bike_type_id = '' AND versions.bike_type_id IS NULL)"
    )
    referenced_types = stored_with_type.selectExpr(
        "bike_type_id", "false AS is_new"
    ).union(
        polled_bikes.filter("bike_type_id <> ''").selectExpr("bike_type_id", "true")
    )
    return summarize(
        referenced_types,
        ["bike_type_id AS vehicle_type_id"],
        "bool_and(is_new) AS is_new",
    )


def find_missing_types(vehicle_types: DataFrame, types_in_use: DataFrame) -> DataFrame:
    """Return an id-only placeholder row for each type in use that is missing from the vehicle-type table."""
    missing = types_in_use.select("vehicle_type_id").join(
        vehicle_types, "vehicle_type_id", "left_anti"
    )
    return vehicle_types.limit(0).unionByName(missing, allowMissingColumns=True)


def last_status(sightings: DataFrame) -> DataFrame:
    """Return the latest sighting for each bike, breaking timestamp ties by the lowest snapshot id.

    Ranking sorts a task's entire input. To keep that small, a Bloom filter built from each bike's latest
    timestamp removes nearly all other sightings first.
    """
    hash_expr = "xxhash64(bike_number, fetched_at)"
    word_index = f"pmod({hash_expr}, {_FILTER_WORDS}) AS _word"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {offset}) & 63))"
        for offset in (32, 40)
    )
    latest_times = summarize(
        sightings, ["bike_number"], "max(fetched_at) AS fetched_at"
    )
    bloom_filter = broadcast(
        summarize(latest_times, [word_index], f"bit_or({bitmask}) AS _marked")
    )
    candidates = (
        sightings.selectExpr("*", word_index)
        .join(bloom_filter, "_word")
        .filter(f"({bitmask}) & ~_marked = 0")
    )
    latest = leading_rows(
        candidates.select(sightings.columns),
        "bike_number",
        "fetched_at DESC, snapshot_id",
    )
    return latest.select(
        "bike_number",
        *(column for column in sightings.columns if column != "bike_number"),
    )


def merge_last_status(stored: DataFrame, sightings: DataFrame) -> DataFrame:
    """Upsert each bike's last status. Only a strictly newer sighting replaces the stored one."""
    fields = [column for column in sightings.columns if column != "bike_number"]
    return summarize(
        stored.selectExpr("*", "true AS is_stored").unionByName(
            sightings.selectExpr("*", "false AS is_stored")
        ),
        ["bike_number"],
        f"max_by(struct({', '.join(fields)}), struct(fetched_at, is_stored, ~snapshot_id)) AS newest",
    ).select("bike_number", "newest.*")


def _uniform_versions_expr(columns: Sequence[str]) -> str:
    return (
        f"struct({', '.join(f'version AS {column}' for column in columns)}) AS versions"
    )
