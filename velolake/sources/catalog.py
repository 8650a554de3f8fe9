"""Current table schemas and partitioning. Schemas are applied on read, so older files need no rewrite."""

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, left, lit, regexp_replace
from pyspark.sql.types import StructType

from velolake.functions.times import day_key, month_key

# The seven counter columns reported for each place.
COUNTERS = (
    "booked_bikes",
    "bikes",
    "bikes_available_to_rent",
    "bike_racks",
    "free_racks",
    "special_racks",
    "free_special_racks",
)

# The partition for rows with no timestamp or no network.
DEFAULT_PARTITION_KEY = "0"

_PARTITION_KEY_BUILDERS = {
    "month": month_key,
    "day": day_key,
    "block": lambda id_column: f"({id_column} div 10000)",
    "bucket": lambda _: "bucket",
}


def subfolder_name(value: Column) -> Column:
    """Sanitize a string into a directory name valid on any file system. Distinct values may collide."""
    return regexp_replace(left(value, lit(100)), "[^a-z0-9]|^$", "_")


@dataclass
class Table:
    """A table's schema, its partitioning by the UTC `period` of `time_column`, and defaults for older rows.

    Tables partitioned by `block` use a sequence number instead of a timestamp; those partitioned by `bucket` use
    neither. `split_by` subpartitions each period by value, and the `looked_up_by` column gets Bloom filters.
    """

    ddl: str
    time_column: str | None = None
    period: str = "month"
    defaults: dict[str, str] = field(default_factory=dict)
    split_by: str | None = None
    sorted_by: tuple[str, ...] = ()
    looked_up_by: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def period_key(self) -> str:
        """The SQL expression for a row's partition key."""
        return f"coalesce({_PARTITION_KEY_BUILDERS[self.period](self.time_column)}, {DEFAULT_PARTITION_KEY})"

    @property
    def is_bucketed(self) -> bool:
        return self.period == "bucket"

    @property
    def has_periods(self) -> bool:
        return self.is_bucketed or self.time_column is not None

    @property
    def folder_types(self) -> dict[str, str]:
        """The partition column names mapped to their SQL types."""
        return (
            {
                self.period: "bigint",
                **({"subfolder": "string"} if self.split_by else {}),
            }
            if self.has_periods
            else {}
        )

    def subfolders(self) -> dict[str, Column]:
        return (
            {"subfolder": subfolder_name(col(self.split_by))} if self.split_by else {}
        )

    def with_defaults(self, df: DataFrame) -> DataFrame:
        """Fill nulls with the defaults assumed for rows written with an older schema."""
        return df.fillna(self.defaults) if self.defaults else df


# Merged tables track the source document of each row or value, so that subsequent merges can
# distinguish late-arriving documents from newer ones.
_VERSION_TYPE = "struct<fetched_at: timestamp, document_id: bigint, position: int>"


def _versions_ddl(*columns: str) -> str:
    return f"struct<{', '.join(f'{column}: {_VERSION_TYPE}' for column in columns)}>"


def _bucketed_table(ddl: str) -> Table:
    """Define a bucketed table keyed by its first column."""
    return Table(ddl, period="bucket", looked_up_by=ddl.split()[0])


BIKE_ATTRIBUTES = ("boardcomputer", "bike_type_id", "electric_lock", "lock_types")
VEHICLE_TYPE_ATTRIBUTES = (
    "name",
    "form_factor",
    "propulsion_type",
    "max_range_meters",
    "description",
    "rider_capacity",
    "vehicle_image",
)

_COUNTERS_DDL = ", ".join(f"{counter} int" for counter in COUNTERS)
_BIKE_STATE_DDL = """place_uid bigint, active boolean, state string, pedelec_battery int, battery_pack_pct int,
    battery_range_km double, lat double, lng double"""
_DISPLACEMENT_DDL = """bike_number string, start_snapshot_id bigint, end_snapshot_id bigint,
    start_fetched_at timestamp, end_fetched_at timestamp, start_place_uid bigint, end_place_uid bigint,
    start_lat double, start_lng double, end_lat double, end_lng double, distance_m int, duration_seconds int"""

_LANDING_TABLES = {
    "live_polls": Table(
        "snapshot_id bigint, domain string, fetched_at timestamp, payload string",
        "fetched_at",
    ),
    "meta_feeds": Table(
        """fetch_id bigint, refresh_id bigint, domain string, source string, city_uid bigint, url string,
        fetched_at timestamp, payload string""",
        "fetched_at",
    ),
    "log_lines": Table(
        "container string, line_no bigint, project string, service string, domain string, line string"
    ),
    "metric_samples": Table(
        "metric string, instance string, labels string, ts timestamp, value double",
        "ts",
    ),
}

_DIMENSION_TABLES = {
    "countries": Table(
        f"""domain string, name string, country_code string, country_name string, timezone string, currency string,
        hotline string, email string, website string, terms string, policy string, pricing string,
        operator_address string, country_calling_code string, version {_VERSION_TYPE}"""
    ),
    "cities": Table(
        f"""city_uid bigint, domain string, name string, alias string, lat double, lng double, zoom int,
        bounds struct<min_lng: double, min_lat: double, max_lng: double, max_lat: double>, refresh_rate_ms int,
        website string, place_types string, return_to_official_only boolean, version {_VERSION_TYPE}"""
    ),
    "places": _bucketed_table(
        f"""place_uid bigint, city_uid bigint, name string, number int, spot boolean, terminal_type string,
        lat double, lng double, maintenance boolean, active_place int, bike boolean, {_COUNTERS_DDL},
        rack_locks boolean, place_type string, address string, version {_VERSION_TYPE}"""
    ),
    "bikes": _bucketed_table(
        f"""bike_number string, boardcomputer bigint, bike_type_id string, electric_lock boolean,
        lock_types array<string>, first_seen_at timestamp, last_seen_at timestamp,
        versions {_versions_ddl(*BIKE_ATTRIBUTES)}"""
    ),
    "vehicle_types": Table(
        f"""vehicle_type_id string, name string, form_factor string, propulsion_type string, max_range_meters int,
        description string, rider_capacity int, vehicle_image string, versions {_versions_ddl(*VEHICLE_TYPE_ATTRIBUTES)}"""
    ),
    "zones": _bucketed_table(
        """zone_id string, domain string, city_uid bigint, zone_source string, zone_type string, name string,
        geometry_type string, vertices int, geometry string, properties string"""
    ),
    "zone_versions": _bucketed_table(
        f"zone_id string, digest binary, version {_VERSION_TYPE}"
    ),
}

_HISTORY_TABLES = {
    "snapshots": Table(
        "snapshot_id bigint, fetched_at timestamp, domain string, source string, raw_json string",
        "fetched_at",
        looked_up_by="snapshot_id",
    ),
    "city_status": Table(
        """snapshot_id bigint, fetched_at timestamp, city_uid bigint, booked_bikes int, set_point_bikes int,
        available_bikes int, bike_types string""",
        "fetched_at",
    ),
    "place_status": Table(
        f"snapshot_id bigint, fetched_at timestamp, place_uid bigint, {_COUNTERS_DDL}, bike_types string",
        "fetched_at",
    ),
    "bike_status": Table(
        f"snapshot_id bigint, fetched_at timestamp, bike_number string, {_BIKE_STATE_DDL}",
        "fetched_at",
    ),
    "bike_movement": Table(
        f"""movement_id bigint, {_DISPLACEMENT_DDL}, is_station_to_station boolean, confidence int,
        movement_reason string, is_backfilled boolean""",
        "end_fetched_at",
        defaults={"movement_reason": "place_change"},
        looked_up_by="end_snapshot_id",
    ),
    "snapshot_gaps": Table(
        """domain string, gap_start timestamp, gap_end timestamp, gap_seconds bigint, expected_interval_s int,
        missing_count bigint""",
        "gap_end",
    ),
    "rejected_polls": Table(
        "snapshot_id bigint, domain string, fetched_at timestamp, reject_reason string, payload string",
        "fetched_at",
    ),
    "load_events": Table(
        """snapshot_id bigint, event string, level string, domain string, fetched_at timestamp, cities bigint,
        places bigint, bikes bigint, movements bigint, reject_reason string, gap_start timestamp, gap_seconds bigint,
        missing_count bigint""",
        "fetched_at",
    ),
    "skipped_documents": Table(
        "fetch_id bigint, domain string, source string, url string, fetched_at timestamp, skip_reason string",
        "fetched_at",
    ),
}

# State persisted between loads so that incremental runs do not have to scan history.
_STATE_TABLES = {
    "bike_last_status": _bucketed_table(
        f"bike_number string, snapshot_id bigint, fetched_at timestamp, {_BIKE_STATE_DDL}"
    ),
    "feed_last_seen": Table("domain string, fetched_at timestamp"),
    "latest_polls": Table(
        "listed_in string, domain string, snapshot_id bigint, fetched_at timestamp"
    ),
    "paired_polls": Table("snapshot_id bigint, fetched_at timestamp", "fetched_at"),
    "bike_ids": _bucketed_table("bike_number string, bike_id bigint"),
    "activity_bitmaps": Table(
        "hour_start timestamp, block bigint, bikes binary", "hour_start", "day"
    ),
    "gbfs_documents": Table(_LANDING_TABLES["meta_feeds"].ddl, "refresh_id", "block"),
    "active_bike_visits": Table(
        "window_end timestamp, bike_number string", "window_end", "day"
    ),
    "hotspot_visits": Table(
        "place_uid bigint, hour_start timestamp, bike_number string",
        "hour_start",
        "day",
    ),
    "sighting_digests": Table(_DISPLACEMENT_DDL, "end_fetched_at", "day"),
    "digested_files": Table("file string, day int"),
}

_DERIVED_TABLES = {
    "station_bike_sketches": Table(
        "place_uid bigint, day_start timestamp, sightings bigint, bikes binary",
        "day_start",
    ),
    "log_events": Table(
        """container string, line_no bigint, service string, ts timestamp, level string, logger string, event string,
        msg string, error string, content string""",
        "ts",
        "day",
    ),
    "hourly_trips": Table(
        "hour_start timestamp, trips bigint, avg_distance_m double, avg_duration_min double",
        "hour_start",
    ),
    "active_bike_windows": Table(
        "window_end timestamp, sightings bigint, bikes bigint", "window_end"
    ),
    "hourly_hotspots": Table(
        "place_uid bigint, hour_start timestamp, place string, sightings bigint, bikes bigint, is_station boolean",
        "hour_start",
        "day",
    ),
}

_TELEMETRY_TABLES = {
    "log_store": Table(
        f"{_LANDING_TABLES['log_lines'].ddl}, logged_at timestamp, has_own_time boolean",
        "logged_at",
        "day",
    ),
    "sample_store": Table(
        _LANDING_TABLES["metric_samples"].ddl,
        "ts",
        "day",
        split_by="metric",
        sorted_by=("metric", "instance", "labels", "ts"),
    ),
}

TABLES = (
    _LANDING_TABLES
    | _DIMENSION_TABLES
    | _HISTORY_TABLES
    | _STATE_TABLES
    | _DERIVED_TABLES
    | _TELEMETRY_TABLES
)
