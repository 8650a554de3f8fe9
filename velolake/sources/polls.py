"""Parse landed polls of the live feed, reject invalid ones, and flatten the rest.

A poll is one JSON document, `countries[] > cities[] > places[] > bike_list[]`, of which only the
first country is used. Polls are processed independently, so nothing here shuffles. Deduplication is
left to the caller, who can do it where rows are narrowest. Some functions accept `extra` select
expressions, which may reference the poll's `domain` from the landing table.
"""

from pyspark.sql import DataFrame

from velolake.functions.documents import (
    TEXT,
    TEXT_OR_NUMBER,
    object_json,
    parse_large_object,
)
from velolake.functions.expressions import let, once
from velolake.sources.catalog import COUNTERS

SNAPSHOT_SOURCE = "live"

# Schemas for each nesting level of a poll.
_POSITION_SCHEMA = {"lat": "double", "lng": "double"}
_COUNTRY_SCHEMA = dict.fromkeys(
    """domain name country country_name timezone currency hotline email website terms policy pricing
    system_operator_address country_calling_code""".split(),
    TEXT,
)
_CITY_SCHEMA = {
    "uid": "bigint",
    "domain": TEXT,
    "name": TEXT,
    "alias": TEXT,
    **_POSITION_SCHEMA,
    "zoom": "int",
    "bounds": {"south_west": _POSITION_SCHEMA, "north_east": _POSITION_SCHEMA},
    "refresh_rate": TEXT_OR_NUMBER,
    "website": TEXT,
    "place_types": "variant",
    "return_to_official_only": "boolean",
    "booked_bikes": "int",
    "set_point_bikes": "int",
    "available_bikes": "int",
    "bike_types": "variant",
}
_PLACE_SCHEMA = {
    "uid": "bigint",
    "name": TEXT,
    "number": "int",
    "spot": "boolean",
    "terminal_type": TEXT,
    **_POSITION_SCHEMA,
    "maintenance": "boolean",
    "active_place": "int",
    "bike": "boolean",
    **dict.fromkeys(COUNTERS, "int"),
    "rack_locks": "boolean",
    "place_type": TEXT_OR_NUMBER,
    "address": TEXT,
    "bike_types": "variant",
}
_BIKE_SCHEMA = {
    "number": TEXT_OR_NUMBER,
    "bike_type": TEXT_OR_NUMBER,
    "boardcomputer": "bigint",
    "electric_lock": "boolean",
    "lock_types": [TEXT],
    "active": "boolean",
    "state": TEXT,
    "pedelec_battery": "int",
    "battery_pack": {"percentage": "int", "estimated_range_km": "double"},
}

LEVELS = ("country", "city", "place", "bike")

_PLACES_EXPR = "flatten(array_compact(country.cities.places))"
_CITY_UIDS_EXPR = "country.cities.uid"
_STATION_UIDS_EXPR = f"filter({_PLACES_EXPR}, place -> place.spot).uid"
_BIKE_NUMBERS_EXPR = f"filter(flatten(array_compact({_PLACES_EXPR}.bike_list)).number, number -> number <> '')"
_VERSION_EXPR = (
    "struct(fetched_at, snapshot_id AS document_id, 0 AS position) AS version"
)


def parse_polls(polls: DataFrame, levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """Parse and validate polls, adding `country`, the `entries` counts and `reject_reason` (null for valid polls).

    For levels not listed in `levels`, only keys and positions are parsed.
    """

    def prune_schema(level: str, schema: dict, *required_fields: str) -> dict:
        return (
            schema
            if level in levels
            else {name: schema[name] for name in required_fields}
        )

    bike_schema = prune_schema("bike", _BIKE_SCHEMA, "number")
    place_schema = {
        **prune_schema("place", _PLACE_SCHEMA, "uid", "spot", "lat", "lng"),
        "bike_list": [bike_schema],
    }
    city_schema = {
        **prune_schema("city", _CITY_SCHEMA, "uid"),
        "places": [place_schema],
    }
    country_schema = {
        **prune_schema("country", _COUNTRY_SCHEMA, "domain"),
        "cities": [city_schema],
    }

    key_exprs = {
        "cities": _CITY_UIDS_EXPR,
        "stations": _STATION_UIDS_EXPR,
        "bikes": _BIKE_NUMBERS_EXPR,
    }
    key_fields = ", ".join(f"'{name}', {expr}" for name, expr in key_exprs.items())
    count_fields = ", ".join(
        f"'{name}', coalesce(array_size(listed.{name}), 0)" for name in key_exprs
    )
    reject_reason_expr = f"""CASE
        WHEN unreadable THEN 'bad_json'
        WHEN country.domain IS NULL THEN 'no_country'
        WHEN {_has_null_or_duplicate("listed.cities")} THEN 'bad_city'
        WHEN {_has_null_or_duplicate("listed.stations")} THEN 'bad_station'
        WHEN {_has_null_or_duplicate("listed.bikes")} THEN 'repeated_bike'
    END"""
    validation_expr = f"named_struct('reject_reason', {reject_reason_expr}, 'entries', named_struct({count_fields}))"
    return (
        polls.selectExpr(
            "*",
            f"{once(parse_large_object('payload', {'countries': [country_schema]}))} AS document",
        )
        .selectExpr(
            *polls.columns,
            "document IS NULL AS unreadable",
            "get(document.countries, 0) AS country",
        )
        .selectExpr(
            "*",
            f"{once(let('listed', f'named_struct({key_fields})', validation_expr))} AS verdict",
        )
        .selectExpr(
            *polls.columns, "verdict.reject_reason", "country", "verdict.entries"
        )
    )


def filter_accepted_polls(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reject_reason IS NULL")


def summarize_polls(parsed: DataFrame) -> DataFrame:
    """Summarize each poll, accepted or rejected. For stored polls, this reads none of the nested arrays."""
    return parsed.selectExpr(
        "snapshot_id",
        "domain",
        "fetched_at",
        "octet_length(payload) AS payload_bytes",
        "country.domain AS country_domain",
        "entries.*",
        "reject_reason",
    )


def count_entries(parsed: DataFrame) -> DataFrame:
    """Return a single row with the total `stations` and `bikes` entries across accepted polls."""
    total_exprs = (
        f"coalesce(sum(entries.{name}), 0) AS {name}" for name in ("stations", "bikes")
    )
    return filter_accepted_polls(parsed).selectExpr(*total_exprs)


def extract_status_listings(parsed: DataFrame) -> DataFrame:
    """Return one row per accepted poll and status table (bike or city) it contributes to, named in `listed_in`."""
    tables_expr = "array_compact(array(if(bikes > 0, 'bike_status', NULL), if(cities > 0, 'city_status', NULL)))"
    return summarize_polls(filter_accepted_polls(parsed)).selectExpr(
        f"explode({tables_expr}) AS listed_in", "domain", "snapshot_id", "fetched_at"
    )


def get_rejected_polls(parsed: DataFrame) -> DataFrame:
    """Return rejected polls with their full payloads for the quarantine table."""
    return parsed.filter("reject_reason IS NOT NULL").select(
        "snapshot_id", "domain", "fetched_at", "reject_reason", "payload"
    )


def extract_snapshots(parsed: DataFrame, store_raw_json: bool = True) -> DataFrame:
    """Return one row per accepted poll, using the requested domain."""
    raw_json_expr = "payload" if store_raw_json else "string(NULL)"
    return filter_accepted_polls(parsed).selectExpr(
        "snapshot_id",
        "fetched_at",
        "domain",
        f"'{SNAPSHOT_SOURCE}' AS source",
        f"{raw_json_expr} AS raw_json",
    )


def extract_countries(parsed: DataFrame) -> DataFrame:
    """Extract operator details, using the domain reported by the feed."""
    column_aliases = {
        "country": "country_code",
        "system_operator_address": "operator_address",
    }
    return filter_accepted_polls(parsed).selectExpr(
        *(
            f"country.{name} AS {column_aliases.get(name, name)}"
            for name in _COUNTRY_SCHEMA
        ),
        _VERSION_EXPR,
    )


def city_rows(parsed: DataFrame) -> DataFrame:
    """Extract cities. The domain falls back to the country's, then the poll's; bounds require both corners."""
    corner_columns = {
        "min_lng": "city.bounds.south_west.lng",
        "min_lat": "city.bounds.south_west.lat",
        "max_lng": "city.bounds.north_east.lng",
        "max_lat": "city.bounds.north_east.lat",
    }
    bounds_expr = f"struct({', '.join(f'{column} AS {name}' for name, column in corner_columns.items())})"
    return _explode_cities(parsed, *_CITY_SCHEMA).selectExpr(
        "city.uid AS city_uid",
        "coalesce(nullif(city.domain, ''), nullif(country_domain, ''), nullif(domain, '')) AS domain",
        *(f"city.{name}" for name in ("name", "alias", "lat", "lng", "zoom")),
        f"if({' + '.join(corner_columns.values())} IS NULL, NULL, {bounds_expr}) AS bounds",
        "nullif(try_cast(city.refresh_rate AS int), 0) AS refresh_rate_ms",
        "city.website",
        f"{object_json('city.place_types')} AS place_types",
        "city.return_to_official_only",
        _VERSION_EXPR,
    )


def city_status_rows(parsed: DataFrame) -> DataFrame:
    """Extract each city's availability. A missing counter is null, not 0."""
    counters = ("booked_bikes", "set_point_bikes", "available_bikes")
    return _explode_cities(parsed, "uid", *counters, "bike_types").selectExpr(
        "snapshot_id",
        "fetched_at",
        "city.uid AS city_uid",
        *(f"city.{name}" for name in counters),
        f"{object_json('city.bike_types')} AS bike_types",
    )


def station_rows(parsed: DataFrame, *extra: str) -> DataFrame:
    """Extract official stations. The feed also lists each free-floating bike as a place; those are never stored."""
    passthrough_columns = (
        f"place.{name}" for name in _PLACE_SCHEMA if name not in ("uid", "bike_types")
    )
    stations_df = _places(parsed).filter("place.spot")
    return stations_df.selectExpr(
        "place.uid AS place_uid",
        "city_uid",
        *passthrough_columns,
        _VERSION_EXPR,
        *extra,
    )


def extract_station_listings(parsed: DataFrame) -> DataFrame:
    """Return a (`place_uid`, `snapshot_id`) row for each station in each accepted poll."""
    return (
        _places(parsed)
        .filter("place.spot")
        .selectExpr("place.uid AS place_uid", "snapshot_id")
    )


def extract_station_status(parsed: DataFrame) -> DataFrame:
    """Extract each station's counters as reported, even if they are inconsistent with its bike list."""
    stations_df = _places(parsed).filter("place.spot")
    return stations_df.selectExpr(
        "snapshot_id",
        "fetched_at",
        "place.uid AS place_uid",
        *(f"place.{counter}" for counter in COUNTERS),
        f"{object_json('place.bike_types')} AS bike_types",
    )


def extract_sightings(parsed: DataFrame, *extra: str) -> DataFrame:
    """Extract sightings of numbered bikes at their parent place's position. `place_uid` is null outside stations."""
    return _explode_bikes(parsed).selectExpr(
        "snapshot_id",
        "fetched_at",
        "bike.number AS bike_number",
        "place_uid",
        "bike.active",
        "bike.state",
        "bike.pedelec_battery",
        "bike.battery_pack.percentage AS battery_pack_pct",
        "bike.battery_pack.estimated_range_km AS battery_range_km",
        "lat",
        "lng",
        *extra,
    )


def bike_rows(parsed: DataFrame, *extra: str) -> DataFrame:
    """Extract the dimension attributes of numbered bikes."""
    return _explode_bikes(parsed).selectExpr(
        "bike.number AS bike_number",
        "bike.boardcomputer",
        "bike.bike_type AS bike_type_id",
        "bike.electric_lock",
        "bike.lock_types",
        _VERSION_EXPR,
        *extra,
    )


def _explode_cities(parsed: DataFrame, *fields: str) -> DataFrame:
    """Explode cities with only the given fields. Exploding the original array would make Spark read every nested field."""
    cities_expr = (
        f"arrays_zip({', '.join(f'country.cities.{name}' for name in fields)})"
    )
    return filter_accepted_polls(parsed).selectExpr(
        "snapshot_id",
        "fetched_at",
        "domain",
        "country.domain AS country_domain",
        f"explode({cities_expr}) AS city",
    )


def _places(parsed: DataFrame) -> DataFrame:
    cities_df = _explode_cities(parsed, "uid", "places")
    cities_df = cities_df.selectExpr(
        "snapshot_id", "fetched_at", "domain", "city.uid AS city_uid", "city.places"
    )
    return cities_df.selectExpr("* EXCEPT (places)", "explode(places) AS place")


def _explode_bikes(parsed: DataFrame) -> DataFrame:
    places_df = _places(parsed).selectExpr(
        "snapshot_id",
        "fetched_at",
        "domain",
        "if(place.spot, place.uid, NULL) AS place_uid",
        "if(place.lng IS NULL, NULL, place.lat) AS lat",
        "if(place.lat IS NULL, NULL, place.lng) AS lng",
        "place.bike_list",
    )
    return places_df.selectExpr(
        "* EXCEPT (bike_list)", "explode(bike_list) AS bike"
    ).filter("bike.number <> ''")


def _has_null_or_duplicate(keys_expr: str) -> str:
    return let(
        "keys", keys_expr, "size(array_distinct(array_compact(keys))) < size(keys)"
    )
