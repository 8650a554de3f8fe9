"""Remove excess data stored by an older collector: pseudo-stations and movements below the distance threshold.

Positions are never modified, and every step is idempotent. A uid that is missing from the place table is not
treated as a pseudo-station and is kept.
"""

from pyspark.sql import DataFrame

from velolake.operators.frames import summarize
from velolake.operators.joins import lookup, lookup_endpoints
from velolake.operators.movements import filter_valid_movements
from velolake.operators.places import get_pseudo_stations
from velolake.settings import MIN_DISTANCE_M


def detach_places(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Set `place_uid` to null where it references a pseudo-station."""
    return _nullify_flagged_columns(
        lookup(rows, _flag_pseudo_stations(places), ["place_uid"]),
        rows.columns,
        {"place_uid": "is_pseudo"},
    )


def clean_movements(movements: DataFrame, places: DataFrame) -> DataFrame:
    """Drop short movements and null out pseudo-station endpoints. The stored classification is not recomputed."""
    flags = {"start_place_uid": "start_is_pseudo", "end_place_uid": "end_is_pseudo"}
    return _nullify_flagged_columns(
        lookup_endpoints(
            filter_valid_movements(movements), _flag_pseudo_stations(places)
        ),
        movements.columns,
        flags,
    )


def drop_pseudo_rows(place_status: DataFrame, places: DataFrame) -> DataFrame:
    """Drop the status rows of pseudo-stations."""
    return lookup(
        place_status, _flag_pseudo_stations(places), ["place_uid"], "left_anti"
    ).select(place_status.columns)


def count_places(places: DataFrame) -> DataFrame:
    """Return one row with the `total` and `pseudo` place counts."""
    return places.selectExpr(
        "count(*) AS total", "count_if(spot IS NOT TRUE) AS pseudo"
    )


def count_rows(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Return one row counting all rows (`total`) and those whose `place_uid` is a pseudo-station (`pseudo`)."""
    per_place = summarize(rows, ["place_uid"], "count(*) AS n").join(
        _flag_pseudo_stations(places), "place_uid", "left"
    )
    return per_place.selectExpr(
        "coalesce(sum(n), 0) AS total",
        "coalesce(sum(if(is_pseudo, n, 0)), 0) AS pseudo",
    )


def count_movements(movements: DataFrame, places: DataFrame) -> DataFrame:
    """Return one row with counts of `total`, `short` and `affected` movements, and of pseudo-station endpoints."""
    endpoints = movements.selectExpr(
        "movement_id",
        "start_place_uid",
        "end_place_uid",
        f"(distance_m >= {MIN_DISTANCE_M}) IS NOT TRUE AS is_short",
    )
    return lookup_endpoints(endpoints, _flag_pseudo_stations(places)).selectExpr(
        "count(*) AS total",
        "count_if(is_short) AS short",
        "count(start_is_pseudo) AS pseudo_starts",
        "count(end_is_pseudo) AS pseudo_ends",
        "count_if(start_is_pseudo AND start_place_uid = end_place_uid) AS pseudo_loops",
        "count_if(start_is_pseudo AND NOT is_short) + count_if(end_is_pseudo AND NOT is_short) AS ends_to_detach",
        "count_if(is_short OR start_is_pseudo OR end_is_pseudo) AS affected",
    )


def _flag_pseudo_stations(places: DataFrame) -> DataFrame:
    return get_pseudo_stations(places).selectExpr("place_uid", "true AS is_pseudo")


def _nullify_flagged_columns(
    flagged: DataFrame, columns: list[str], flags: dict[str, str]
) -> DataFrame:
    return flagged.selectExpr(
        *(
            f"if({flags[name]}, NULL, {name}) AS {name}" if name in flags else name
            for name in columns
        )
    )
