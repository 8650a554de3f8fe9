"""Station filters and place labels for reports."""

from pyspark.sql import DataFrame

from velolake.operators.joins import lookup

FREE_FLOATING = "Free-floating"


def stations(places: DataFrame) -> DataFrame:
    """Return the places that are official stations."""
    return places.filter("spot")


def get_pseudo_stations(places: DataFrame) -> DataFrame:
    """Return the non-station places. A legacy collector created one for each free-floating bike location."""
    return places.filter("spot IS NOT TRUE")


def filter_station_facts(
    facts: DataFrame, places: DataFrame, costly: bool = False
) -> DataFrame:
    """Keep the fact rows whose `place_uid` refers to a station."""
    return lookup(
        facts, stations(places).select("place_uid"), ["place_uid"], "left_semi", costly
    )


def filter_station_aggregates(
    place_aggregates: DataFrame, places: DataFrame
) -> DataFrame:
    """Like `filter_station_facts`, for rows that are already aggregated by place and so have no key skew."""
    return place_aggregates.join(stations(places), "place_uid", "left_semi")


def location(name_col: str) -> str:
    """Return a SQL expression for the place name, falling back to the free-floating label when it is null."""
    return f"coalesce({name_col}, '{FREE_FLOATING}')"
