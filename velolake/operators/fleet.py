"""Fleet status metrics: available, booked, in-use and out-of-service bikes, and their locations."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, from_utc_timestamp

from velolake.functions.numbers import rounded_ratio
from velolake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    hour_of_day,
    timestamp_literal,
    period_start,
    rounded_duration,
    weekday,
    whole_seconds_between,
)
from velolake.operators.domains import (
    with_overall_domain,
    ensure_overall_domain,
    with_domain,
)
from velolake.operators.frames import stack, summarize
from velolake.operators.gaps import get_last_seen
from velolake.operators.joins import lookup
from velolake.operators.places import location
from velolake.operators.sequences import leading_rows

# Lookback windows for the live dashboard panels.
ACTIVE_WINDOW_S = 15 * MINUTE
BOOKING_WINDOW_S = 30 * MINUTE
HOTSPOT_WINDOW_S = DAY

_POLL_KEY = ["snapshot_id", "fetched_at"]
_CITY_TOTALS = (
    "sum(available_bikes) AS available_bikes",
    "sum(booked_bikes) AS reserved_bikes",
)
_LISTING_TOTALS = (
    "count(DISTINCT bike_number) AS bikes_listed",
    "count_if(NOT active) AS inactive_bikes",
)
_IN_USE_EXPR = (
    "greatest(bikes_listed - available_bikes - reserved_bikes, 0) AS bikes_in_use"
)
_LOCATION_EXPRS = (
    "lat AS latitude",
    "lng AS longitude",
    f"{location('name')} AS location_name",
)


def get_latest_rows(status: DataFrame) -> DataFrame:
    """Return the rows with the latest `fetched_at`. The scalar subquery result is pushed down to the second scan."""
    return status.filter(
        col("fetched_at") == status.selectExpr("max(fetched_at)").scalar()
    )


def get_polls_by_table(
    status_tables: Mapping[str, DataFrame], snapshots: DataFrame
) -> DataFrame:
    """Return one row per poll and source table (`listed_in`), with the poll's domain if known."""
    table_polls = (
        df.selectExpr(f"'{name}' AS listed_in", *_POLL_KEY)
        for name, df in status_tables.items()
    )
    return with_domain(stack(*table_polls).distinct(), snapshots, "left")


def latest_polls(*table_polls: DataFrame) -> DataFrame:
    """Return the latest rows of `get_polls_by_table` for each table and domain."""
    # Sorting is fastest when the leading key has the highest cardinality.
    return leading_rows(stack(*table_polls), "domain, listed_in", "fetched_at DESC")


def compute_kpis(
    *,
    bikes: DataFrame,
    places: DataFrame,
    snapshots: DataFrame,
    recent_sightings: DataFrame,
    sightings: DataFrame,
    city_status: DataFrame,
    movements: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return the headline KPIs as one row. Latest-poll metrics describe whichever network was polled last."""
    metrics = stack(
        bikes.selectExpr("count(*) AS total_bikes"),
        recent_sightings.selectExpr("count(DISTINCT bike_number) AS active_bikes"),
        places.selectExpr("count_if(spot) AS official_stations"),
        snapshots.selectExpr(
            f"{rounded_duration('max(fetched_at)', timestamp_literal(as_of))} AS last_snapshot_age_s"
        ),
        movements.selectExpr("count(*) AS trips_total"),
        get_latest_rows(city_status).selectExpr(*_CITY_TOTALS).fillna(0),
        get_latest_rows(sightings).selectExpr(*_LISTING_TOTALS),
    )
    return metrics.selectExpr(
        *(f"max({name}) AS {name}" for name in metrics.columns)
    ).selectExpr(
        "total_bikes",
        "active_bikes",
        "official_stations",
        "last_snapshot_age_s",
        "trips_total",
        "reserved_bikes",
        "available_bikes",
        _IN_USE_EXPR,
        "inactive_bikes",
    )


def compute_status_by_domain(
    domains: DataFrame, latest: DataFrame, sightings: DataFrame, city_status: DataFrame
) -> DataFrame:
    """Count listed, available, reserved, in-use and inactive bikes per domain, for the polls from `latest_polls`."""

    def domain_totals(df: DataFrame, table: str, *aggregates: str) -> DataFrame:
        table_polls = latest.filter(
            f"listed_in = '{table}' AND domain IS NOT NULL"
        ).drop("listed_in")
        return summarize(
            lookup(df, table_polls, _POLL_KEY, "inner"), ["domain"], *aggregates
        )

    metrics = stack(
        domains.select("domain"),
        domain_totals(
            sightings.select(*_POLL_KEY, "bike_number", "active"),
            "bike_status",
            *_LISTING_TOTALS,
        ),
        domain_totals(city_status.drop("bike_types"), "city_status", *_CITY_TOTALS),
    )
    count_columns = (
        "bikes_listed",
        "available_bikes",
        "reserved_bikes",
        "inactive_bikes",
    )
    domain_totals = summarize(
        metrics,
        ["domain"],
        *(f"coalesce(sum({name}), 0) AS {name}" for name in count_columns),
    )
    return domain_totals.selectExpr(
        "* EXCEPT (inactive_bikes)", _IN_USE_EXPR, "inactive_bikes"
    )


def compute_booking_stats(city_status: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute the mean, peak and frequency of bookings over city rows (not polls), by domain and overall."""
    per_poll = summarize(
        city_status,
        ["snapshot_id"],
        "count(*) AS cities",
        "count(booked_bikes) AS reporting",
        "count_if(booked_bikes > 0) AS with_bookings",
        "sum(booked_bikes) AS booked",
        "max(booked_bikes) AS peak",
    )
    return summarize(
        ensure_overall_domain(with_domain(per_poll, snapshots, "left")),
        ["domain"],
        "coalesce(sum(cities), 0) AS city_rows",
        f"{rounded_ratio('100 * sum(booked)', 'sum(reporting)')} / 100 AS booked_avg",
        "coalesce(max(peak), 0) AS booked_max",
        f"coalesce({rounded_ratio('10000 * sum(with_bookings)', 'sum(cities)')} / 100, 0) AS booked_share",
    )


def bike_states(sightings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count bikes by reported state in each domain's latest poll, and in the latest poll overall."""
    per_poll = summarize(
        sightings,
        ["snapshot_id", "fetched_at", "coalesce(state, 'unknown') AS state"],
        "count(*) AS bikes",
    )
    latest = leading_rows(
        with_overall_domain(with_domain(per_poll, snapshots, "left")),
        "domain",
        "fetched_at DESC",
    )
    return summarize(latest, ["domain", "state"], "sum(bikes) AS bikes")


def city_availability(city_status: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute the hourly mean of available bikes. Cities that share a name are merged into one chart series."""
    per_city = summarize(
        city_status,
        [f"{period_start('fetched_at', HOUR)} AS hour_start", "city_uid"],
        "sum(available_bikes) AS total",
        "count(available_bikes) AS polls",
    )
    with_names = per_city.join(
        cities.selectExpr("city_uid", "name AS city_name"), "city_uid"
    )
    return summarize(
        with_names,
        ["hour_start", "city_name"],
        "try_divide(sum(total), sum(polls)) AS avg_available",
    )


def compute_supply_shortfall(
    city_status: DataFrame, cities: DataFrame, low_percent: int = 75
) -> DataFrame:
    """Compare each city's daily supply with its target fleet size.

    `low_polls` counts the polls in which less than `low_percent` percent of the target was available.
    """
    daily_supply = summarize(
        city_status.filter("set_point_bikes > 0 AND available_bikes IS NOT NULL"),
        ["city_uid", f"{period_start('fetched_at', DAY)} AS day_start"],
        "count(*) AS polls",
        f"count_if(100L * available_bikes < {low_percent}L * set_point_bikes) AS low_polls",
        "avg(set_point_bikes) AS avg_target",
        "avg(available_bikes) AS avg_available",
        "greatest(max(bigint(set_point_bikes) - available_bikes), 0) AS worst_shortfall",
    )
    return daily_supply.join(
        cities.selectExpr("city_uid", "name AS city_name"), "city_uid", "left"
    )


def get_weekly_presence(
    sightings: DataFrame, time_zone: str | None = None
) -> DataFrame:
    """Return the weekday, hour and bike number of each sighting, in UTC unless `time_zone` is given."""
    if time_zone:
        sightings = sightings.withColumn(
            "fetched_at", from_utc_timestamp("fetched_at", time_zone)
        )
    time_bucket = (
        f"{weekday('fetched_at')} AS dow",
        f"{hour_of_day('fetched_at')} AS hour_of_day",
    )
    return sightings.selectExpr(*time_bucket, "bike_number")


def activity(presence: DataFrame, by_weekday: bool = False) -> DataFrame:
    """Count distinct bikes per hour of the day or of the week, from the output of `get_weekly_presence`."""
    group_keys = ["dow", "hour_of_day"] if by_weekday else ["hour_of_day"]
    return summarize(presence, group_keys, "count(DISTINCT bike_number) AS bikes_seen")


def find_hotspots(sightings: DataFrame, places: DataFrame) -> DataFrame:
    """Count the distinct bikes seen at each place. Places with the same position and name share one map marker."""
    visits = sightings.select("place_uid", "bike_number").distinct()
    markers = places.selectExpr(
        "place_uid", "lat AS latitude", "lng AS longitude", "name AS place"
    )
    located_visits = lookup(visits, markers, ["place_uid"], "inner")
    return summarize(
        located_visits,
        ["latitude", "longitude", "place"],
        "count(DISTINCT bike_number) AS bikes",
    )


def get_current_positions(
    last_status: DataFrame, snapshots: DataFrame, places: DataFrame
) -> DataFrame:
    """Return the positions of bikes whose last status has the timestamp of their network's latest poll."""
    current = _with_network_last_seen(last_status, snapshots).filter(
        "fetched_at = network_seen_at"
    )
    return (
        lookup(current, places.select("place_uid", "name"), ["place_uid"], costly=True)
        .withColumn(
            "newest_overall",
            col("fetched_at") == snapshots.selectExpr("max(fetched_at)").scalar(),
        )
        .selectExpr(
            "bike_number", "domain", "fetched_at", "newest_overall", *_LOCATION_EXPRS
        )
    )


def missing_bikes(
    last_status: DataFrame, snapshots: DataFrame, places: DataFrame, min_absence_s: int
) -> DataFrame:
    """Return the bikes absent from their network's polls for at least `min_absence_s`, with their last known location.

    Absence is measured up to the network's latest poll rather than the current time, so a feed outage does not mark
    bikes as missing.
    """
    with_absence = _with_network_last_seen(last_status, snapshots).selectExpr(
        "*",
        f"{whole_seconds_between('fetched_at', 'network_seen_at')} AS absent_seconds",
    )
    missing = with_absence.filter(f"absent_seconds >= {min_absence_s}")
    return lookup(
        missing, places.select("place_uid", "name"), ["place_uid"], costly=True
    ).selectExpr(
        "bike_number",
        "domain",
        "fetched_at AS last_seen_at",
        "absent_seconds",
        "active AS was_active",
        *_LOCATION_EXPRS,
    )


def longest_dwell(
    last_status: DataFrame,
    bikes: DataFrame,
    places: DataFrame,
    movements: DataFrame,
    top_n: int = 20,
) -> DataFrame:
    """Return the top bikes by dwell time, from their last movement (or first sighting) to their last sighting."""
    bike_records = stack(
        last_status.select("bike_number", "fetched_at", "place_uid"),
        bikes.select("bike_number", "first_seen_at"),
        movements.select("bike_number", "end_fetched_at"),
    )
    per_bike = summarize(
        bike_records,
        ["bike_number"],
        *(f"max({name}) AS {name}" for name in bike_records.columns[1:]),
    )
    dwell_expr = rounded_duration(
        "coalesce(end_fetched_at, first_seen_at)", "fetched_at", MINUTE
    )
    sort_order = (desc("dwell_minutes"), "bike_number")
    return (
        per_bike.filter("fetched_at IS NOT NULL AND first_seen_at IS NOT NULL")
        .selectExpr("bike_number", "place_uid", f"{dwell_expr} AS dwell_minutes")
        .orderBy(*sort_order)
        .limit(top_n)
        .join(places.select("place_uid", "name"), "place_uid", "left")
        .selectExpr(
            "bike_number", f"{location('name')} AS location_name", "dwell_minutes"
        )
        .orderBy(*sort_order)
    )


def _with_network_last_seen(last_status: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the `domain` and its latest poll time (`network_seen_at`) to each bike's last status."""
    status = last_status.select(
        "bike_number", "snapshot_id", "fetched_at", "place_uid", "active", "lat", "lng"
    )
    status = lookup(
        status,
        snapshots.select("snapshot_id", "domain"),
        ["snapshot_id"],
        "inner",
        costly=True,
    )
    return lookup(
        status,
        get_last_seen(snapshots).toDF("domain", "network_seen_at"),
        ["domain"],
        "inner",
        costly=True,
    )
