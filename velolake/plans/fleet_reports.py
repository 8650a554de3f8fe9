"""Fleet status reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from velolake.functions.times import ALL_TIME, HOUR, TimeRange
from velolake.operators import fleet, movements
from velolake.operators.frames import stack
from velolake.plans import activity, state
from velolake.settings import DEFAULT_AS_OF
from velolake.sources.scratch import materialize
from velolake.sources.warehouse import Warehouse


def fleet_indicators(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute fleet KPIs: known, active, available, reserved, in-use and inactive bikes, plus stations and trips."""
    data = Warehouse(spark, data_dir)
    return fleet.compute_kpis(
        bikes=data.read("bikes"),
        places=data.read("places"),
        snapshots=data.read_newest_period("snapshots"),
        recent_sightings=data.read(
            "bike_status", TimeRange.looking_back(as_of, fleet.ACTIVE_WINDOW_S)
        ),
        sightings=data.read_newest_period("bike_status"),
        city_status=data.read_newest_period("city_status"),
        movements=data.read("bike_movement"),
        as_of=as_of,
    )


def fleet_status_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count available, reserved, in-use and inactive bikes per network."""
    data = Warehouse(spark, data_dir)
    latest_polls_df = materialize(state.latest_polls(data))
    status_dfs = (
        state.read_overlapping_ranges(data, table, latest_polls_df)
        for table in ("bike_status", "city_status")
    )
    return fleet.compute_status_by_domain(
        state.feed_last_seen(data), latest_polls_df, *status_dfs
    )


def booking_pressure(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the mean, peak and frequency of bookings in the last 30 minutes, per network and overall."""
    data = Warehouse(spark, data_dir)
    recent_status_df = data.read(
        "city_status", TimeRange.looking_back(as_of, fleet.BOOKING_WINDOW_S)
    )
    is_recent = (
        col("snapshot_id") >= recent_status_df.selectExpr("min(snapshot_id)").scalar()
    )
    return fleet.compute_booking_stats(
        recent_status_df, data.read("snapshots").filter(is_recent)
    )


def bike_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bikes by reported state in the latest poll, per network and overall."""
    data = Warehouse(spark, data_dir)
    if not data.has("latest_polls"):
        return fleet.bike_states(data.read("bike_status"), data.read("snapshots"))
    latest_polls_df = data.read("latest_polls").filter("listed_in = 'bike_status'")
    return fleet.bike_states(
        state.read_overlapping_ranges(data, "bike_status", latest_polls_df),
        latest_polls_df,
    )


def city_availability(
    spark: SparkSession, data_dir: str, during: TimeRange = ALL_TIME
) -> DataFrame:
    """Compute the hourly mean of available bikes per city name."""
    data = Warehouse(spark, data_dir)
    return fleet.city_availability(
        data.read("city_status", during), data.read("cities")
    )


def fleet_shortfall(
    spark: SparkSession, data_dir: str, during: TimeRange = ALL_TIME
) -> DataFrame:
    """Compute each city's daily shortfall against its target fleet size, to help allocate spare bikes."""
    data = Warehouse(spark, data_dir)
    return fleet.compute_supply_shortfall(
        data.read("city_status", during), data.read("cities")
    )


def activity_by_hour(
    spark: SparkSession,
    data_dir: str,
    during: TimeRange = ALL_TIME,
    time_zone: str | None = None,
) -> DataFrame:
    """Count distinct bikes seen by hour of day."""
    summary_df, count_bikes = activity.get_weekly_summary(
        Warehouse(spark, data_dir), during, time_zone
    )
    return count_bikes(summary_df)


def activity_by_weekday_hour(
    spark: SparkSession,
    data_dir: str,
    during: TimeRange = ALL_TIME,
    time_zone: str | None = None,
) -> DataFrame:
    """Count distinct bikes seen by day of week (Sunday = 0) and hour."""
    summary_df, count_bikes = activity.get_weekly_summary(
        Warehouse(spark, data_dir), during, time_zone
    )
    return count_bikes(summary_df, by_weekday=True)


def station_hotspots(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count distinct bikes seen at each place in the last 24 hours."""
    data = Warehouse(spark, data_dir)
    return fleet.find_hotspots(
        data.read("bike_status", TimeRange.looking_back(as_of, fleet.HOTSPOT_WINDOW_S)),
        data.read("places"),
    )


def current_bike_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every bike in its network's latest poll, for display on a map."""
    data = Warehouse(spark, data_dir)
    return fleet.get_current_positions(
        state.last_status(data), data.read("snapshots"), data.read("places")
    )


def missing_bikes(
    spark: SparkSession, data_dir: str, min_absence_s: int = 2 * HOUR
) -> DataFrame:
    """Return bikes absent from the feed for longer than a plausible ride, with their last known locations."""
    data = Warehouse(spark, data_dir)
    return fleet.missing_bikes(
        state.last_status(data),
        data.read("snapshots"),
        data.read("places"),
        min_absence_s,
    )


def longest_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 bikes with the longest dwell time since their last movement, stored or inferred from sightings."""
    data = Warehouse(spark, data_dir)
    movements_df = stack(
        data.read("bike_movement"),
        movements.find_displacements(data.read("bike_status")),
    )
    return fleet.longest_dwell(
        state.last_status(data), data.read("bikes"), data.read("places"), movements_df
    )
