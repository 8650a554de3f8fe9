"""Station and zone reports for rebalancing and station placement planning."""

from pyspark.sql import DataFrame, SparkSession

from velolake.functions.times import ALL_TIME, TimeRange
from velolake.operators import (
    domains,
    merges,
    movements,
    network,
    sketches,
    spatial,
    stations,
)
from velolake.operators.joins import repartition_small_input
from velolake.plans import state
from velolake.plans.feeds import read_landed_polls
from velolake.sources import metadata, polls
from velolake.sources.warehouse import Warehouse


def station_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes to a station's location, name, capacity or city in the landed polls."""
    return stations.changes(
        polls.station_rows(read_landed_polls(Warehouse(spark, data_dir), "place"))
    )


def station_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every period in which a station had no bikes available to rent."""
    source = Warehouse(spark, data_dir)
    return stations.find_stockouts(source.read("place_status"), source.read("places"))


def station_supply_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical bike count and availability rate per station and bike type."""
    source = Warehouse(spark, data_dir)
    return stations.compute_supply_by_type(
        source.read("place_status"), source.read("places")
    )


def station_daily_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily departures, arrivals and required starting inventory at midnight."""
    return stations.compute_daily_imbalance(
        *_read_movements_and_places(spark, data_dir)
    )


def approx_distinct_bikes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    during: TimeRange = ALL_TIME,
) -> DataFrame:
    """Store a cardinality sketch per station and day, and estimate distinct bike counts from the sketches alone.

    Only months that overlap `during` are recomputed; the estimates cover all stored sketches.
    """
    source = Warehouse(spark, data_dir)
    warehouse = Warehouse.for_writing(spark, output)
    daily_sketches = sketches.build_daily_bike_sketches(
        source.read("bike_status", during.whole_months()), source.read("places")
    )
    warehouse.commit(replace_periods={"station_bike_sketches": daily_sketches})
    return sketches.estimate_distinct_bikes(warehouse.read("station_bike_sketches"))


def approx_station_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of available bikes per station and hour of day."""
    source = Warehouse(spark, data_dir)
    return sketches.compute_availability_quantiles(
        source.read("place_status"), source.read("places")
    )


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's most frequent destinations without counting every station pair."""
    return sketches.find_frequent_destinations(
        network.get_station_trips(*_read_movements_and_places(spark, data_dir))
    )


def station_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by PageRank to show where bikes end up in the long run."""
    return network.compute_station_pagerank(
        *_read_movements_and_places(spark, data_dir)
    )


def service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of stations that regularly exchange bikes."""
    return network.find_service_areas(*_read_movements_and_places(spark, data_dir))


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of stations that mostly exchange bikes internally, for use as rebalancing districts."""
    return network.detect_station_communities(
        *_read_movements_and_places(spark, data_dir)
    )


def station_ride_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest ride time from each city's busiest station to its other stations."""
    return network.compute_shortest_ride_times(
        *_read_movements_and_places(spark, data_dir)
    )


def parking_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of frequent off-station parking as candidate sites for new stations."""
    return network.find_parking_clusters(*_read_movements_and_places(spark, data_dir))


def station_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-floating sightings by their nearest station, to see where riders park just outside one."""
    source = Warehouse(spark, data_dir)
    return spatial.compute_catchment(
        source.read("bike_status"),
        source.read("snapshots"),
        source.read("places"),
        source.read("cities"),
    )


def zone_geofence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sightings and bikes inside each service zone."""
    source = Warehouse(spark, data_dir)
    return spatial.geofence(
        _read_zones(source), source.read("bike_status"), source.read("snapshots")
    )


def returns_outside_zones(
    spark: SparkSession, data_dir: str, during: TimeRange = ALL_TIME
) -> DataFrame:
    """Find rides that end outside all of their network's service zones, as the basis for return fees."""
    source = Warehouse(spark, data_dir)
    rides = movements.filter_valid_movements(
        source.read("bike_movement", during)
    ).filter("end_lat + end_lng IS NOT NULL")
    returns = domains.attribute_movements(
        rides,
        source.read("snapshots"),
        state.last_status(source),
        source.read("places"),
        source.read("cities"),
    )
    columns = "movement_id bike_number domain end_fetched_at end_place_uid end_lat end_lng distance_m at_station"
    return spatial.find_returns_outside_zones(
        returns.select(columns.split()), _read_zones(source)
    )


def _read_zones(source: Warehouse) -> DataFrame:
    """Read the zone table, falling back to the landed zone documents if it does not exist."""
    if source.has("zones"):
        return source.read("zones")
    return merges.get_latest_by_key(
        metadata.extract_zones(
            metadata.parse_zone_documents(
                repartition_small_input(source.read("meta_feeds"))
            )
        ),
        "zone_id",
    )


def _read_movements_and_places(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    source = Warehouse(spark, data_dir)
    return source.read("bike_movement"), source.read("places")
