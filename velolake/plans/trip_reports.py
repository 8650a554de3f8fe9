"""Trip reports. Time ranges filter movements by their end time."""

from pyspark.sql import DataFrame, SparkSession

from velolake.functions.times import ALL_TIME, TimeRange
from velolake.operators import movements, sketches, trips
from velolake.sources.warehouse import Warehouse

TOP_ROUTES = 10
OD_PAIRS = 50


def hourly_trip_stats(
    spark: SparkSession, data_dir: str, during: TimeRange = ALL_TIME
) -> DataFrame:
    """Return the trip count, mean distance and mean duration for each hour."""
    return trips.compute_hourly_stats(
        Warehouse(spark, data_dir).read("bike_movement", during)
    )


def trips_per_day(
    spark: SparkSession, data_dir: str, during: TimeRange = ALL_TIME
) -> DataFrame:
    """Count trips per UTC day."""
    return trips.count_daily_trips(
        Warehouse(spark, data_dir).read("bike_movement", during)
    )


def trip_distance_histogram(
    spark: SparkSession, data_dir: str, during: TimeRange = ALL_TIME
) -> DataFrame:
    """Count trips by distance, in 1,000 m bins up to 10 km."""
    return trips.build_distance_histogram(
        Warehouse(spark, data_dir).read("bike_movement", during)
    )


def trip_duration_histogram(
    spark: SparkSession, data_dir: str, during: TimeRange = ALL_TIME
) -> DataFrame:
    """Count trips by duration, in five-minute bins up to an hour."""
    return trips.build_duration_histogram(
        Warehouse(spark, data_dir).read("bike_movement", during)
    )


def approx_trip_quantiles(
    spark: SparkSession, data_dir: str, during: TimeRange = ALL_TIME
) -> DataFrame:
    """Return the approximate median and tail quantiles of trip distance and duration for each day."""
    return sketches.compute_trip_quantiles(
        Warehouse(spark, data_dir).read("bike_movement", during)
    )


def top_routes(
    spark: SparkSession, data_dir: str, during: TimeRange = ALL_TIME
) -> DataFrame:
    """Return the ten busiest routes, inferred from raw sightings."""
    warehouse = Warehouse(spark, data_dir)
    # A movement may start long before the range, so filter sightings by the upper bound only.
    displacements_df = movements.find_displacements(
        warehouse.read("bike_status", TimeRange(end=during.end))
    )
    return trips.find_busiest_routes(
        displacements_df.filter(during.holds("end_fetched_at")),
        warehouse.read("places"),
        TOP_ROUTES,
    )


def od_matrix(
    spark: SparkSession, data_dir: str, during: TimeRange = ALL_TIME
) -> DataFrame:
    """Return the 50 busiest origin-destination pairs among stored movements."""
    warehouse = Warehouse(spark, data_dir)
    return trips.find_busiest_routes(
        warehouse.read("bike_movement", during), warehouse.read("places"), OD_PAIRS
    )


def route_flow_lines(
    spark: SparkSession, data_dir: str, during: TimeRange = ALL_TIME
) -> DataFrame:
    """Return the 100 busiest origin-destination lines as GeoJSON for a flow map."""
    return trips.build_flow_lines(
        Warehouse(spark, data_dir).read("bike_movement", during)
    )


def station_net_flow(
    spark: SparkSession, data_dir: str, during: TimeRange = ALL_TIME
) -> DataFrame:
    """Return the 20 places with the highest net inflow of bikes."""
    warehouse = Warehouse(spark, data_dir)
    return trips.compute_net_flow(
        warehouse.read("bike_movement", during), warehouse.read("places")
    )


def rebalancing_suspects(
    spark: SparkSession, data_dir: str, during: TimeRange = ALL_TIME
) -> DataFrame:
    """Return the 50 latest movements likely caused by rebalancing vans."""
    warehouse = Warehouse(spark, data_dir)
    return trips.rebalancing_suspects(
        warehouse.read("bike_movement", during), warehouse.read("places")
    )


def recent_movements(
    spark: SparkSession, data_dir: str, during: TimeRange = ALL_TIME
) -> DataFrame:
    """Return the 100 latest real movements, with place names."""
    warehouse = Warehouse(spark, data_dir)
    return trips.recent_movements(
        warehouse.read("bike_movement", during), warehouse.read("places")
    )


def parking_heatmap(
    spark: SparkSession, data_dir: str, during: TimeRange = ALL_TIME
) -> DataFrame:
    """Aggregate movement end positions on a 0.001-degree grid."""
    return trips.build_parking_heatmap(
        Warehouse(spark, data_dir).read("bike_movement", during)
    )
