"""Per-bike reports for maintenance and fleet planning."""

from pyspark.sql import DataFrame, SparkSession

from velolake.operators import bikes
from velolake.sources.warehouse import Warehouse


def parking_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each bike's history into parking periods between movements."""
    return bikes.parking_spells(Warehouse(spark, data_dir).read("bike_status"))


def out_of_service_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period in which a bike was out of service, with its onboard computer."""
    warehouse = Warehouse(spark, data_dir)
    return bikes.out_of_service_spells(
        warehouse.read("bike_status"), warehouse.read("bikes")
    )


def battery_depletion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute battery consumption per kilometre for each e-bike, to identify weak batteries."""
    warehouse = Warehouse(spark, data_dir)
    return bikes.battery_depletion(
        warehouse.read("bike_status"), warehouse.read("bikes")
    )


def bike_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bike's utilization, ranked within its bike type."""
    warehouse = Warehouse(spark, data_dir)
    return bikes.compute_utilization(
        warehouse.read("bikes"), warehouse.read("bike_movement")
    )
