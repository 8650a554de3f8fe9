"""Flatten landed documents into the rows a load would store, for inspection or export."""

from pyspark.sql import DataFrame, SparkSession

from velolake.functions.documents import integer_entries
from velolake.operators import drift
from velolake.operators.joins import deduplicate_keys, repartition_small_input
from velolake.sources import metadata, polls
from velolake.sources.scratch import cached, materialize
from velolake.sources.warehouse import Warehouse

_TYPE_COUNTS_EXPR = f"transform({integer_entries('bike_types')}, entry -> entry.key || '=' || entry.value)"
_FLATTEN_EXPRS = {
    "bounds": "bounds.*",
    "lock_types": "array_join(lock_types, ',') AS lock_types",
    "bike_types": f"array_join({_TYPE_COUNTS_EXPR}, ',') AS bike_types",
}
_STORAGE_ONLY_COLUMNS = (
    "version",
    "versions",
    "place_types",
    "geometry",
    "properties",
    "geometry_digest",
    "properties_digest",
)


def read_landed_polls(data: Warehouse, *levels: str) -> DataFrame:
    """Read and validate the landed polls, parsing the fields at the given nesting levels."""
    return polls.parse_polls(repartition_small_input(data.read("live_polls")), levels)


def flat(df: DataFrame) -> DataFrame:
    """Flatten rows to scalar columns for reporting, dropping free-form JSON and merge metadata."""
    return df.selectExpr(
        *(
            _FLATTEN_EXPRS.get(name, name)
            for name in df.columns
            if name not in _STORAGE_ONLY_COLUMNS
        )
    )


def live_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each landed poll's size, source network, record counts and validation status."""
    return polls.summarize_polls(
        read_landed_polls(Warehouse(spark, data_dir))
    ).distinct()


def snapshot_archive(
    spark: SparkSession, data_dir: str, store_raw_json: bool = True
) -> DataFrame:
    """Return one snapshot row per accepted poll, including the raw payload if `store_raw_json` is true."""
    return polls.extract_snapshots(
        polls.parse_polls(_read_deduplicated_polls(spark, data_dir), levels=()),
        store_raw_json,
    )


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data types and first-seen time of each network's feed fields, including those the load ignores."""
    return drift.profile_fields(_read_deduplicated_polls(spark, data_dir))


def country_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operator details from each accepted poll."""
    return _flatten_by_poll(
        polls.extract_countries(
            read_landed_polls(Warehouse(spark, data_dir), "country")
        )
    )


def city_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attributes of each city in each accepted poll."""
    return _flatten_by_poll(
        polls.city_rows(read_landed_polls(Warehouse(spark, data_dir), "city"))
    )


def station_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attributes of each station in each accepted poll."""
    return _flatten_by_poll(
        polls.station_rows(read_landed_polls(Warehouse(spark, data_dir), "place"))
    )


def bike_attribute_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the equipment attributes of each numbered bike in each accepted poll."""
    return _flatten_by_poll(
        polls.bike_rows(read_landed_polls(Warehouse(spark, data_dir), "bike"))
    )


def city_status_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one availability row per accepted poll and city."""
    return flat(
        polls.city_status_rows(read_landed_polls(Warehouse(spark, data_dir), "city"))
    ).distinct()


def station_status_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of status counts per accepted poll and station."""
    return flat(
        polls.extract_station_status(
            read_landed_polls(Warehouse(spark, data_dir), "place")
        )
    ).distinct()


def bike_sighting_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sighting per accepted poll and numbered bike, at a station or free-floating."""
    return polls.extract_sightings(
        read_landed_polls(Warehouse(spark, data_dir), "bike")
    ).distinct()


def zone_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each landed zone document with its feature count or skip reason."""
    documents = metadata.parse_zone_documents(
        repartition_small_input(Warehouse(spark, data_dir).read("meta_feeds"))
    )
    return metadata.summarize_documents(documents, "features")


def gbfs_feed_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each vehicle-type feed referenced by a GBFS index, with its item count and any skip reason."""
    documents = metadata.gbfs_documents(Warehouse(spark, data_dir).read("meta_feeds"))
    return metadata.summarize_documents(
        metadata.filter_vehicle_type_feeds(documents), "items"
    )


def zone_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid features from the zone documents, before deduplication by zone ID."""
    documents = metadata.parse_zone_documents(
        repartition_small_input(Warehouse(spark, data_dir).read("meta_feeds"))
    )
    return _flatten_by_document(metadata.extract_zones(documents))


def zone_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each service zone was added, updated or removed. The `zones` table does not retain this history."""
    with cached(
        metadata.parse_zone_documents(
            repartition_small_input(Warehouse(spark, data_dir).read("meta_feeds"))
        )
    ) as documents:
        zones_df = materialize(
            metadata.extract_zones(documents).drop("geometry", "properties")
        )
        return drift.detect_zone_changes(
            materialize(documents.drop("features")), zones_df
        )


def vehicle_type_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all items from the vehicle-type feeds referenced by a GBFS index."""
    documents = metadata.gbfs_documents(Warehouse(spark, data_dir).read("meta_feeds"))
    return _flatten_by_document(
        metadata.extract_vehicle_types(metadata.filter_vehicle_type_feeds(documents))
    )


def _read_deduplicated_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    landed_df = Warehouse(spark, data_dir).read("live_polls")
    return repartition_small_input(
        deduplicate_keys(
            landed_df,
            landed_df.groupBy("snapshot_id").count().filter("count > 1").drop("count"),
        )
    )


def _flatten_by_poll(df: DataFrame) -> DataFrame:
    return flat(
        df.selectExpr("version.document_id AS snapshot_id", "version.fetched_at", "*")
    ).distinct()


def _flatten_by_document(df: DataFrame) -> DataFrame:
    return flat(
        df.selectExpr("version.document_id AS fetch_id", "version.position", "*")
    ).distinct()
