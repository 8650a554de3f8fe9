"""Upserts for individual dimension tables. Each is idempotent and handles late-arriving documents."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from velolake.operators import merges
from velolake.operators.frames import stack
from velolake.operators.joins import repartition_small_input
from velolake.plans import state
from velolake.plans.feeds import flat, read_landed_polls
from velolake.sources import metadata, polls
from velolake.sources.buckets import Upsert, collect_buckets, network_bucket_expr
from velolake.sources.catalog import TABLES
from velolake.sources.scratch import cached, materialize, scratch_scope
from velolake.sources.warehouse import PartitionOverwrite, Warehouse

# Change-detection hash over every field that determines a zone's row in `zones`.
_ZONE_DIGEST_EXPR = """unhex(sha2(to_json(
    struct(domain, city_uid, zone_source, zone_type, name, geometry_digest, properties_digest)), 256)) AS digest"""


def merge_country(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each network's operator details from the landed polls, keeping the latest version."""
    data = Warehouse(spark, data_dir)
    return _upsert(
        data,
        output,
        "countries",
        "domain",
        polls.extract_countries(read_landed_polls(data, "country")),
    )


def merge_city(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert cities from the landed polls, keeping the latest version."""
    data = Warehouse(spark, data_dir)
    return _upsert(
        data,
        output,
        "cities",
        "city_uid",
        polls.city_rows(read_landed_polls(data, "city")),
    )


def merge_station(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert official stations into `places`. Stations no longer in the feed are retained."""
    merge_fn = partial(merges.merge_rows, key="place_uid")
    return _upsert_buckets(
        Warehouse(spark, data_dir),
        output,
        "places",
        "place",
        polls.station_rows,
        merge_fn,
    )


def merge_bike(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the bike dimension, preserving existing attributes that a poll omits."""
    return _upsert_buckets(
        Warehouse(spark, data_dir),
        output,
        "bikes",
        "bike",
        polls.bike_rows,
        merges.merge_bikes,
    )


def register_vehicle_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert missing vehicle types referenced by bikes, and return the types in use, indicating which are new."""
    data = Warehouse(spark, data_dir)
    warehouse = Warehouse.for_writing(spark, output, data)
    used_types_df = materialize(
        merges.get_types_in_use(
            warehouse.read("bikes"), polls.bike_rows(read_landed_polls(data, "bike"))
        )
    )
    warehouse.commit(
        append={
            "vehicle_types": merges.find_missing_types(
                warehouse.read("vehicle_types"), used_types_df
            )
        }
    )
    return used_types_df


def refresh_zones(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert service zones from both GeoJSON feeds. Invalid documents are recorded in `skipped_documents`."""
    data = Warehouse(spark, data_dir)
    warehouse = Warehouse.for_writing(spark, output, data)
    load_zones(warehouse, data.read("meta_feeds"))
    last_seen_df = warehouse.read("zone_versions").select(
        "zone_id", "version.fetched_at"
    )
    return flat(warehouse.read("zones").join(last_seen_df, "zone_id"))


def refresh_vehicle_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert vehicle-type descriptions from the GBFS feeds. Invalid documents are recorded in `skipped_documents`."""
    data = Warehouse(spark, data_dir)
    warehouse = Warehouse.for_writing(spark, output, data)
    load_vehicle_types(warehouse, data.read("meta_feeds"))
    return flat(warehouse.read("vehicle_types"))


def load_zones(warehouse: Warehouse, meta_feeds: DataFrame) -> None:
    """Upsert zones from `meta_feeds`, rewriting geometry only where zones have changed.

    Feeds resend their zones on every fetch. The narrow `zone_versions` table tracks each zone's latest document
    and content hash, which are used to detect late-arriving documents and unchanged zones.
    """
    bucket_expr = network_bucket_expr(warehouse.spark)
    with scratch_scope(), cached(
        metadata.parse_zone_documents(repartition_small_input(meta_feeds))
    ) as documents:
        incoming_df = metadata.extract_zones(documents).selectExpr(
            "*", _ZONE_DIGEST_EXPR, bucket_expr
        )
        incoming_df = materialize(merges.get_latest_by_key(incoming_df, "zone_id"))
        versions_df = incoming_df.select(
            *TABLES["zone_versions"].schema.names, "bucket"
        )
        versions_upsert = Upsert(
            warehouse,
            "zone_versions",
            versions_df,
            collect_buckets(incoming_df),
            _read_legacy_zone_versions(warehouse),
        )
        existing_df = versions_upsert.stored().selectExpr(
            "zone_id", "digest AS known_digest", "version AS known_version"
        )
        newer_df = incoming_df.join(existing_df, "zone_id", "left").filter(
            "(version <= known_version) IS NOT TRUE"
        )

        def merge_zone_versions() -> PartitionOverwrite | None:
            is_up_to_date = warehouse.has("zone_versions") and newer_df.isEmpty()
            return (
                None
                if is_up_to_date
                else versions_upsert.merged(partial(merges.merge_rows, key="zone_id"))
            )

        def merge_changed_zones() -> PartitionOverwrite | None:
            changed_df = newer_df.filter("NOT digest <=> known_digest").select(
                *TABLES["zones"].schema.names, "bucket"
            )
            if not (affected_buckets := collect_buckets(changed_df)):
                return None
            return Upsert(warehouse, "zones", changed_df, affected_buckets).merged(
                partial(merges.overwrite_rows, key="zone_id")
            )

        warehouse.commit(
            append={
                "skipped_documents": partial(
                    _get_newly_skipped_documents, warehouse, documents
                )
            },
            replace_periods={
                "zone_versions": merge_zone_versions,
                "zones": merge_changed_zones,
            },
        )


def load_vehicle_types(warehouse: Warehouse, meta_feeds: DataFrame) -> None:
    """Upsert vehicle-type descriptions from `meta_feeds`.

    A feed is processed only once its GBFS index is available, and either may arrive in a later load. Both are
    therefore persisted, and stored documents that share a `refresh_id` with the new batch are reprocessed.
    """
    candidates_df = new_df = meta_feeds.filter(f"source IN {metadata.GBFS_SOURCES}")
    if warehouse.has("gbfs_documents"):
        period_keys = {
            str(key)
            for (key,) in new_df.selectExpr(TABLES["gbfs_documents"].period_key)
            .distinct()
            .collect()
        }
        existing_df = warehouse.read_periods("gbfs_documents", period_keys.__contains__)
        candidates_df = stack(
            new_df,
            existing_df.join(new_df.select("refresh_id"), "refresh_id", "left_semi"),
        )
        new_df = new_df.join(existing_df, "fetch_id", "left_anti")
    with cached(metadata.gbfs_documents(candidates_df)) as documents:
        feeds_df = metadata.filter_vehicle_type_feeds(documents)
        merged_df = merges.merge_vehicle_types(
            warehouse.read("vehicle_types"), metadata.extract_vehicle_types(feeds_df)
        )
        get_skipped = partial(
            _get_newly_skipped_documents,
            warehouse,
            stack(feeds_df, metadata.filter_gbfs_indexes(documents)),
        )
        warehouse.commit(
            {"skipped_documents": get_skipped, "gbfs_documents": new_df},
            replace={"vehicle_types": merged_df},
        )


def _upsert(
    data: Warehouse, output: str | None, table: str, key: str, updates_df: DataFrame
) -> DataFrame:
    warehouse = Warehouse.for_writing(data.spark, output, data)
    warehouse.commit(
        replace={table: merges.merge_rows(warehouse.read(table), updates_df, key)}
    )
    return flat(warehouse.read(table))


def _upsert_buckets(
    data: Warehouse,
    output: str | None,
    table: str,
    level: str,
    extract_fn: Callable,
    merge_fn: Callable,
) -> DataFrame:
    warehouse = Warehouse.for_writing(data.spark, output, data)
    bucket_expr = network_bucket_expr(data.spark)
    landed_df = data.read("live_polls")
    updates_df = extract_fn(
        polls.parse_polls(repartition_small_input(landed_df), (level,)), bucket_expr
    )
    upsert = Upsert(
        warehouse, table, updates_df, collect_buckets(landed_df.selectExpr(bucket_expr))
    )
    warehouse.commit(replace_periods={table: upsert.merged(merge_fn)})
    return flat(warehouse.read(table))


def _read_legacy_zone_versions(warehouse: Warehouse) -> DataFrame | None:
    """Read versions from `zones` if the warehouse uses the legacy layout, which has no `zone_versions` table."""
    if warehouse.has("zone_versions") or not warehouse.has("zones"):
        return None
    empty_versions_df = warehouse.read("zone_versions")
    return stack(empty_versions_df, warehouse.read_as_stored("zones")).select(
        empty_versions_df.columns
    )


def _get_newly_skipped_documents(
    warehouse: Warehouse, documents: DataFrame
) -> DataFrame:
    skipped_df = metadata.get_skipped_documents(documents)
    if not warehouse.has("skipped_documents"):
        return skipped_df
    return skipped_df.join(
        state.read_overlapping_ranges(warehouse, "skipped_documents", skipped_df),
        "fetch_id",
        "left_anti",
    )
