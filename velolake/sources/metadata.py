"""Parse landed metadata documents: GeoJSON service zones and GBFS vehicle types.

Each parser flags invalid documents with a `skip_reason` and continues processing the rest.
"""

from pyspark.sql import DataFrame

from velolake.functions.documents import (
    TEXT,
    TEXT_OR_NUMBER,
    filled_text,
    object_json,
    parse_object,
    value_digest,
)
from velolake.functions.expressions import once

ZONE_SOURCES = ("zone-service", "flexzone")
GBFS_SOURCES = ("gbfs-index", "gbfs-feed")

# Schemas for a zone feed, a GBFS vehicle type, and a GBFS index or feed.
_ZONE_FEED_SCHEMA = {
    "features": [{"id": "variant", "properties": "variant", "geometry": "variant"}]
}
_VEHICLE_TYPE_SCHEMA = {
    "vehicle_type_id": TEXT_OR_NUMBER,
    "name": TEXT,
    "form_factor": TEXT,
    "propulsion_type": TEXT,
    "max_range_meters": "int",
    "_description": TEXT,
    "rider_capacity": "int",
    "vehicle_image": TEXT,
}
_GBFS_DOCUMENT_SCHEMA = {
    "data": {
        "en": {"feeds": [{"name": TEXT, "url": TEXT}]},
        "vehicle_types": [_VEHICLE_TYPE_SCHEMA],
    }
}

_LINEAGE_COLUMNS = ("fetch_id", "domain", "source", "url", "fetched_at")
_VERSION_EXPR = "struct(fetched_at, fetch_id AS document_id, position) AS version"


def parse_zone_documents(meta_feeds_df: DataFrame) -> DataFrame:
    """Parse documents from both zone feeds and extract their `features`."""
    documents = _parsed(
        meta_feeds_df.filter(f"source IN {ZONE_SOURCES}"), _ZONE_FEED_SCHEMA
    )
    return documents.selectExpr(
        "* EXCEPT (document)",
        "document.features",
        """CASE
            WHEN document IS NULL THEN 'bad_json'
            WHEN document.features IS NULL THEN 'no_features'
        END AS skip_reason""",
    )


def extract_zones(documents: DataFrame) -> DataFrame:
    """Extract features that have an ID and a geometry. The two feeds store the ID and type in different fields."""

    def property_expr(name: str, data_type: str) -> str:
        return f"try_variant_get(feature.properties, '$.{name}', '{data_type}')"

    id_exprs = (
        "feature.id",
        property_expr("flexzoneId", "variant"),
        property_expr("name", "variant"),
    )
    coordinates_expr = "to_json(try_variant_get(feature.geometry, '$.coordinates'))"
    zones_df = documents.selectExpr(
        "* EXCEPT (features)", "posexplode(features) AS (position, feature)"
    ).selectExpr(
        f"coalesce({', '.join(map(filled_text, id_exprs))}) AS zone_id",
        "domain",
        "city_uid",
        "source AS zone_source",
        f"coalesce(nullif({property_expr('type', 'string')}, ''), {property_expr('category', 'string')}) AS zone_type",
        f"{property_expr('name', 'string')} AS name",
        "try_variant_get(feature.geometry, '$.type', 'string') AS geometry_type",
        # At any nesting depth, a coordinate pair is an array that starts with a number.
        rf"coalesce(regexp_count({coordinates_expr}, r'\[[-0-9]'), 0) AS vertices",
        "fetched_at",
        f"{object_json('feature.geometry')} AS geometry",
        f"{object_json('feature.properties')} AS properties",
        *(
            f"{value_digest(f'feature.{field}')} AS {field}_digest"
            for field in ("geometry", "properties")
        ),
        _VERSION_EXPR,
    )
    return zones_df.filter("zone_id IS NOT NULL AND geometry <> '{}'")


def gbfs_documents(meta_feeds_df: DataFrame) -> DataFrame:
    """Parse GBFS documents, adding `items` for feeds and `feed_url` (first English `vehicle_types` entry) for indexes."""
    documents = _parsed(
        meta_feeds_df.filter(f"source IN {GBFS_SOURCES}"), _GBFS_DOCUMENT_SCHEMA
    ).selectExpr(
        "* EXCEPT (document)",
        "document IS NULL AS unreadable",
        "get(filter(document.data.en.feeds, feed -> feed.name = 'vehicle_types'), 0).url AS feed_url",
        "document.data.vehicle_types AS items",
    )
    return documents.selectExpr(
        "* EXCEPT (unreadable)",
        """CASE
            WHEN unreadable THEN 'bad_json'
            WHEN source = 'gbfs-index' THEN if(feed_url IS NULL, 'no_feed_listed', NULL)
            WHEN items IS NULL THEN 'no_items'
            WHEN exists(items, item -> item.vehicle_type_id IS NULL) THEN 'item_without_id'
        END AS skip_reason""",
    )


def filter_gbfs_indexes(documents: DataFrame) -> DataFrame:
    return documents.filter("source = 'gbfs-index'")


def filter_vehicle_type_feeds(documents: DataFrame) -> DataFrame:
    """Keep only feeds referenced by an index from the same refresh."""
    indexed_urls_df = (
        filter_gbfs_indexes(documents)
        .selectExpr("refresh_id", "feed_url AS url")
        .distinct()
    )
    feeds_df = documents.filter("source = 'gbfs-feed'").dropDuplicates(["fetch_id"])
    return feeds_df.join(indexed_urls_df, ["refresh_id", "url"], "left_semi")


def extract_vehicle_types(documents: DataFrame) -> DataFrame:
    """Explode the vehicle types of feeds that were not skipped."""
    items_df = documents.filter("skip_reason IS NULL").selectExpr(
        "fetch_id", "fetched_at", "posexplode(items) AS (position, item)"
    )
    return items_df.selectExpr(
        *(f"item.{name} AS {name.lstrip('_')}" for name in _VEHICLE_TYPE_SCHEMA),
        _VERSION_EXPR,
    )


def summarize_documents(documents: DataFrame, array_column: str) -> DataFrame:
    """Return one row per document with the size of its `array_column`."""
    return documents.selectExpr(
        *_LINEAGE_COLUMNS,
        f"array_size({array_column}) AS {array_column}",
        "skip_reason",
    ).distinct()


def get_skipped_documents(documents: DataFrame) -> DataFrame:
    """Return one row per skipped document for the `skipped_documents` table."""
    return (
        documents.filter("skip_reason IS NOT NULL")
        .select(*_LINEAGE_COLUMNS, "skip_reason")
        .distinct()
    )


def _parsed(documents: DataFrame, schema: dict) -> DataFrame:
    return documents.selectExpr(
        "* EXCEPT (payload)", f"{once(parse_object('payload', schema))} AS document"
    )
