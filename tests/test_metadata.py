import json

from tests.support import (
    assert_same_rows,
    at,
    list_parquet_files,
    create_df,
    collect_records,
    values,
    write_tables,
)
from velolake.plans.dimensions import load_zones, refresh_vehicle_types, refresh_zones
from velolake.sources.warehouse import Warehouse

POINT = {"type": "Point", "coordinates": [8.4, 49.0]}
TRIANGLE = [[0, 0], [-1, 0], [0, 1.5], [0, 0]]


def document(fetch_id, source, body, seconds=0, refresh_id=1, url="feeds/types"):
    payload = body if isinstance(body, str) else json.dumps(body)
    return (fetch_id, refresh_id, "north", source, 1, url, at(seconds), payload)


def zones(*features):
    return {"features": [{"geometry": POINT, **feature} for feature in features]}


def index(*urls):
    return {
        "data": {
            "en": {
                "feeds": [
                    {"name": "other", "url": "feeds/other"},
                    *({"name": "vehicle_types", "url": url} for url in urls),
                ]
            }
        }
    }


def vehicle_types_payload(*items):
    return {"data": {"vehicle_types": list(items)}}


def test_parses_zone_ids_types_and_vertex_counts(spark, tmp_path):
    feed = zones(
        {"id": 0, "properties": {"flexzoneId": 9, "type": "", "category": "fee"}},
        {
            "id": "0",
            "geometry": {
                "type": "MultiPolygon",
                "coordinates": [[TRIANGLE, TRIANGLE], [TRIANGLE]],
            },
        },
        {
            "id": False,
            "properties": {
                "flexzoneId": "",
                "name": "Park",
                "type": "ban",
                "category": "fee",
            },
        },
        {"id": "", "properties": []},
        {"id": "hollow", "geometry": {}},
        {"id": "nowhere", "geometry": None},
    )
    result = refresh_zones(
        spark, write_tables(tmp_path, meta_feeds=[document(1, "flexzone", feed)])
    )
    assert values(result, "zone_id", "zone_type", "vertices") == [
        ("0", None, 12),
        ("9", "fee", 1),
        ("Park", "ban", 1),
    ]


def test_keeps_latest_zone_across_loads_and_reports_invalid_documents(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    duplicate_zones = zones(
        {"id": 1, "properties": {"name": "first"}}, {"id": 1, "properties": {"fee": 2}}
    )
    landed_docs = [
        document(1, "zone-service", zones({"id": "1"}, {"id": 2})),
        document(2, "flexzone", duplicate_zones),
        document(3, "flexzone", "{"),
    ]
    late_docs = [
        document(
            4,
            "zone-service",
            zones({"id": 1, "properties": {"name": "late"}}),
            seconds=-60,
        ),
        *landed_docs[2:],
    ]
    first_result = refresh_zones(
        spark, write_tables(tmp_path / "a", meta_feeds=landed_docs), output_dir
    )
    assert_same_rows(
        collect_records(first_result),
        refresh_zones(
            spark, write_tables(tmp_path / "b", meta_feeds=late_docs), output_dir
        ),
    )

    warehouse = Warehouse(spark, output_dir)
    (latest_zone,) = warehouse.read("zones").filter("zone_id = '1'").collect()
    assert (latest_zone.zone_source, latest_zone.name) == ("flexzone", None)
    assert (json.loads(latest_zone.geometry), json.loads(latest_zone.properties)) == (
        POINT,
        {"fee": 2},
    )
    assert values(warehouse.read("skipped_documents"), "fetch_id", "skip_reason") == [
        (3, "bad_json")
    ]


def test_unchanged_zone_is_not_rewritten_but_supersedes_late_update(spark, tmp_path):
    def run_refresh(fetch_id, seconds, name):
        feed = zones({"id": 1, "properties": {"name": name}}, {"id": 2})
        input_dir = write_tables(
            tmp_path / str(fetch_id),
            meta_feeds=[document(fetch_id, "flexzone", feed, seconds)],
        )
        return values(
            refresh_zones(spark, input_dir, f"{tmp_path}/out").filter("zone_id = '1'"),
            "name",
            "fetched_at",
        )

    run_refresh(1, 0, "Park")
    original_files = list_parquet_files(tmp_path / "out/zones")
    assert (
        run_refresh(2, 120, "Park") == run_refresh(3, 60, "Late") == [("Park", at(120))]
    )
    assert list_parquet_files(tmp_path / "out/zones") == original_files
    assert run_refresh(4, 180, "Garden") == [("Garden", at(180))]


def test_legacy_schema_zones_keep_their_versions(spark, tmp_path):
    legacy_schema = "zone_id string, name string, version struct<fetched_at: timestamp, document_id: bigint, position: int>"
    create_df(
        spark, legacy_schema, [(zone_id, "Old", (at(60), 5, 0)) for zone_id in "12"]
    ).write.parquet(f"{tmp_path}/zones")
    landed_docs = [
        document(n, "flexzone", zones({"id": n, "properties": {"name": "New"}}), 50 * n)
        for n in (1, 2)
    ]
    warehouse = Warehouse.for_writing(spark, str(tmp_path))
    load_zones(warehouse, create_df(spark, "meta_feeds", landed_docs))
    assert values(
        warehouse.read("zones").join(warehouse.read("zone_versions"), "zone_id"), "name"
    ) == ["New", "Old"]


def test_vehicle_types_use_indexed_feed_and_merge_by_column(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    landed_docs = [
        document(1, "gbfs-index", index("feeds/types", "feeds/second")),
        document(
            2,
            "gbfs-feed",
            vehicle_types_payload(
                {
                    "vehicle_type_id": "5",
                    "name": "Old",
                    "rider_capacity": 1,
                    "_description": "Red",
                }
            ),
        ),
        document(
            3,
            "gbfs-feed",
            vehicle_types_payload(
                {"vehicle_type_id": "5", "name": "", "rider_capacity": "two"}
            ),
            seconds=60,
        ),
        document(
            4,
            "gbfs-feed",
            vehicle_types_payload({"vehicle_type_id": "6"}, {"name": "no id"}),
        ),
        document(
            5,
            "gbfs-feed",
            vehicle_types_payload({"vehicle_type_id": "7"}),
            url="feeds/second",
        ),
        document(6, "gbfs-index", index(), refresh_id=2),
        document(
            7,
            "gbfs-feed",
            vehicle_types_payload({"vehicle_type_id": "8"}),
            refresh_id=2,
        ),
    ]
    late_docs = [
        landed_docs[0],
        document(
            8,
            "gbfs-feed",
            vehicle_types_payload(
                {"vehicle_type_id": "5", "name": "Late", "_description": "Blue"}
            ),
            seconds=30,
        ),
    ]
    columns = ("vehicle_type_id", "name", "rider_capacity", "description")
    assert values(
        refresh_vehicle_types(
            spark, write_tables(tmp_path / "a", meta_feeds=landed_docs), output_dir
        ),
        *columns,
    ) == [("5", "", 1, "Red")]
    assert values(
        refresh_vehicle_types(
            spark, write_tables(tmp_path / "b", meta_feeds=late_docs), output_dir
        ),
        *columns,
    ) == [("5", "", 1, "Blue")]
    skipped_df = Warehouse(spark, output_dir).read("skipped_documents")
    assert values(skipped_df, "fetch_id", "skip_reason") == [
        (4, "item_without_id"),
        (6, "no_feed_listed"),
    ]
