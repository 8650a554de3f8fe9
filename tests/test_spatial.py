import json
import math
import random
import re

from tests.support import at, create_df, values
from velolake.operators import spatial

SNAPSHOTS = [(1, at(0), "north"), (2, at(0), "south")]


def make_square(west, south, side):
    return [
        [west, south],
        [west + side, south],
        [west + side, south + side],
        [west, south + side],
        [west, south],
    ]


def make_zone(zone_id, geometry_type, coordinates):
    return {
        "zone_id": zone_id,
        "domain": "north",
        "geometry_type": geometry_type,
        "geometry": json.dumps({"coordinates": coordinates}),
    }


def sightings(spark, points):
    """Build a bike_status DataFrame with one bike per network (north and south) at each (lng, lat) point."""
    rows = [
        {
            "snapshot_id": snapshot_id,
            "bike_number": f"{snapshot_id}-{n}",
            "lng": lng,
            "lat": lat,
        }
        for snapshot_id in (1, 2)
        for n, (lng, lat) in enumerate(points)
    ]
    return create_df(spark, "bike_status", rows)


def count_sightings_by_zone(spark, zones, points):
    zone_counts_df = spatial.geofence(
        create_df(spark, "zones", zones),
        sightings(spark, points),
        create_df(spark, "snapshots", SNAPSHOTS),
    )
    return dict(values(zone_counts_df, "zone_id", "sightings"))


def test_geofence_handles_holes_overlaps_and_invalid_geometries(spark):
    zones = [
        make_zone(
            "holed",
            "Polygon",
            [make_square(-5, -5, 10), make_square(0, 0, 2)[::-1], make_square(1, 1, 2)],
        ),
        make_zone(
            "island",
            "MultiPolygon",
            [
                [make_square(-5, -5, 10), make_square(0, 0, 3)],
                [make_square(1, 1, 1)],
                [make_square(-4, -4, 2)],
            ],
        ),
        make_zone("world", "Polygon", [make_square(-180, -180, 360)[:-1]]),
        make_zone("flat", "Polygon", [[[0, 0], [5, 0], [0, 0]]]),
        make_zone("hollow", "Polygon", []),
        make_zone("point", "Point", [1, 1]),
    ]
    points = [
        (-3, -3),
        (0.5, 0.5),
        (1.5, 1.5),
        (-1, 2),
        (7, 0),
        (None, 1),
        (math.nan, 1),
    ]
    assert count_sightings_by_zone(spark, zones, points) == {
        "holed": 2,
        "island": 3,
        "world": 5,
        "flat": 0,
        "hollow": 0,
    }


def test_geofence_handles_concave_polygon_with_many_vertices(spark, no_broadcasts):
    def radius(angle):
        return 1 + 0.4 * math.sin(9 * angle)

    angles = [2 * math.pi * step / 20_000 for step in range(20_001)]
    ring = [
        [radius(angle) * math.cos(angle), radius(angle) * math.sin(angle)]
        for angle in angles
    ]
    rng = random.Random(5)
    points = [(rng.uniform(-1.5, 1.5), rng.uniform(-1.5, 1.5)) for _ in range(2000)]
    expected_count = sum(math.hypot(x, y) < radius(math.atan2(y, x)) for x, y in points)
    assert count_sightings_by_zone(
        spark, [make_zone("star", "Polygon", [ring])], points
    ) == {"star": expected_count}


def test_catchment_handles_radius_boundary_ties_and_antimeridian(spark):
    degrees_per_metre = 1 / 111_319.49
    station_lngs = {
        1: 100 * degrees_per_metre,
        2: -100 * degrees_per_metre,
        3: 179.9995,
        4: None,
    }
    places = [
        {"place_uid": uid, "city_uid": 1, "spot": True, "lat": 0, "lng": lng}
        for uid, lng in station_lngs.items()
    ]
    points = [
        (0, 0),
        (600.4 * degrees_per_metre, 0),
        (600.6 * degrees_per_metre, 0),
        (-130 * degrees_per_metre, 0),
        (-179.9995, 0),
    ]
    catchment_df = spatial.compute_catchment(
        sightings(spark, points),
        create_df(spark, "snapshots", SNAPSHOTS),
        create_df(spark, "places", places),
        create_df(spark, "cities", [(1, "north")]),
    )
    assert values(catchment_df) == [(1, 2, 2, 300.0), (2, 1, 1, 30.0), (3, 1, 1, 111.0)]


def test_position_counts_handle_network_changes_and_missing_snapshots(spark):
    snapshot_ids = {
        "stays": (1, 3),
        "roams": (1, 2, 3),
        "orphan": (1, 9),
        "lost": (9,),
        "twice": (4,),
        None: (2,),
    }
    rows = [
        {"snapshot_id": snapshot_id, "bike_number": bike, "lat": 1, "lng": 2}
        for bike in snapshot_ids
        for snapshot_id in snapshot_ids[bike]
    ]
    snapshots_df = create_df(
        spark,
        "snapshots",
        [*SNAPSHOTS, (3, at(60), "north"), *[(4, at(60), "south")] * 2],
    )
    result_df = spatial.count_sightings_by_position(
        create_df(spark, "bike_status", rows), snapshots_df
    )
    assert values(result_df, "bike_number", "domain", "sightings") == [
        (None, "south", 1),
        ("orphan", "north", 1),
        ("roams", "north", 2),
        ("roams", "south", 1),
        ("stays", "north", 2),
        ("twice", "south", 2),
    ]


def test_ray_crossings_are_counted_without_shuffle(spark):
    points_df = create_df(
        spark,
        "domain string, lat double, lng double",
        [("north", 1, 1), ("north", 1, 5)],
    )
    matched_df = spatial.join_points_to_zones(
        points_df,
        create_df(
            spark, "zones", [make_zone("town", "Polygon", [make_square(0, 0, 2)])]
        ),
    )
    assert values(matched_df) == [("north", 1, 1, "town")]
    assert not re.search(
        r"hashpartitioning\(.*ring_no",
        matched_df._jdf.queryExecution().executedPlan().toString(),
    )
