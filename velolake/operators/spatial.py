"""Spatial joins of sightings with zones and stations, implemented as equi-joins on grid cells.

A parked bike reports the same position many times, so sightings are first aggregated by bike and position.
"""

from pyspark.sql import DataFrame

from velolake.functions import geodesy
from velolake.functions.expressions import let, once
from velolake.functions.numbers import is_finite
from velolake.operators.frames import stack, summarize
from velolake.operators.joins import lookup
from velolake.operators.places import stations
from velolake.sources.scratch import materialize

CATCHMENT_RADIUS_M = 500

_POSITION_COLUMNS = [
    "domain",
    "lat",
    "lng",
    "bike_number",
    "sightings",
    "free_floating",
]
_POLYGON_KEY = ["zone_id", "polygon_no"]
_IS_POLYGON = "geometry_type IN ('Polygon', 'MultiPolygon')"
_HAS_POSITION = f"{is_finite('lat')} AND {is_finite('lng')}"
_SMALLEST_CELL_DEGREES = 1e-6


def count_sightings_by_position(
    sightings: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Count sightings per network, position and bike.

    Positions are aggregated before the join, and only snapshot ID and bike number are shuffled to resolve each
    bike's network. Bikes without a unique network fall back to a row-level join with the snapshots.
    """
    with_position = sightings.filter(_HAS_POSITION).selectExpr(
        "snapshot_id", "lat", "lng", "bike_number", "place_uid IS NULL AS is_free"
    )
    snapshot_domains = snapshots.select("snapshot_id", "domain")
    count_exprs = ("count(*)", "count_if(is_free)")
    bike_domains = materialize(_get_bike_domains(with_position, snapshot_domains))
    position_counts = summarize(
        with_position, _POSITION_COLUMNS[1:4], *count_exprs
    ).toDF(*_POSITION_COLUMNS[1:])
    resolved = lookup(
        position_counts, bike_domains.dropna(), ["bike_number"], "inner", costly=True
    )
    unresolved = lookup(
        with_position,
        bike_domains.filter("domain IS NULL").drop("domain"),
        ["bike_number"],
        "left_semi",
    )
    unresolved = lookup(
        stack(unresolved, with_position.filter("bike_number IS NULL")),
        snapshot_domains,
        ["snapshot_id"],
        "inner",
    )
    return resolved.select(_POSITION_COLUMNS).union(
        summarize(unresolved, _POSITION_COLUMNS[:4], *count_exprs)
    )


def join_points_to_zones(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Join each distinct point (`domain`, `lat`, `lng`) to the `zone_id` of every containing zone in its domain.

    Candidate polygons are pruned by bounding box, and their edges by latitude band. Containment uses
    ray casting: a point is inside a ring if an eastward ray crosses an odd number of the ring's edges.
    """
    point_columns = points.columns
    edges = materialize(_split_edges_by_band(zones.filter(_IS_POLYGON)))
    boxes = edges.select(
        "domain", *_POLYGON_KEY, "west", "east", "south", "north", "band_height"
    ).distinct()
    bands = summarize(
        edges,
        [*_POLYGON_KEY, "band"],
        "collect_list(struct(ring_no, x1, y1, x2, y2)) AS edges",
    )
    candidates = lookup(
        _join_points_to_boxes(points, boxes),
        bands,
        [*_POLYGON_KEY, "band"],
        "inner",
        costly=True,
    )
    crosses_ray = "(e.y1 > lat) <> (e.y2 > lat) AND lng < e.x1 + (e.x2 - e.x1) * try_divide(lat - e.y1, e.y2 - e.y1)"
    containing_rings = "filter(array_distinct(crossed), ring -> (size(crossed) - size(array_remove(crossed, ring))) & 1 = 1)"
    # Ring 0 is the exterior ring; a point inside any other ring is in a hole.
    is_inside = let(
        "crossed",
        f"filter(edges, e -> {crosses_ray}).ring_no",
        f"{containing_rings} = array(0)",
    )
    return candidates.filter(is_inside).select(*point_columns, "zone_id").distinct()


def find_returns_outside_zones(returns: DataFrame, zones: DataFrame) -> DataFrame:
    """Return movements that end outside every polygon zone of their `domain`, skipping domains with no such zones."""
    join_keys = ["domain", "end_lat", "end_lng"]
    domains = zones.filter(_IS_POLYGON).select("domain").distinct()
    candidates = materialize(lookup(returns, domains, ["domain"], "inner", costly=True))
    end_points = (
        candidates.select(join_keys)
        .distinct()
        .toDF("domain", "lat", "lng")
        .filter(_HAS_POSITION)
    )
    points_in_zones = (
        join_points_to_zones(end_points, zones)
        .drop("zone_id")
        .distinct()
        .toDF(*join_keys)
    )
    return lookup(candidates, points_in_zones, join_keys, "left_anti").select(
        returns.columns
    )


def geofence(zones: DataFrame, sightings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count the sightings and distinct bikes inside each polygon zone of their own network."""
    return summarize(
        stack(
            zones.filter(_IS_POLYGON).select("zone_id", "zone_type"),
            join_points_to_zones(
                count_sightings_by_position(sightings, snapshots), zones
            ),
        ),
        ["zone_id"],
        "max(zone_type) AS zone_type",
        "coalesce(sum(sightings), 0) AS sightings",
        "coalesce(sum(free_floating), 0) AS free_floating_sightings",
        "count(DISTINCT bike_number) AS bikes",
    )


def compute_catchment(
    sightings: DataFrame,
    snapshots: DataFrame,
    places: DataFrame,
    cities: DataFrame,
    radius_m: int = CATCHMENT_RADIUS_M,
) -> DataFrame:
    """Free-floating sightings by the nearest station of their network, if one lies within the radius.

    The grid is made of earth-centred cubes, which know no pole and no date line. A cube is as wide as
    a station's reach, so each station is listed in eight cubes and each stand looks into one.
    """
    search_radius_m = radius_m + 1
    cube_size_m = 2 * (radius_m + 1)
    axes = dict(zip(("cube_x", "cube_y", "cube_z"), geodesy.to_ecef("lat", "lng")))
    station_points = (
        stations(places)
        .filter(_HAS_POSITION)
        .select("place_uid", "city_uid", "lat", "lng")
    )
    station_points = lookup(
        station_points, cities.select("city_uid", "domain"), ["city_uid"], "inner"
    )
    # Deduplicate stations with identical coordinates, since the lowest UID always wins the tie-break.
    station_points = summarize(
        station_points, ["domain", "lat", "lng"], "min(place_uid) AS place_uid"
    )
    for axis, coord in axes.items():
        bounds = f"floor(({coord} - {search_radius_m}) / {cube_size_m}), floor(({coord} + {search_radius_m}) / {cube_size_m})"
        station_points = station_points.selectExpr(
            "*", f"explode(sequence({bounds})) AS {axis}"
        )
    station_points = materialize(
        station_points.selectExpr(
            "domain", *axes, "place_uid", "lat AS station_lat", "lng AS station_lng"
        )
    )

    free_floating = count_sightings_by_position(
        sightings.filter("place_uid IS NULL"), snapshots
    )
    probes = free_floating.selectExpr(
        "*",
        *(f"floor({coord} / {cube_size_m}) AS {axis}" for axis, coord in axes.items()),
    )
    within_radius = (
        lookup(probes, station_points, ["domain", *axes], "inner", costly=True)
        .selectExpr(
            *_POSITION_COLUMNS,
            "place_uid",
            f"{once(geodesy.distance_m('lat', 'lng', 'station_lat', 'station_lng'))} AS metres",
        )
        .filter(f"metres <= {radius_m}")
    )
    return summarize(
        summarize(
            within_radius,
            _POSITION_COLUMNS,
            "min(struct(metres, place_uid)) AS nearest",
        ),
        ["nearest.place_uid AS place_uid"],
        "sum(sightings) AS sightings",
        "count(DISTINCT bike_number) AS bikes",
        "sum(sightings * nearest.metres) / sum(sightings) AS avg_distance_m",
    )


def _get_bike_domains(sightings: DataFrame, snapshot_domains: DataFrame) -> DataFrame:
    """Return each bike's `domain`, or null unless all its snapshots are stored exactly once, under that domain."""
    deduplicated = summarize(
        snapshot_domains, snapshot_domains.columns, "count(*) = 1 AS is_single"
    )
    joined = lookup(
        sightings.select("snapshot_id", "bike_number"), deduplicated, ["snapshot_id"]
    ).drop("snapshot_id")
    domain_expr = (
        "if(count(*) = 1 AND bool_and(is_single), max(domain), NULL) AS domain"
    )
    return summarize(joined.distinct(), ["bike_number"], domain_expr)


def _split_edges_by_band(zones: DataFrame) -> DataFrame:
    """Return one row per polygon edge and latitude band it intersects, with the polygon's bounding box.

    The band height is the polygon's mean edge height, so each edge yields about two rows regardless of ring length.
    """
    rings_type = "array<array<array<double>>>"
    polygons = f"""if(geometry_type = 'Polygon',
        array(from_json(geometry, 'coordinates {rings_type}').coordinates),
        from_json(geometry, 'coordinates array<{rings_type}>').coordinates)"""
    next_vertex = "get(ring, pmod(i + 1, size(ring)))"
    edge = f"""named_struct('ring_no', ring_no, 'x1', get(point, 0), 'y1', get(point, 1),
        'x2', get({next_vertex}, 0), 'y2', get({next_vertex}, 1))"""
    edges = f"flatten(array_compact(transform(rings, (ring, ring_no) -> transform(ring, (point, i) -> {edge}))))"
    valid_edges = f"filter({edges}, e -> {is_finite('e.x1 + e.y1 + e.x2 + e.y2')})"
    return (
        zones.selectExpr(
            "domain", "zone_id", f"posexplode({polygons}) AS (polygon_no, rings)"
        )
        .selectExpr("domain", *_POLYGON_KEY, f"{once(valid_edges)} AS edges")
        .selectExpr(
            "*",
            "array_min(edges.x1) AS west",
            "array_max(edges.x1) AS east",
            "array_min(edges.y1) AS south",
            "array_max(edges.y1) AS north",
            "try_divide(aggregate(edges, 0D, (rise, e) -> rise + abs(e.y2 - e.y1)), size(edges)) AS band_height",
        )
        .filter("band_height > 0")
        .selectExpr("* EXCEPT (edges)", "inline(edges)")
        .selectExpr(
            "*",
            f"explode(sequence({_latitude_band_expr('y1')}, {_latitude_band_expr('y2')})) AS band",
        )
    )


def _join_points_to_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join points to the polygons whose bounding box contains them, and add the point's `band` in that polygon.

    Each box is indexed at the grid level with the smallest power-of-two cell size that fits it, so it overlaps
    at most four cells. A point probes one cell at each grid level that its network uses.
    """
    extent = f"greatest(east - west, north - south, {_SMALLEST_CELL_DEGREES}D)"
    boxes_with_level = boxes.selectExpr("*", f"int(ceil(log2({extent}))) AS level")

    def cell_expr(degrees: str) -> str:
        return f"floor({degrees} / pow(2, level))"

    box_cells = boxes_with_level.selectExpr(
        "*", f"explode(sequence({cell_expr('west')}, {cell_expr('east')})) AS cell_x"
    ).selectExpr(
        "*", f"explode(sequence({cell_expr('south')}, {cell_expr('north')})) AS cell_y"
    )
    grid_levels = boxes_with_level.select("domain", "level").distinct()
    probes = lookup(points, grid_levels, ["domain"], "inner", costly=True).selectExpr(
        "*", f"{cell_expr('lng')} AS cell_x", f"{cell_expr('lat')} AS cell_y"
    )
    return (
        lookup(probes, box_cells, ["domain", "level", "cell_x", "cell_y"], "inner")
        .filter("lng BETWEEN west AND east AND lat BETWEEN south AND north")
        .selectExpr(
            *points.columns, *_POLYGON_KEY, f"{_latitude_band_expr('lat')} AS band"
        )
    )


def _latitude_band_expr(latitude: str) -> str:
    return f"floor(({latitude} - south) / band_height)"
