"""Graph analytics on the trip network: PageRank, service areas, communities, ride times and parking clusters."""

from pyspark.sql import DataFrame

from velolake.operators import graphs
from velolake.operators.frames import stack, summarize
from velolake.operators.joins import lookup, lookup_endpoints
from velolake.operators.movements import filter_valid_movements
from velolake.operators.places import stations
from velolake.operators.trips import with_end_cell
from velolake.sources.scratch import materialize

_EDGE_EXPRS = ["start_place_uid AS src", "end_place_uid AS dst"]


def get_station_trips(movements: DataFrame, places: DataFrame) -> DataFrame:
    """Return valid movements between two different stations, with the city of each endpoint."""
    trips = filter_valid_movements(movements).filter("start_place_uid <> end_place_uid")
    trips = trips.select(
        "movement_id", "start_place_uid", "end_place_uid", "duration_seconds"
    )
    return lookup_endpoints(
        trips, stations(places).select("place_uid", "city_uid"), "inner"
    )


def compute_station_pagerank(movements: DataFrame, places: DataFrame) -> DataFrame:
    """Compute each station's PageRank, the long-run distribution of bikes that follow the observed trips."""
    edges = materialize(_build_flow_edges(movements, places))
    trip_counts = edges.selectExpr(
        "stack(2, dst, weight, 0L, src, 0L, weight) AS (id, trips_in, trips_out)"
    )
    return summarize(
        stack(graphs.page_rank(_build_station_nodes(places), edges), trip_counts),
        ["id AS place_uid"],
        "max(score) AS score",
        "coalesce(sum(trips_in), 0) AS trips_in",
        "coalesce(sum(trips_out), 0) AS trips_out",
    )


def find_service_areas(
    movements: DataFrame, places: DataFrame, min_trips: int = 3
) -> DataFrame:
    """Find connected components over undirected edges with at least `min_trips`. Each area's id is its lowest uid."""
    edge_key = [
        "least(start_place_uid, end_place_uid) AS src",
        "greatest(start_place_uid, end_place_uid) AS dst",
    ]
    edges = summarize(
        get_station_trips(movements, places), edge_key, "count(*) AS trips"
    ).filter(f"trips >= {min_trips}")
    return _with_group_id_and_size(
        graphs.connected_components(_build_station_nodes(places), edges), "area"
    )


def detect_station_communities(movements: DataFrame, places: DataFrame) -> DataFrame:
    """Detect communities of stations whose trips are mostly internal. Each community's id is its lowest uid.

    `trips` counts a station's departures and arrivals, and `trips_inside` counts those within its community.
    """
    edges = materialize(_build_flow_edges(movements, places))
    members = materialize(
        _with_group_id_and_size(
            graphs.communities(_build_station_nodes(places), edges), "community"
        )
    )
    flows = edges.selectExpr("src AS start_place_uid", "dst AS end_place_uid", "weight")
    trip_counts = lookup_endpoints(
        flows, members.select("place_uid", "community_id")
    ).selectExpr(
        "explode(array(start_place_uid, end_place_uid)) AS place_uid",
        "weight",
        "start_community_id = end_community_id AS stays",
    )
    return summarize(
        stack(members, trip_counts),
        ["place_uid"],
        "max(community_id) AS community_id",
        "max(community_stations) AS community_stations",
        "coalesce(sum(weight), 0) AS trips",
        "sum(if(stays, weight, 0)) AS trips_inside",
    )


def compute_shortest_ride_times(movements: DataFrame, places: DataFrame) -> DataFrame:
    """Compute the shortest ride times from each city's busiest station, weighting edges by median trip duration."""
    trips = get_station_trips(movements, places).filter(
        "duration_seconds > 0 AND start_city_uid = end_city_uid"
    )
    # Compute the exact median from a histogram of whole seconds, which stays small even for high-volume edges.
    histogram = summarize(
        trips,
        [*_EDGE_EXPRS, "start_city_uid AS city_uid", "duration_seconds"],
        "count(*) AS n",
    ).selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY src, dst ORDER BY duration_seconds) AS up_to_here",
        "sum(n) OVER (PARTITION BY src, dst) AS trips",
    )
    upper_half = histogram.filter("2 * up_to_here >= trips")
    edges = materialize(
        summarize(
            upper_half,
            ["src", "dst", "city_uid", "trips"],
            "min(duration_seconds) AS weight",
        )
    )
    departures = summarize(edges, ["city_uid", "src"], "sum(trips) AS trips")
    origins = summarize(
        departures, ["city_uid"], "min(struct(-trips, src)).src AS origin_uid"
    )
    paths = graphs.shortest_paths(
        _build_station_nodes(places), edges, origins.selectExpr("origin_uid AS id")
    )
    return lookup(
        stations(places).select("place_uid", "city_uid"), origins, ["city_uid"], "inner"
    ).join(
        paths.selectExpr("id AS place_uid", "cost AS ride_seconds", "hops AS legs"),
        "place_uid",
        "left",
    )


def find_parking_clusters(
    movements: DataFrame, places: DataFrame, min_events: int = 3
) -> DataFrame:
    """Cluster adjacent grid cells that each have at least `min_events` rides ending outside a station."""
    dropoffs = filter_valid_movements(movements).select(
        "movement_id", "end_place_uid", "end_lat", "end_lng"
    )
    off_station = lookup(
        dropoffs,
        stations(places).selectExpr("place_uid AS end_place_uid"),
        ["end_place_uid"],
        "left_anti",
    )
    cells = summarize(
        with_end_cell(off_station),
        ["cell_lat", "cell_lng"],
        "count(*) AS events",
        "sum(end_lat) AS lats",
        "sum(end_lng) AS lngs",
    )
    dense_cells = materialize(
        cells.filter(f"events >= {min_events}").selectExpr(
            "struct(cell_lat, cell_lng) AS id", "events", "lats", "lngs"
        )
    )
    # Adjacency is symmetric, so checking four of the eight neighbours finds every edge.
    neighbours = ", ".join(
        f"struct(id.cell_lat + {lat_offset} AS cell_lat, id.cell_lng + {lng_offset} AS cell_lng)"
        for lat_offset, lng_offset in ((0, 1), (1, -1), (1, 0), (1, 1))
    )
    candidate_edges = dense_cells.selectExpr(
        "id AS src", f"explode(array({neighbours})) AS dst"
    )
    edges = candidate_edges.join(
        dense_cells.selectExpr("id AS dst"), "dst", "left_semi"
    )
    return summarize(
        graphs.connected_components(dense_cells, edges),
        ["label"],
        "min(id).cell_lat AS cell_lat",
        "min(id).cell_lng AS cell_lng",
        "count(*) AS cells",
        "sum(events) AS parking_events",
        "sum(lats) / sum(events) AS latitude",
        "sum(lngs) / sum(events) AS longitude",
    ).drop("label")


def _build_station_nodes(places: DataFrame) -> DataFrame:
    return stations(places).selectExpr("place_uid AS id")


def _build_flow_edges(movements: DataFrame, places: DataFrame) -> DataFrame:
    return summarize(
        get_station_trips(movements, places), _EDGE_EXPRS, "count(*) AS weight"
    )


def _with_group_id_and_size(labelled_nodes: DataFrame, prefix: str) -> DataFrame:
    """Return each station with its group's id (the lowest station uid) and size."""
    labelled_nodes = materialize(labelled_nodes)
    groups = summarize(
        labelled_nodes,
        ["label"],
        f"min(id) AS {prefix}_id",
        f"count(*) AS {prefix}_stations",
    )
    return lookup(labelled_nodes, groups, ["label"]).selectExpr(
        "id AS place_uid", f"{prefix}_id", f"{prefix}_stations"
    )
