"""Test the graph algorithms, and the station reports built on them, against reference implementations."""

import heapq
import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.support import create_df, values
from velolake.operators import graphs
from velolake.plans import station_reports


def reference_pagerank(nodes, weights):
    index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for (src, dst), weight in weights.items():
        transitions[index[src], index[dst]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transitions.T,
                np.full(len(nodes), 0.15 / len(nodes)),
            ),
        )
    )


def reference_components(nodes, edges):
    component = {node: {node} for node in nodes}
    for a, b in edges:
        if component[a] is not component[b]:
            component[a] |= component[b]
            component.update(dict.fromkeys(component[b], component[a]))
    return component


def reference_shortest_paths(origins, weights):
    distances = {}
    queue = [(0, 0, origin) for origin in sorted(origins)]
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = (cost, hops)
            for (src, dst), weight in weights.items():
                if src == node:
                    heapq.heappush(queue, (cost + weight, hops + 1, dst))
    return distances


def make_graph(spark, num_nodes, weights):
    edges = [(*pair, weight) for pair, weight in weights.items()]
    return spark.range(num_nodes), create_df(
        spark, "src bigint, dst bigint, weight bigint", edges
    )


def group_nodes_by_label(labels_df):
    members = defaultdict(list)
    for node, label in values(labels_df, "id", "label"):
        members[label].append(node)
    return sorted(members.values())


@pytest.fixture
def tiny_slices(monkeypatch):
    monkeypatch.setattr(graphs, "SLICE_EDGES", 2)


@pytest.fixture(scope="module")
def station_cities(duck):
    return dict(
        duck.sql("SELECT place_uid, city_uid FROM places WHERE spot").fetchall()
    )


@pytest.fixture(scope="module")
def trips(duck, station_cities):
    movements = duck.sql(
        "SELECT start_place_uid, end_place_uid, duration_seconds FROM bike_movement WHERE distance_m >= 60"
    )
    return [
        (src, dst, seconds)
        for src, dst, seconds in movements.fetchall()
        if src != dst and {src, dst} <= station_cities.keys()
    ]


def test_page_rank_with_hub_cycle_and_dangling_nodes(spark, tiny_slices):
    weights = {
        (0, 1): 1,
        (1, 2): 1,
        (2, 3): 1,
        (3, 0): 1,
        (4, 0): 90,
        **{(4, spoke): spoke for spoke in range(5, 11)},
    }
    scores = dict(values(graphs.page_rank(*make_graph(spark, 12, weights))))
    assert scores == pytest.approx(reference_pagerank(range(12), weights), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_connected_components_of_long_chains(spark):
    edges = dict.fromkeys([*pairwise(range(700)), *pairwise(range(999, 700, -1))], 1)
    assert group_nodes_by_label(
        graphs.connected_components(*make_graph(spark, 1000, edges))
    ) == [
        list(range(700)),
        [700],
        list(range(701, 1000)),
    ]


def test_shortest_paths_prefer_fewer_hops_at_equal_cost(spark, tiny_slices):
    rng = random.Random(2)
    weights = {
        pair: rng.randint(1, 3)
        for pair in rng.sample(list(combinations(range(15), 2)), 40)
    }
    weights |= dict.fromkeys(pairwise([0, *range(15, 26)]), 1)
    paths_df = graphs.shortest_paths(*make_graph(spark, 30, weights), spark.range(1))
    expected = dict.fromkeys(range(30), (None, None)) | reference_shortest_paths(
        [0], weights
    )
    assert {node: (cost, hops) for node, cost, hops in values(paths_df)} == expected


def test_communities_recover_planted_partition_in_connected_graph(spark):
    rng = random.Random(4)
    planted_communities = [list(range(first, first + 12)) for first in range(0, 60, 12)]
    weights = {tuple(rng.sample(range(60), 2)): rng.randint(1, 3) for _ in range(80)}
    weights |= {
        pair: rng.randint(3, 12)
        for community in planted_communities
        for pair in combinations(community, 2)
    }
    assert len(reference_components(range(60), weights)[0]) == 60
    assert group_nodes_by_label(
        graphs.communities(*make_graph(spark, 61, weights))
    ) == [*planted_communities, [60]]


def test_hub_does_not_merge_all_adjacent_cliques(spark):
    cliques = [list(range(first, first + 8)) for first in range(1, 161, 8)]
    weights = {pair: 3 for clique in cliques for pair in combinations(clique, 2)} | {
        (0, n): 4 for n in range(1, 161)
    }
    hub_community, *other_communities = group_nodes_by_label(
        graphs.communities(*make_graph(spark, 161, weights))
    )
    # The hub's community needs at least three cliques for half of its edge weight to be internal.
    assert len(hub_community) == 1 + 3 * 8
    assert len(other_communities) == 17 and all(
        community in cliques for community in other_communities
    )


def test_station_rank(spark, data_dir, station_cities, trips):
    ranks = values(station_reports.station_rank(spark, data_dir))
    expected = reference_pagerank(station_cities, Counter(trip[:2] for trip in trips))
    assert {uid: score for uid, score, _, _ in ranks} == pytest.approx(
        expected, rel=1e-3
    )
    departures, arrivals = (Counter(trip[i] for trip in trips) for i in (0, 1))
    assert all(
        (trips_in, trips_out) == (arrivals[uid], departures[uid])
        for uid, _, trips_in, trips_out in ranks
    )


def test_service_areas(spark, data_dir, station_cities, trips):
    edges = [
        pair
        for pair, count in Counter(tuple(sorted(trip[:2])) for trip in trips).items()
        if count >= 3
    ]
    expected = [
        (uid, min(area), len(area))
        for uid, area in reference_components(station_cities, edges).items()
    ]
    assert values(station_reports.service_areas(spark, data_dir)) == sorted(expected)


def test_station_ride_times(spark, data_dir, station_cities, trips):
    durations = defaultdict(list)
    departures = defaultdict(Counter)
    for src, dst, seconds in trips:
        if (
            (seconds or 0) > 0
            and station_cities[src] is not None
            and station_cities[src] == station_cities[dst]
        ):
            durations[src, dst].append(seconds)
            departures[station_cities[src]][src] += 1
    origins = {
        city: min((-count, uid) for uid, count in counts.items())[1]
        for city, counts in departures.items()
    }
    ride_times = reference_shortest_paths(
        origins.values(),
        {edge: statistics.median_low(times) for edge, times in durations.items()},
    )
    expected = [
        (uid, city, origins[city], *ride_times.get(uid, (None, None)))
        for uid, city in station_cities.items()
        if city in origins
    ]
    assert values(station_reports.station_ride_times(spark, data_dir)) == sorted(
        expected
    )


def test_station_communities_have_mostly_internal_trips(
    spark, data_dir, station_cities, trips
):
    rows = values(station_reports.station_communities(spark, data_dir))
    labels = {row[0]: row[1] for row in rows}
    assert len(rows) == len(labels) and labels.keys() == station_cities.keys()
    total_counts = Counter(labels[uid] for trip in trips for uid in trip[:2])
    internal_counts = Counter(
        labels[uid]
        for src, dst, _ in trips
        if labels[src] == labels[dst]
        for uid in (src, dst)
    )
    assert all(
        2 * internal_counts[label] >= count for label, count in total_counts.items()
    )
    assert (
        sum(row[4] for row in rows) == internal_counts.total() and len(total_counts) > 1
    )


def test_parking_clusters(spark, data_dir, duck, station_cities):
    cells = defaultdict(list)
    for uid, lat, lng in duck.sql(
        "SELECT end_place_uid, end_lat, end_lng FROM bike_movement WHERE distance_m >= 60"
    ).fetchall():
        if uid not in station_cities and None not in (lat, lng):
            cells[round(lat / 0.001), round(lng / 0.001)].append((lat, lng))
    dense_cells = {cell for cell, points in cells.items() if len(points) >= 3}
    edges = [
        ((y, x), (y + dy, x + dx))
        for y, x in dense_cells
        for dy in (-1, 0, 1)
        for dx in (-1, 0, 1)
        if (y + dy, x + dx) in dense_cells
    ]
    expected = []
    for cell, cluster in sorted(reference_components(dense_cells, edges).items()):
        if cell == min(cluster):
            points = [point for member in cluster for point in cells[member]]
            expected.append(
                pytest.approx(
                    (*cell, len(cluster), len(points), *np.mean(points, axis=0)),
                    abs=1e-9,
                )
            )
    assert values(station_reports.parking_clusters(spark, data_dir)) == expected


def test_page_rank_never_broadcasts_graph(spark, monkeypatch):
    plans = []
    original_materialize = graphs.materialize

    def materialize_spy(df):
        if "target" in df.columns:
            df.collect()
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    scores = graphs.page_rank(*make_graph(spark, 2, {(0, 1): 1, (1, 0): 1}))
    assert dict(values(scores)) == pytest.approx({0: 0.5, 1: 0.5})
    assert plans and not any("BroadcastExchange" in plan for plan in plans)


@pytest.mark.parametrize("hubs, partners", [(1, 1000), (2, 4)])
def test_hub_lookahead_finds_same_communities_in_fewer_passes(
    spark, monkeypatch, hubs, partners
):
    pairs = range(hubs, hubs + 32 * hubs, 2)
    weights = {(n, n + 1): 8 + n % 3 for n in pairs} | {
        (n // 2 % hubs, n): 2 for n in pairs
    }
    weights |= {(n + 1, n + 3): 1 for n in pairs[:-1:5]}
    weights |= {(hub, 100 + 2 * n + hub): 4 for hub in range(hubs) for n in range(12)}
    weights |= {(n, n + 50): 500 for n in range(100, 124)}
    pass_counts = []
    original_labelled = graphs._labelled
    monkeypatch.setattr(
        graphs,
        "_labelled",
        lambda nodes, merges: pass_counts.append(len(merges))
        or original_labelled(nodes, merges),
    )
    monkeypatch.setattr(graphs, "_AHEAD_PARTNERS", partners)
    lookahead_labels = values(
        graphs.communities(*make_graph(spark, 174, weights)), "id", "label"
    )
    monkeypatch.setattr(graphs, "_AHEAD_GROUPS", 0)
    assert lookahead_labels == values(
        graphs.communities(*make_graph(spark, 174, weights)), "id", "label"
    )
    assert pass_counts[0] < pass_counts[1]
