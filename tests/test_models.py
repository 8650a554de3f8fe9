"""Tests for the models on held-out data, against naive baselines, and on adversarial inputs."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from tests.support import at, create_df, values
from velolake.models import anomalies, durations, stockouts, usage_clusters
from velolake.settings import DEFAULT_TRIP_SPLIT
from velolake.sources.warehouse import Warehouse

IS_PAST_TRIP = f"start_fetched_at < timestamptz '{DEFAULT_TRIP_SPLIT}'"


@pytest.fixture(scope="module")
def data(spark, data_dir):
    return Warehouse(spark, data_dir)


def test_detects_injected_anomalies_among_normal_rides(spark):
    def make_movement(movement_id, metres, seconds, **overrides):
        start_offset = 300 * max(movement_id, 0)
        endpoint_fields = {
            "start_lat": 49.0,
            "start_lng": 8.4,
            "end_lat": 49 + metres / 111_210,
            "end_lng": 8.4,
            "start_place_uid": 1,
        }
        poll_fields = {
            "bike_number": f"b{movement_id}",
            "start_snapshot_id": movement_id,
            "end_snapshot_id": movement_id,
            "start_fetched_at": at(start_offset + movement_id),
            "end_fetched_at": at(start_offset + movement_id + seconds),
        }
        return {
            "movement_id": movement_id,
            "distance_m": metres,
            "duration_seconds": seconds,
            **endpoint_fields,
            **poll_fields,
            **overrides,
        }

    rng = random.Random(6)
    distances = [int(rng.lognormvariate(7, 0.6)) for _ in range(2000)]
    rides = [
        make_movement(
            movement_id, metres, int((60 + metres / 3) * rng.lognormvariate(0, 0.25))
        )
        for movement_id, metres in enumerate(distances)
    ]
    injected_by_finding = {
        "too_fast": [make_movement(-1, 2500, 60), make_movement(-14, 60_000, 4000)],
        "long_absence": [make_movement(-2, 800, 40_000, duration_seconds=None)],
        "too_far": [make_movement(-3, 60_000, 20_000)],
        "position_fault": [
            make_movement(-4, 900, 360, end_lat=0.0, end_lng=0.0),
            make_movement(-5, 900, 360, start_lat=49.05),
        ],
        # Simulate a van dropping off bikes a few metres and seconds apart.
        "convoy": [make_movement(-n, 870 + 3 * n, 300 + 9 * n) for n in range(6, 12)],
        "ordinary": [
            make_movement(-12, 900, 1, distance_m=None, end_lat=None),
            make_movement(-13, 5, 60),
        ],
    }
    expected = {
        row["movement_id"]: finding
        for finding, rows in injected_by_finding.items()
        for row in rows
    }
    movements = create_df(
        spark,
        "bike_movement",
        rides + [row for rows in injected_by_finding.values() for row in rows],
    )
    places = create_df(
        spark,
        "places",
        [{"place_uid": 1, "city_uid": 1, "spot": True, "lat": 49.0, "lng": 8.4}],
    )
    findings = dict(
        values(
            anomalies.score_movements(movements, places, create_df(spark, "bikes", [])),
            "movement_id",
            "finding",
        )
    )
    assert {
        movement_id: findings.pop(movement_id) for movement_id in expected
    } == expected
    assert Counter(findings.values())["ordinary"] >= 0.99 * len(rides)


def test_models_handle_insufficient_history(spark):
    places = create_df(spark, "places", [{"place_uid": 1, "spot": True}])
    ride = {
        "movement_id": 1,
        "distance_m": 900,
        "duration_seconds": 300,
        "start_fetched_at": at(0),
        "end_fetched_at": at(300),
        "end_place_uid": 1,
    }
    rides = create_df(spark, "bike_movement", [ride])
    place_status = create_df(
        spark,
        "place_status",
        [
            {
                "snapshot_id": n,
                "fetched_at": at(n),
                "place_uid": 1,
                "bikes_available_to_rent": 2,
            }
            for n in (1, 2)
        ],
    )
    assert values(
        durations.predict_durations(rides, create_df(spark, "bikes", []), at(0))
    ) == [(1, 300, 360.0)]
    assert values(stockouts.predict_risk(place_status, places, at(0)), "risk") == [0.0]
    assert values(
        usage_clusters.cluster_stations(rides, places, min_arrivals=1), "cluster_id"
    ) == [0]
