import math
import random

import numpy as np
import pytest

from tests.support import create_df, values
from velolake.functions import geodesy

COORDINATE_COLUMNS = ("lat1", "lng1", "lat2", "lng2")
LINE_SCHEMA = "id int, lat1 double, lng1 double, lat2 double, lng2 double"
QUARTER_MERIDIAN_M = 10_001_965.729


def measure(spark, lines, expression):
    df = create_df(
        spark, LINE_SCHEMA, [(line_id, *line) for line_id, line in enumerate(lines)]
    )
    return [result for _, result in values(df, "id", expression)]


def geodesic_destination(lat, lng, azimuth, distance_m, steps=2000):
    """Compute the endpoint of a geodesic by integrating its differential equations with Runge-Kutta (RK4)."""
    a = geodesy.EQUATOR_RADIUS_M
    e2 = geodesy.FLATTENING * (2 - geodesy.FLATTENING)

    def derivative(state):
        phi, _, alpha = state
        w = np.sqrt(1 - e2 * np.sin(phi) ** 2)
        lng_rate = np.sin(alpha) * w / (a * np.cos(phi))
        return np.array(
            [np.cos(alpha) * w**3 / (a * (1 - e2)), lng_rate, lng_rate * np.sin(phi)]
        )

    state, h = np.radians([lat, lng, azimuth]), np.array(distance_m) / steps
    for _ in range(steps):
        k1 = derivative(state)
        k2 = derivative(state + h / 2 * k1)
        k3 = derivative(state + h / 2 * k2)
        state = state + h / 6 * (k1 + 2 * k2 + 2 * k3 + derivative(state + h * k3))
    return np.degrees(state[0]), (np.degrees(state[1]) + 180) % 360 - 180


def test_known_distances(spark):
    known_distances = {
        (49, 8.4, 49, 8.4): 0,
        (49, 8.4, 49.001, 8.4): 111.2097,
        (49, 8.4, 49, 8.5): 7317.1788,
        (49, 8.4, 49.1, 8.5): 13308.3461,
        (0, 0, 0, 1): geodesy.EQUATOR_RADIUS_M * math.pi / 180,
        (0, 179.9995, 0, -179.9995): geodesy.EQUATOR_RADIUS_M * math.pi / 180_000,
        (0, 12, 90, 0): QUARTER_MERIDIAN_M,
        (90, 0, -90, 0): 2 * QUARTER_MERIDIAN_M,
        (0, 0, 0, 180): 2 * QUARTER_MERIDIAN_M,
        (35, 20, -35, -160): 2 * QUARTER_MERIDIAN_M,
        (-30, 0, 29.9, 179.8): 19_989_832.8276,
    }
    assert measure(
        spark, known_distances, geodesy.geodesic_m(*COORDINATE_COLUMNS)
    ) == pytest.approx(list(known_distances.values()), abs=1e-3)


def test_matches_numerical_integration_for_short_and_long_distances(spark):
    rng = random.Random(1)
    starts = [
        (
            rng.uniform(-65, 65),
            rng.uniform(-180, 180),
            rng.choice((-1, 1)) * rng.uniform(20, 160),
        )
        for _ in range(600)
    ]
    distances = [10 ** rng.uniform(0, 7.28) for _ in starts]
    lats, lngs, azimuths = zip(*starts)
    lines = list(
        zip(lats, lngs, *geodesic_destination(lats, lngs, azimuths, distances))
    )
    assert measure(
        spark, lines, geodesy.geodesic_m(*COORDINATE_COLUMNS)
    ) == pytest.approx(distances, abs=2e-5, rel=1e-10)


def test_threshold_applies_to_rounded_ellipsoidal_distance(spark):
    lines = [(49, 8.4, 49.0005, 8.4), (49, 8.4, 49, 8.400815), (89.9, 0, 89.900533, 0)]
    assert measure(spark, lines, geodesy.distance_m(*COORDINATE_COLUMNS)) == [
        56,
        60,
        60,
    ]
    assert measure(spark, lines, geodesy.approx_distance_m(*COORDINATE_COLUMNS)) == [
        56,
        60,
        60,
    ]
    assert measure(
        spark, lines, geodesy.may_reach_distance(*COORDINATE_COLUMNS, 60)
    ) == [False, True, True]


def test_invalid_coordinates_return_null_distance(spark):
    lines = [
        (None, 8, 49, 8),
        (49, 8, 49, None),
        (math.nan, 8, 49, 8),
        (49, math.inf, 49, 8),
    ]
    assert measure(spark, lines, geodesy.distance_m(*COORDINATE_COLUMNS)) == [None] * 4
    assert (
        measure(spark, lines, geodesy.approx_distance_m(*COORDINATE_COLUMNS))
        == [None] * 4
    )
