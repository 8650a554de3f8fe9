"""End-to-end job tests on small inputs, with hand-computed results for ties, nulls and boundary values."""

import json

import pytest

from tests.feed_builders import city, make_poll, make_sighting, make_station
from tests.support import at, values, write_tables
from velolake.jobs import discover_jobs
from velolake.operators import metrics

JOBS = discover_jobs()
DEGREES_PER_METRE = 1 / 111_209.7
PLACES = [
    {
        "place_uid": 1,
        "city_uid": 1,
        "spot": True,
        "name": "Market",
        "lat": 49.0,
        "lng": 8.4,
    },
    {
        "place_uid": 2,
        "city_uid": 2,
        "spot": True,
        "name": "Market",
        "lat": 49.0,
        "lng": 8.4,
    },
    {"place_uid": 3, "city_uid": 1, "spot": False},
]
CITIES = [(1, "north", "Twin"), (2, "south", "Twin"), (3, "west", None)]
SNAPSHOTS = [
    (1, at(0), "north"),
    (2, at(7200), "north"),
    (3, at(1), "north"),
    (4, at(60), "south"),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, *args, **tables):
        defaults = {
            "places": PLACES,
            "cities": CITIES,
            "snapshots": SNAPSHOTS,
            "bikes": [],
            "bike_movement": [],
        }
        return JOBS[name](
            spark, write_tables(tmp_path / name, **defaults | tables), *args
        )

    return run_job


def north(metres):
    return None if metres is None else 49 + metres * DEGREES_PER_METRE


def move(movement_id, seconds, distance_m, duration_seconds=None, **fields):
    measures = {"distance_m": distance_m, "duration_seconds": duration_seconds}
    return {
        "movement_id": movement_id,
        "bike_number": "b1",
        "end_fetched_at": at(seconds),
        **measures,
        **fields,
    }


def make_counter_samples(metric, instance, increase, **labels):
    points = ((-300, 50), (0, 50 + increase))
    return [
        (metric, instance, json.dumps(labels), at(seconds), value)
        for seconds, value in points
    ]


def test_longest_dwell(run):
    bikes = [
        {"bike_number": number, "first_seen_at": at(-6000)}
        for number in ("b1", "b2", "b3", "retired")
    ]
    sightings = [
        make_sighting(3, 1230, 49, 1),
        *(
            make_sighting(n, 600 * n, north(metres), 3, "b2")
            for n, metres in enumerate((0, 60, 119, 119))
        ),
        make_sighting(1, 29, 49, None, "b3"),
        make_sighting(1, 0, 49, None, "unregistered"),
    ]
    result_df = run(
        "longest_dwell",
        bikes=bikes,
        bike_status=sightings,
        bike_movement=[move(1, 60, 5)],
    )
    ranking = list(map(tuple, result_df.collect()))
    assert ranking == [
        ("b3", "Free-floating", 100),
        ("b1", "Market", 20),
        ("b2", "Free-floating", 20),
    ]


def test_parking_spells(run):
    sightings = [
        make_sighting(n, 30.5 * n, north(metres), n)
        for n, metres in enumerate((None, 0, 59, None, 500, 560))
    ]
    spells_df = run("parking_spells", bike_status=sightings)
    assert values(
        spells_df, "spell_no", "dwell_seconds", "place_uid", "lat", "sightings"
    ) == [
        (1, 122, 0, None, 5),
        (2, 0, 5, north(560), 1),
    ]


def test_out_of_service_spells(run):
    active_flags = (True, False, None, False, True, False)
    sightings = [
        make_sighting(n, 60 * n, 49, active=flag, state=None if n == 1 else "broken")
        for n, flag in enumerate(active_flags)
    ]
    assert values(run("out_of_service_spells", bike_status=sightings)) == [
        ("b1", 1, None, at(60), at(180), at(240), None, 2),
        ("b1", 5, None, at(300), at(300), None, "broken", 1),
    ]


def test_battery_depletion(run):
    sightings = [
        make_sighting(1, 0, north(0), battery_pack_pct=90, pedelec_battery=1),
        make_sighting(2, 3600, north(2000), pedelec_battery=85),
        make_sighting(3, 7201, north(0), battery_pack_pct=10),
        make_sighting(4, 7260, north(500), battery_pack_pct=100),
        make_sighting(5, 7320, north(1000), battery_pack_pct=100),
        make_sighting(6, 7380, north(0)),
    ]
    assert values(run("battery_depletion", bike_status=sightings)) == [
        ("b1", None, 2, 1, 2500, 5, 2.0)
    ]


def test_jitter_profile(run):
    positions = (
        (0, 1),
        (0, None),
        (0, None),
        (7, None),
        (None, None),
        (7, None),
        (207, None),
        (900, 1),
    )
    sightings = [
        make_sighting(n, 60 * n, north(metres), place)
        for n, (metres, place) in enumerate(positions)
    ]
    assert values(run("jitter_profile", bike_status=sightings)) == [
        (0, 2, 1, 5),
        (7, 1, 1, 3),
        (200, 2, 1, 2),
    ]


def test_log_standard_audit(run):
    # Synthetic log records; all but the first violate the logging standard.
    valid_record = dict.fromkeys(
        ("service", "logger", "instance", "run_id", "msg"), "x"
    )
    valid_record |= {"ts": "2025-01-31T23:59:59.123Z", "level": "info", "env": "prod"}
    overrides = (
        {},
        {"level": "INFO"},
        {"level": None},
        {"level": "error", "env": "qa"},
        {"ts": "2025-01-31T23:59:59Z"},
    )
    contents = [
        json.dumps(valid_record | override)
        for override in (*overrides, {"logger": "app.lifecycle"})
    ]
    contents += ["plain text", '{"level":"info"},"x":1']
    lines = [
        ("c1", n, "fleet", "app", None, content) for n, content in enumerate(contents)
    ]
    ignored_lines = [lines[1], ("c2", 1, "fleet", "db", None, "text")]
    assert values(run("log_standard_audit", log_lines=lines + ignored_lines)) == [
        ("c1", 8, 2, 1, 1, 1, 1, 1, 1)
    ]


def test_failure_ratio_and_reasons(run):
    samples = [
        *make_counter_samples(metrics.ITERATIONS, "one", 6),
        *make_counter_samples(metrics.ITERATIONS, "two", 6),
        *make_counter_samples(metrics.FAILURES, "one", 3),
        *make_counter_samples(metrics.FAILURE_REASONS, "one", 3, reason="db"),
        *make_counter_samples(metrics.FAILURE_REASONS, "two", 6, reason="db"),
        *make_counter_samples(metrics.FAILURE_REASONS, "two", 0),
    ]
    assert values(run("failure_ratio", metric_samples=samples)) == [
        (at(0), 0.04, 0.01, 0.25)
    ]
    assert values(run("failures_by_reason", metric_samples=samples)) == [
        (at(0), "", 0.0),
        (at(0), "db", 0.03),
    ]


def test_latest_values_and_iteration_age(run):
    samples = [
        (metrics.UP, "one", "{}", at(seconds), value)
        for seconds, value in ((-9000, 1), (-5, None), (1, 0))
    ]
    samples += [
        (
            metrics.LAST_ITERATION,
            "one",
            "{}",
            at(seconds),
            at(seconds - 7.5).timestamp(),
        )
        for seconds in (-15, 0, 15)
    ]
    latest_df = run("latest_metric_values", at(0), metric_samples=samples)
    assert values(latest_df) == [(metrics.UP, "one", "{}", at(-9000), 1)]
    assert values(run("last_iteration_age", at(0), metric_samples=samples)) == [
        ("one", "{}", at(0), 7.5)
    ]


def test_station_count_mismatches(run):
    counts = ((1, 1, 1), (1, 2, 2), (1, 3, 5), (2, 1, None), (2, 2, 0))
    status = [
        {"snapshot_id": n, "fetched_at": at(n), "place_uid": place, "bikes": bikes}
        for n, place, bikes in counts
    ]
    sightings = [
        make_sighting(1, 1, 49, 1),
        make_sighting(2, 2, 49, 1),
        make_sighting(2, 2, 49, 2, "b2"),
        make_sighting(3, 3, 49, 1),
    ]
    result_df = run(
        "station_count_mismatches", place_status=status, bike_status=sightings
    )
    assert values(result_df) == [(1, 2, at(1), 2, 0, 2), (2, 2, at(2), 0, 1, -1)]


def test_city_availability_and_shortfall(run):
    polls = (
        (0, 1, 100, 75),
        (3599, 1, 100, 74),
        (60, 2, 0, 1),
        (60, 2, 10, None),
        (3600, 3, 5, 9),
        (0, 9, 4, 0),
    )
    status = [
        (1, at(seconds), uid, None, target, available)
        for seconds, uid, target, available in polls
    ]
    assert values(run("city_availability", city_status=status)) == [
        (at(0), "Twin", 50.0),
        (at(3600), None, 9.0),
    ]
    shortfall_df = run("fleet_shortfall", city_status=status)
    assert values(
        shortfall_df, "city_uid", "polls", "low_polls", "worst_shortfall", "city_name"
    ) == [
        (1, 2, 1, 26, "Twin"),
        (3, 1, 0, 0, None),
        (9, 1, 1, 4, None),
    ]


def test_station_hotspots(run):
    visits = [(0, 1, "b1"), (60, 2, "b1"), (99_000, 2, "b2"), (0, 3, "b1")]
    visits += [
        (-1, 1, "too early"),
        (0, None, "free-floating"),
        (0, 9, "at an unknown place"),
    ]
    sightings = [
        make_sighting(n, seconds, 49, place, number)
        for n, (seconds, place, number) in enumerate(visits)
    ]
    hotspots_df = run("station_hotspots", at(86_400), bike_status=sightings)
    assert values(hotspots_df) == [(None, None, None, 1), (49.0, 8.4, "Market", 2)]


def test_current_positions_and_missing_bikes(run):
    sightings = [
        make_sighting(1, 0, 49, 1),
        make_sighting(2, 7200, None, 3),
        make_sighting(1, 0, 49, 1, "gone"),
        make_sighting(3, 1, 49, 1, "nearly gone"),
        make_sighting(4, 60, 48, 2, "stale feed"),
        make_sighting(9, 9000, 49, 1, "no snapshot"),
    ]
    assert values(run("current_bike_positions", bike_status=sightings)) == [
        ("b1", "north", at(7200), True, None, 8.4, "Free-floating"),
        ("stale feed", "south", at(60), False, 48, 8.4, "Market"),
    ]
    assert values(run("missing_bikes", bike_status=sightings)) == [
        ("gone", "north", at(0), 7200, None, 49, 8.4, "Market")
    ]


def test_hourly_feed_quality_and_longest_gaps(run):
    poll_times = {"north": (0, 90.9, 181.9, 3600, 3600), "south": (1, 92)}
    polls = [
        (domain, seconds) for domain in poll_times for seconds in poll_times[domain]
    ]
    snapshots = [(n, at(seconds), domain) for n, (domain, seconds) in enumerate(polls)]
    assert values(run("hourly_feed_quality", snapshots=snapshots)) == [
        (at(0), 5, 91),
        (at(3600), 2, 3418),
    ]
    gaps_df = run("longest_gaps", snapshots=snapshots).select(
        "domain", "gap_seconds", "missing_count"
    )
    assert list(map(tuple, gaps_df.collect())) == [
        ("north", 3418, 55),
        ("south", 91, 0),
        ("north", 91, 0),
    ]


def test_rebalancing_suspects_and_recent_movements(run):
    latest_movements = [
        move(1, 9, 1499, 1),
        move(2, 9, 1500, 601),
        move(3, 9, 1500),
        move(4, 9, None, 1),
        move(5, 9, 59, 1),
    ]
    tied_movements = [
        move(n, 0, 1500, 600, start_place_uid=1, end_place_uid=3)
        for n in range(200, 9, -1)
    ]
    suspects_df = run(
        "rebalancing_suspects", bike_movement=latest_movements + tied_movements
    )
    assert values(suspects_df, "movement_id", "start_place", "end_place") == [
        (n, "Market", None) for n in range(10, 60)
    ]
    recent_df = run("recent_movements", bike_movement=latest_movements + tied_movements)
    assert values(recent_df, "movement_id") == [1, 2, 3, *range(10, 107)]
    assert values(
        recent_df.filter("movement_id = 10"), "start_location", "end_location"
    ) == [("Market", "Free-floating")]


def test_station_changes(run):
    versions = (
        (1, 0, 0, "Old"),
        (3, 60, 0, "Old"),
        (2, 120, 80, None),
        (2, 120, 80, None),
        (4, 180, 80, None),
    )
    polls = [
        make_poll(n, seconds, city(1, make_station(5, north(metres), name=name)))
        for n, seconds, metres, name in versions
    ]
    changes_df = run("station_changes", live_polls=polls)
    assert values(changes_df, "snapshot_id", "moved_m", "old_name", "new_name") == [
        (2, 80, "Old", None)
    ]


def test_returns_outside_zones(run):
    def make_square(low, high):
        return [[low, low], [high, low], [high, high], [low, high], [low, low]]

    zone = {
        "id": "z",
        "geometry": {
            "type": "Polygon",
            "coordinates": [make_square(0, 10), make_square(4, 6)],
        },
    }
    feeds = [
        (
            1,
            1,
            "north",
            "flexzone",
            1,
            "made-up",
            at(0),
            json.dumps({"features": [zone]}),
        )
    ]
    movements = [
        move(1, 0, 60, end_lat=1.0, end_lng=1.0, end_snapshot_id=1),
        move(2, 0, 60, end_lat=5.0, end_lng=5.0, end_snapshot_id=1, end_place_uid=2),
        move(3, 0, 59, end_lat=5.0, end_lng=5.0, end_snapshot_id=1),
        move(4, 0, 60, end_lat=5.0, end_snapshot_id=1),
        move(5, 0, 60, end_lat=20.0, end_lng=1.0, end_place_uid=1),
        move(
            6,
            0,
            60,
            end_lat=20.0,
            end_lng=1.0,
            start_place_uid=3,
            bike_number="never sighted",
        ),
        move(7, 0, 60, end_lat=20.0, end_lng=1.0, bike_number="never sighted"),
    ]
    result_df = run(
        "returns_outside_zones",
        meta_feeds=feeds,
        bike_movement=movements,
        bike_status=[make_sighting(4, 60, 49)],
    )
    assert values(result_df, "movement_id", "domain", "at_station") == [
        (2, "north", True),
        (6, "north", False),
    ]
