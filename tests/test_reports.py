"""Tests for edge cases in the fleet, trip, bike and station reports that the sample tables may not cover."""

import pytest

from tests.feed_builders import make_sighting
from tests.support import at, create_df, values, write_tables
from velolake.operators import audits, bikes, fleet, stations, trips
from velolake.plans import fleet_reports, maintenance

PLACES = [
    {"place_uid": 1, "spot": True, "name": "Market"},
    {"place_uid": 2, "spot": True, "name": "Market"},
    {"place_uid": 3, "spot": True, "name": "market"},
    {"place_uid": 4, "spot": None},
]


@pytest.fixture
def places(spark):
    return create_df(spark, "places", PLACES)


def make_movements_df(spark, *rows):
    """Build a movements DataFrame from (start uid, end uid, metres, start second, end second) tuples."""
    columns = (
        "start_place_uid",
        "end_place_uid",
        "distance_m",
        "start_fetched_at",
        "end_fetched_at",
        "duration_seconds",
    )
    records = [
        dict(zip(columns, (*row[:3], at(row[3]), at(row[4]), row[4] - row[3])))
        for row in rows
    ]
    return create_df(
        spark,
        "bike_movement",
        [
            {"movement_id": movement_id, **row}
            for movement_id, row in enumerate(records)
        ],
    )


def test_booking_stats_round_exactly_and_include_unmatched_rows_in_total(spark):
    city_status_rows = [(1, at(0), uid, 2 if uid == 0 else 1) for uid in range(200)] + [
        (2, at(0), 1, None)
    ]
    result = fleet.compute_booking_stats(
        create_df(spark, "city_status", city_status_rows),
        create_df(spark, "snapshots", [(1, at(0), "north")]),
    )
    assert values(result) == [("*", 201, 1.01, 2, 99.5), ("north", 200, 1.01, 2, 100.0)]


def test_aggregates_all_snapshots_tied_on_latest_timestamp(spark):
    snapshots = create_df(
        spark,
        "snapshots",
        [
            (1, at(0), "north"),
            (2, at(60), "north"),
            (3, at(60), "north"),
            (4, at(0), "south"),
        ],
    )
    rows = [
        make_sighting(1, 0, 49, state="ok"),
        make_sighting(2, 60, 49, active=False),
        make_sighting(3, 60, 49, active=False, state="unknown"),
    ]
    sightings = create_df(
        spark, "bike_status", [*rows, make_sighting(9, 90, 49, state="")]
    )
    assert values(fleet.bike_states(sightings, snapshots)) == [
        ("*", "", 1),
        ("north", "unknown", 2),
    ]
    latest_df = fleet.latest_polls(
        fleet.get_polls_by_table({"bike_status": sightings}, snapshots)
    )
    status = fleet.compute_status_by_domain(
        snapshots, latest_df, sightings, create_df(spark, "city_status", [])
    )
    assert values(status) == [("north", 1, 0, 0, 1, 2), ("south", 0, 0, 0, 0, 0)]


def test_summary_reports_return_one_row_for_empty_tables(spark, tmp_path):
    tables = (
        "bikes",
        "places",
        "snapshots",
        "city_status",
        "place_status",
        "bike_status",
        "bike_movement",
    )
    empty_data_dir = write_tables(tmp_path, **dict.fromkeys(tables, []))
    assert values(fleet_reports.fleet_indicators(spark, empty_data_dir)) == [
        (0, 0, 0, None, 0, 0, 0, 0, 0)
    ]
    assert values(fleet_reports.booking_pressure(spark, empty_data_dir)) == [
        ("*", 0, None, 0, 0.0)
    ]
    assert values(maintenance.cleanup_dry_run(spark, empty_data_dir)) == [
        (0, 0, 0, 0, 0, 0)
    ]


def test_activity_respects_time_zone(spark):
    sightings = create_df(
        spark, "bike_status", [make_sighting(1, 0, 49), make_sighting(2, 60, 49)]
    )
    assert values(
        fleet.activity(fleet.get_weekly_presence(sightings), by_weekday=True)
    ) == [(2, 6, 1)]
    local_presence_df = fleet.get_weekly_presence(sightings, "America/Los_Angeles")
    assert values(fleet.activity(local_presence_df, by_weekday=True)) == [(1, 23, 1)]


def test_distance_histogram_bin_boundaries(spark):
    movements_df = make_movements_df(
        spark,
        *(
            (1, 2, metres, 0, 60)
            for metres in (-5, 0, 999, 1000, 9999, 10_000, 50_000, None)
        ),
    )
    assert values(trips.build_distance_histogram(movements_df)) == [
        (-1000, 1),
        (0, 2),
        (1000, 1),
        (9000, 1),
        (10_000, 2),
    ]


def test_routes_group_by_name_and_net_flow_groups_by_uid(spark, places):
    movements_df = make_movements_df(
        spark,
        (3, 1, 100, 0, 60),
        (3, 2, 101, 0, 61),
        (4, 99, 60, 0, 60),
        (3, 1, 59, 0, 60),
    )
    assert values(trips.find_busiest_routes(movements_df, places, 5)) == [
        ("Free-floating", "Free-floating", 1, 60, 60),
        ("market", "Market", 2, 101, 61),
    ]
    assert values(
        trips.compute_net_flow(movements_df, places, 3), "place_uid", "net"
    ) == [(1, 2), (2, 1), (4, -1)]


def test_daily_imbalance_applies_simultaneous_events_together(spark, places):
    movements_df = make_movements_df(
        spark,
        (1, 4, 100, 0, 60),
        (4, 1, 100, -60, 0),
        (1, 4, 100, 4000, 4060),
        (1, 4, 100, 8000, 8060),
        (4, 1, 100, 0, 9000),
    )
    assert values(
        stations.compute_daily_imbalance(movements_df, places).drop("day_start")
    ) == [(1, 3, 2, -1, 2, 0)]


def test_feed_gap_ends_stockout(spark, places):
    stock_by_second = {
        -90: 0,
        0: 0,
        30: None,
        90.9: 0,
        181.9: 0,
        240: 3,
        300: 0,
        360: -1,
    }
    rows = [
        {
            "snapshot_id": snapshot_id,
            "fetched_at": at(seconds),
            "place_uid": 1,
            "bikes_available_to_rent": stock_by_second[seconds],
        }
        for snapshot_id, seconds in enumerate(stock_by_second)
    ]
    stockouts_df = stations.find_stockouts(
        create_df(spark, "place_status", rows), places
    )
    assert values(stockouts_df, "first_snapshot_id", "polls", "refilled") == [
        (0, 3, False),
        (4, 1, True),
        (6, 1, False),
    ]


def test_supply_counts_empty_bike_types_but_skips_malformed_values(spark, places):
    bike_types_values = [
        '{"a": 3, "b": 0}',
        '{"a": 1, "c": "2"}',
        "{}",
        "{}",
        "[]",
        "{",
        None,
    ]
    status_df = create_df(
        spark,
        "place_status",
        [
            {"place_uid": 1, "bike_types": bike_types}
            for bike_types in bike_types_values
        ],
    )
    assert values(stations.compute_supply_by_type(status_df, places)) == [
        (1, "a", 4, 2, 3, 1.0)
    ]


def test_utilization_rank_allows_ties_and_groups_null_types(spark):
    bikes_df = create_df(
        spark,
        "bikes",
        [("a", None, "x"), ("b", None, "x"), ("c", None, "x"), ("d",), ("e",)],
    )
    movements_df = create_df(
        spark,
        "bike_movement",
        [
            {"bike_number": bike_number, "distance_m": 60, "end_fetched_at": at(0)}
            for bike_number in "abez"
        ],
    )
    assert values(
        bikes.compute_utilization(bikes_df, movements_df), "bike_number", "rank_in_type"
    ) == [
        ("a", 1),
        ("b", 1),
        ("c", 3),
        ("d", 2),
        ("e", 1),
    ]


def test_audit_lists_every_foreign_key_even_for_empty_tables(spark):
    tables = {name: create_df(spark, name, []) for name in audits.AUDITED_TABLES}
    tables["places"] = create_df(spark, "places", [(1, 7), (2, 7), (3, None)])
    report = values(audits.count_orphans(tables))
    assert len(report) == 13
    assert [row for row in report if row[2]] == [("places", "city_uid", 2, 2, 1)]
