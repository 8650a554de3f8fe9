import logging
import random

import pytest

from tests.feed_builders import (
    bike,
    city,
    make_free_bike_place,
    make_poll,
    make_sighting,
)
from tests.support import assert_same_rows, at, create_df, values, write_tables
from velolake.functions.times import TimeRange
from velolake.operators import merges, movements
from velolake.plans import state, tracking, trip_reports
from velolake.session import session_options
from velolake.settings import LoadSettings
from velolake.sources import polls
from velolake.sources.warehouse import Warehouse
from velolake.streaming import collector, pairing
from velolake.streaming.runner import read_inbox

DEGREES_PER_METRE = 1 / 111_209.7
PLACES = [
    {"place_uid": 1, "spot": True, "name": "Market"},
    {"place_uid": 2, "spot": True, "name": "Harbour"},
    {"place_uid": 3, "spot": False},
]


def make_track(*stops):
    """Build one bike's sightings at one-minute intervals from (metres north, place uid) tuples."""
    return [
        make_sighting(
            step,
            60 * step,
            None if metres_north is None else 49 + metres_north * DEGREES_PER_METRE,
            uid,
        )
        for step, (metres_north, uid) in enumerate(stops)
    ]


def test_classifies_movements(spark):
    rows = make_track(
        (0, 1), (100, 2), (200, 2), (300, 3), (400, 3), (500, None), (600, 1), (700, 99)
    )
    pairs = movements.find_displacements(create_df(spark, "bike_status", rows))
    classified_df = movements.classify(
        pairs, movements.get_known_stations(create_df(spark, "places", PLACES))
    )
    classification_columns = ("is_station_to_station", "confidence", "movement_reason")
    assert values(
        classified_df, "end_snapshot_id", "distance_m", *classification_columns
    ) == [
        (1, 100, True, 100, "station_change"),
        (2, 100, True, 100, "coordinate_change"),
        (3, 100, False, 75, "coordinate_change"),
        (4, 100, False, 60, "coordinate_change"),
        (5, 100, False, 60, "coordinate_change"),
        (6, 100, False, 60, "coordinate_change"),
        (7, 100, False, 75, "coordinate_change"),
    ]


def test_ignores_gps_drift_nearby_stations_and_null_positions(spark):
    rows = make_track(
        (0, None),
        (40, None),
        (80, None),
        (120, 1),
        (179, 2),
        (None, None),
        (5000, None),
        (5000, None),
    )
    sightings = create_df(spark, "bike_status", rows)
    assert movements.find_displacements(sightings).isEmpty()
    assert values(
        movements.find_displacements(sightings, min_distance_m=0), "distance_m"
    ) == [0, 40, 40, 40, 59]


def test_timestamp_ties_prefer_stored_status_then_lowest_id(spark):
    stored_df = merges.last_status(
        create_df(
            spark,
            "bike_status",
            [
                make_sighting(8, 60, 49),
                make_sighting(7, 60, 49),
                make_sighting(9, 0, 49),
            ],
        )
    )
    incoming_rows = [
        make_sighting(2, 60, 49),
        make_sighting(4, 0, 49, bike_number="b2"),
        make_sighting(3, 0, 49, bike_number="b2"),
    ]
    merged_df = merges.merge_last_status(
        stored_df, create_df(spark, "bike_status", incoming_rows)
    )
    assert values(merged_df, "bike_number", "snapshot_id") == [("b1", 7), ("b2", 3)]


def simulate_arrivals(seed):
    """Return six bikes' sightings in arrival order, some late, and the movements expected from row-by-row processing."""
    rng = random.Random(seed)
    seconds_by_snapshot = {
        step * 20_000: 60 * (step - rng.choice((0, 0, 0, 1, 5))) for step in range(40)
    }
    rows = [
        make_sighting(
            snapshot_id,
            seconds,
            rng.choice((49.0, 49.0, 49.01, 49.02, None)),
            bike_number=f"b{number}",
        )
        for snapshot_id, seconds in seconds_by_snapshot.items()
        for number in range(6)
        if rng.random() < 0.8
    ]
    latest_by_bike, expected = {}, []
    for row in rows:
        latest = latest_by_bike.setdefault(row["bike_number"], row)
        if latest["lat"] and row["lat"] and latest["lat"] != row["lat"]:
            expected.append(
                (row["bike_number"], latest["snapshot_id"], row["snapshot_id"])
            )
        if row["fetched_at"] > latest["fetched_at"]:
            latest_by_bike[row["bike_number"]] = row
    return rows, sorted(expected)


def run_movement_stream(spark, base_dir, *batches):
    """Run the movement stream, restarting it for each batch, and return the output warehouse and last progress."""
    input_dir = write_tables(base_dir / "data", places=PLACES)
    output_dir = str(base_dir / "out")
    for batch_index, batch in enumerate(batches):
        write_tables(base_dir / "inbox" / str(batch_index), bike_status=batch)
        query = collector.start_movements(
            read_inbox(spark, f"{base_dir}/inbox", "bike_status"), output_dir, input_dir
        )
        query.awaitTermination()
    return Warehouse(spark, output_dir), query.lastProgress


def test_batched_pairing_matches_row_by_row_processing(spark):
    (rows, expected), actual = simulate_arrivals(3), []
    status = create_df(spark, "bike_last_status", [])
    for batch_df in (
        create_df(spark, "bike_status", batch)
        for batch in (rows[:50], rows[50:121], rows[121:])
    ):
        actual += values(
            movements.arrival_displacements(status, batch_df), *movements.MOVEMENT_KEY
        )
        status = merges.merge_last_status(status, batch_df)
    assert sorted(actual) == expected


def test_stream_deduplicates_with_one_state_row_per_bike(spark, tmp_path):
    rows, expected = simulate_arrivals(3)
    warehouse, progress = run_movement_stream(
        spark, tmp_path, rows[49::-1], rows[50:121], rows[20:121], rows[100:]
    )
    assert values(warehouse.read("bike_movement"), *movements.MOVEMENT_KEY) == expected
    assert [operator.numRowsTotal for operator in progress.stateOperators] == [6]
    assert [table_dir.name for table_dir in tmp_path.glob("out/[!_.]*")] == [
        "bike_movement"
    ]
    state_df = collector.read_movement_state(spark, warehouse.root)
    assert_same_rows(
        state_df,
        merges.last_status(create_df(spark, "bike_status", rows)).select(
            state_df.columns
        ),
    )


def test_stream_pairs_unseen_lower_snapshot_id(spark, tmp_path):
    warehouse, _ = run_movement_stream(
        spark, tmp_path, [make_sighting(10, 0, 49.0)], [make_sighting(9, 60, 49.1)]
    )
    assert values(
        warehouse.read("bike_movement"), "start_snapshot_id", "end_snapshot_id"
    ) == [(10, 9)]


def test_stream_bootstraps_from_stored_sightings_and_preserves_large_uids(
    spark, tmp_path
):
    large_uid = 2**62 + 1
    idle_sightings = [
        make_sighting(2, 60, 49.0, bike_number=f"idle{n}") for n in range(200)
    ]
    write_tables(
        tmp_path / "out",
        bike_status=[make_sighting(1, 0, 49.0, large_uid)],
        snapshots=[(3, at(120), "north")],
    )
    batches = (
        [make_sighting(2, 60, 49.1), *idle_sightings],
        [make_sighting(3, 120, 49.2), make_sighting(4, 180, 49)],
    )
    warehouse, _ = run_movement_stream(spark, tmp_path, *batches)
    actual = values(
        warehouse.read("bike_movement"),
        "start_snapshot_id",
        "end_snapshot_id",
        "start_place_uid",
    )
    assert actual == [(1, 2, large_uid), (3, 4, None)]


def test_backfill_inserts_only_missing_movements(spark, tmp_path, caplog):
    stored_movement = (1, "b1", 0, 1, at(0), at(60))
    input_dir = write_tables(
        tmp_path / "in",
        bike_status=make_track((0, 1), (100, 2), (130, None), (300, None)),
        places=PLACES,
        bike_movement=[stored_movement],
    )
    output_dir = str(tmp_path / "out")
    low_threshold_settings = LoadSettings(min_distance_m=7.5)
    with caplog.at_level(logging.INFO, "velolake"):
        assert values(
            tracking.movements_backfill(
                spark, input_dir, output_dir, low_threshold_settings
            ),
            "start_snapshot_id",
            "distance_m",
        ) == [(2, 170)]
    assert "added 1 movements of at least 60 m" in caplog.text
    assert tracking.movements_backfill(
        spark, input_dir, output_dir, low_threshold_settings
    ).isEmpty()
    movements_df = Warehouse(spark, output_dir).read("bike_movement")
    assert values(
        movements_df, "end_snapshot_id", "movement_id = 1", "movement_reason"
    ) == [
        (1, True, "place_change"),
        (3, False, "coordinate_change"),
    ]


def test_route_may_start_before_time_range(spark, tmp_path):
    rows = [
        make_sighting(1, -40 * 86400, 49.0, 1),
        make_sighting(2, 0, 49.01, 2),
        make_sighting(3, 60, 49.0, 1),
    ]
    routes = trip_reports.top_routes(
        spark,
        write_tables(tmp_path, bike_status=rows, places=PLACES),
        TimeRange(at(0), at(0)),
    )
    assert values(routes) == [("Market", "Harbour", 1, 1112, 40 * 86400)]


def test_last_status_does_not_sort_full_history(spark):
    history = spark.range(0, 20_000, 1, 1).selectExpr(
        "id div 10 AS snapshot_id",
        "timestamp_seconds(id div 10) AS fetched_at",
        "string(id % 10) AS bike_number",
    )
    with session_options(spark, {"spark.sql.adaptive.enabled": "false"}):
        status = merges.last_status(history)
        assert [row.snapshot_id for row in status.collect()] == [1999] * 10
    node = status._jdf.queryExecution().executedPlan()
    while node.nodeName() == "WindowGroupLimit" or not node.metrics().contains(
        "numOutputRows"
    ):
        node = node.children().head()
    assert node.metrics().apply("numOutputRows").value() == 10


def test_last_status_handles_null_timestamps_and_bike_numbers(spark):
    rows = [
        (1, None, "timeless"),
        (2, None, "timeless"),
        (1, None, "b1"),
        (3, at(0), "b1"),
        (4, at(60), None),
    ]
    status = merges.last_status(create_df(spark, "bike_status", rows))
    assert values(status, "bike_number", "snapshot_id") == [
        (None, 4),
        ("b1", 3),
        ("timeless", 1),
    ]


@pytest.fixture
def ranked_sightings(monkeypatch):
    """Record the number of sightings sorted by each last-status computation."""
    row_counts = []
    original_func = merges.leading_rows
    monkeypatch.setattr(
        merges,
        "leading_rows",
        lambda df, *args: row_counts.append(df.count()) or original_func(df, *args),
    )
    return row_counts


@pytest.fixture
def long_history(tmp_path):
    """Write 500 sightings of a stationary bike and one landed poll in which it has moved."""
    stored_sightings = [make_sighting(n, 60 * n, 49.0) for n in range(500)]
    poll = make_poll(500, 30_000, city(1, make_free_bike_place(49.1, bike("b1"))))
    return write_tables(
        tmp_path, bike_status=stored_sightings, places=PLACES, live_polls=[poll]
    )


def test_last_status_update_sorts_one_stored_sighting_per_bike(
    spark, long_history, ranked_sightings
):
    assert values(tracking.bike_last_status(spark, long_history), "snapshot_id") == [
        500
    ]
    assert ranked_sightings == [1]


def test_first_incremental_load_sorts_one_stored_sighting_per_bike(
    spark, long_history, ranked_sightings
):
    assert values(
        tracking.movements_incremental(spark, long_history), *movements.MOVEMENT_KEY
    ) == [("b1", 499, 500)]
    assert ranked_sightings == [1]


def test_tracker_materializes_flattened_sightings(spark, tmp_path, capsys):
    warehouse = Warehouse.for_writing(spark, str(tmp_path))
    landed_df = create_df(
        spark,
        "live_polls",
        [make_poll(1, 0, city(1, make_free_bike_place(49, bike("b1"), bike("b2"))))],
    )
    tracker = tracking.MovementTracker(
        warehouse,
        state.LandedBatch(warehouse, landed_df),
        polls.parse_polls(landed_df),
        None,
    )
    tracker.sightings.explain()
    assert "Generate" not in capsys.readouterr().out
    assert values(tracker.sightings, "bike_number") == ["b1", "b2"]


def test_sightings_round_trip_through_pandas_losslessly_as_one_column(spark, tmp_path):
    max_long = 2**63 - 1
    fields = ("snapshot_id", "fetched_at", "place_uid")
    rows = [
        make_sighting(-max_long, -2 * 10**9, 49.0, -1),
        make_sighting(-1, 0, 49.1, 0),
        make_sighting(max_long, 60, 49.2, max_long),
    ]
    inbox = read_inbox(
        spark, write_tables(tmp_path / "inbox", bike_status=rows), "bike_status"
    )
    pairs = pairing.pair_moved_sightings(inbox, inbox.where("bike_number = 'none'"))
    actual = []
    assert pairs._jdf.queryExecution().analyzed().child().child().output().size() == 2

    endpoint_columns = [
        f"{endpoint}.{name}" for endpoint in ("earlier", "later") for name in fields
    ]
    writer = pairs.writeStream.foreachBatch(
        lambda batch_df, _: actual.extend(batch_df.select(endpoint_columns).collect())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "state")
    ).awaitTermination()
    first, second, third = sorted(
        create_df(spark, "bike_status", rows).select(*fields).collect()
    )
    assert sorted(actual) == [first + second, second + third]
