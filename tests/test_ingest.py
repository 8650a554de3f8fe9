"""End-to-end ingestion tests: batch loads, reruns, and streaming with restarts."""

import logging

import pytest

from tests.feed_builders import (
    bike,
    city,
    make_free_bike_place,
    make_poll,
    make_raw_poll,
    make_sighting,
    make_station,
)
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    collect_records,
    count_scanned_rows,
    values,
    write_tables,
)
from velolake.operators import movements
from velolake.plans import dimensions, ingest, tracking
from velolake.plans.feeds import flat
from velolake.session import session_options
from velolake.settings import LoadSettings
from velolake.sources import polls
from velolake.sources.warehouse import Warehouse
from velolake.streaming import collector

OUTPUT_TABLES = """snapshots city_status place_status bike_status rejected_polls snapshot_gaps bike_movement
    countries cities places bikes vehicle_types bike_last_status feed_last_seen latest_polls load_events""".split()

FIRST_POLL = make_poll(
    11,
    60,
    city(
        1,
        make_station(5, 49.01, bike("b1", boardcomputer=7, bike_type=5), name="Market"),
        name="Old",
    ),
    name="Old",
)
LANDED_POLLS = [
    FIRST_POLL,
    FIRST_POLL,
    make_raw_poll(12, 120, "made-up outage page"),
    make_poll(
        13,
        300,
        city(
            1,
            make_station(5, 49.01),
            make_free_bike_place(
                49.02, bike("b1", electric_lock=False), bike("b2", bike_type="")
            ),
        ),
        name="New",
    ),
    make_poll(
        14, 360, city(2, make_station(6, 49.03, bike("b3", bike_type=9), bike("b3")))
    ),
    # Late-arriving poll, and the first to list place 4 as a station.
    make_poll(
        15,
        180,
        city(
            1,
            make_station(5, 49.01, name="Late"),
            make_station(4, 49.0, bike("b1", boardcomputer=8, electric_lock=True)),
        ),
        name="Late",
    ),
    make_poll(
        16,
        391,
        city(1, make_free_bike_place(49.02, bike("b1"), bike(None, bike_type=6))),
        name="New",
    ),
]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("stored"),
        live_polls=LANDED_POLLS,
        snapshots=[(1, at(0), "north", "live")],
        cities=[(1, "north", "Stored"), (3, "south", "Unpolled")],
        places=[
            {"place_uid": 4, "spot": False},
            {"place_uid": 8, "spot": True, "name": "Closed"},
        ],
        bikes=[("b1", 1, "2", None, ["chain"], at(-600), at(0))],
        bike_status=[make_sighting(1, 0, 49.0, 4)],
    )


@pytest.fixture(scope="module")
def loaded(spark, stored, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("loaded"))
    ingest.ingest_polls(spark, stored, output)
    return Warehouse(spark, output)


def test_report_counts_each_accepted_poll(loaded):
    report = ingest.build_poll_report(loaded, loaded.read("live_polls"))
    report = values(report, "snapshot_id", "cities", "places", "bikes", "movements")
    assert report == [
        (11, 1, 1, 1, 1),
        (13, 1, 1, 2, 1),
        (15, 1, 2, 1, 1),
        (16, 1, 0, 1, 0),
    ]


def test_rejected_polls_are_quarantined_and_do_not_update_dimensions(loaded):
    assert values(
        loaded.read("rejected_polls"), "snapshot_id", "reject_reason", "payload"
    ) == [
        (12, "bad_json", LANDED_POLLS[2]["payload"]),
        (14, "repeated_bike", LANDED_POLLS[4]["payload"]),
    ]
    assert values(loaded.read("cities"), "city_uid") == [1, 3]
    assert values(loaded.read("vehicle_types"), "vehicle_type_id") == ["2", "5"]


def test_upsert_overwrites_entire_rows_with_latest_poll(loaded):
    assert values(loaded.read("countries"), "name") == ["New"]
    assert values(loaded.read("cities"), "city_uid", "name") == [
        (1, None),
        (3, "Unpolled"),
    ]
    assert values(loaded.read("places"), "place_uid", "spot", "name") == [
        (4, True, None),
        (5, True, None),
        (8, True, "Closed"),
    ]


def test_bikes_keep_latest_non_null_attributes(loaded):
    assert values(flat(loaded.read("bikes"))) == [
        ("b1", 8, "5", False, "chain", at(-600), at(391)),
        ("b2", None, "", None, None, at(300), at(300)),
    ]


def test_late_poll_adds_out_of_order_movement_without_overwriting_newer_state(loaded):
    movements_df = loaded.read("bike_movement")
    assert values(
        movements_df,
        "start_snapshot_id",
        "end_snapshot_id",
        "duration_seconds",
        "confidence",
    ) == [
        (1, 11, 60, 75),
        (11, 13, 240, 60),
        (13, 15, 0, 60),
    ]
    assert values(loaded.read("bike_last_status"), "bike_number", "snapshot_id") == [
        ("b1", 16),
        ("b2", 13),
    ]
    assert values(
        loaded.read("snapshot_gaps"), "gap_start", "gap_seconds", "missing_count"
    ) == [
        (at(60), 240, 3),
        (at(300), 91, 0),
    ]


def test_every_poll_and_gap_is_recorded_and_logged(spark, stored, caplog):
    warehouse = Warehouse.for_writing(spark, None, Warehouse(spark, stored))
    with caplog.at_level(logging.INFO, "velolake"):
        ingest.load_polls(warehouse, create_df(spark, "live_polls", LANDED_POLLS[:4]))
    assert values(
        warehouse.read("load_events"),
        "snapshot_id",
        "level",
        "bikes",
        "reject_reason",
        "gap_seconds",
    ) == [
        (11, "info", 1, None, None),
        (12, "error", None, "bad_json", None),
        (13, "info", 2, None, None),
        (13, "warn", None, None, 240),
    ]
    assert caplog.messages == [
        "Loaded 2 polls: 2 city rows, 2 station rows, 3 sightings, 2 movements",
        "Rejected 1 polls; see rejected_polls",
        "Found 1 feed gaps with 3 polls missing; the longest is 240 s in north",
    ]


def test_invalid_batch_is_quarantined_without_rewriting_tables(spark, stored, caplog):
    warehouse = Warehouse.for_writing(spark, None, Warehouse(spark, stored))
    invalid_df = create_df(
        spark, "live_polls", [LANDED_POLLS[2], LANDED_POLLS[2], LANDED_POLLS[4]]
    )
    with caplog.at_level(logging.INFO, "velolake"):
        ingest.load_polls(warehouse, invalid_df)
        ingest.load_polls(warehouse, invalid_df)
    assert caplog.messages == ["Rejected 2 polls; see rejected_polls"]
    assert list(filter(warehouse.has_written, OUTPUT_TABLES)) == [
        "rejected_polls",
        "load_events",
    ]
    assert ingest.build_poll_report(warehouse, invalid_df).isEmpty()

    ingest.load_polls(warehouse, create_df(spark, "live_polls", LANDED_POLLS[2:5]))
    assert values(warehouse.read("rejected_polls"), "snapshot_id") == [12, 14]
    assert values(
        warehouse.read("load_events"),
        "snapshot_id",
        "event",
        "reject_reason",
        "gap_seconds",
    ) == [
        (12, "ingest_failed", "bad_json", None),
        (13, "ingest_success", None, None),
        (13, "snapshot_gap", None, 300),
        (14, "ingest_failed", "repeated_bike", None),
    ]


def test_ingest_is_idempotent(spark, stored, loaded):
    files_before = [sorted(loaded.read(table).inputFiles()) for table in OUTPUT_TABLES]
    report_before = collect_records(
        ingest.build_poll_report(loaded, loaded.read("live_polls"))
    )
    assert_same_rows(ingest.ingest_polls(spark, stored, loaded.root), report_before)
    assert [
        sorted(loaded.read(table).inputFiles()) for table in OUTPUT_TABLES
    ] == files_before


def test_newer_poll_is_loaded_without_scanning_history(
    spark, stored, tmp_path, monkeypatch
):
    warehouse = Warehouse.for_writing(spark, str(tmp_path), Warehouse(spark, stored))
    ingest.load_polls(warehouse, create_df(spark, "live_polls", [FIRST_POLL]))
    original_read = warehouse.read_with_folders
    tables_read = set()
    vehicle_type_files = warehouse.read("vehicle_types").inputFiles()
    monkeypatch.setattr(
        warehouse,
        "read_with_folders",
        lambda name, *args: tables_read.add(name) or original_read(name, *args),
    )
    scanned_row_counts = []
    not_yet_stored = movements.not_yet_stored
    monkeypatch.setattr(
        movements,
        "not_yet_stored",
        lambda new_df, existing_df: scanned_row_counts.append(
            count_scanned_rows(existing_df)
        )
        or not_yet_stored(new_df, existing_df),
    )
    # This snapshot ID is lower than the first poll's, simulating files that are processed out of order.
    ingest.load_polls(
        warehouse,
        create_df(
            spark,
            "live_polls",
            [make_poll(10, 120, city(1, make_free_bike_place(49.5, bike("b1"))))],
        ),
    )
    assert tables_read.isdisjoint(
        {"snapshots", "city_status", "place_status", "bike_status"}
    )
    assert scanned_row_counts == [0]
    assert original_read("vehicle_types").inputFiles() == vehicle_type_files
    assert values(
        original_read("bike_movement"), "start_snapshot_id", "end_snapshot_id"
    ) == [(1, 11), (11, 10)]


def test_streaming_ingest_matches_batch_ingest(spark, stored, loaded, tmp_path):
    report = collector.stream_ingest(spark, stored, str(tmp_path))
    assert values(report) == [("north", 4, 2, 4, 4, 5, 3, 2, at(391))]
    stream_warehouse = Warehouse(spark, str(tmp_path))
    for table in OUTPUT_TABLES:
        assert_same_rows(stream_warehouse.read(table), loaded.read(table))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (dimensions.merge_country, "countries"),
        (dimensions.merge_city, "cities"),
        (dimensions.merge_station, "places"),
        (dimensions.merge_bike, "bikes"),
        (dimensions.register_vehicle_types, "vehicle_types"),
        (tracking.bike_last_status, "bike_last_status"),
        (tracking.movements_incremental, "bike_last_status"),
        (ingest.feed_rejects, "rejected_polls"),
    ],
)
def test_single_table_jobs_match_full_ingest_and_are_idempotent(
    spark, stored, loaded, tmp_path, job, table
):
    assert_same_rows(
        collect_records(job(spark, stored, str(tmp_path))),
        job(spark, stored, str(tmp_path)),
    )
    assert_same_rows(Warehouse(spark, str(tmp_path)).read(table), loaded.read(table))


def test_initial_load_needs_no_existing_tables_and_can_omit_raw_json(
    spark, loaded, tmp_path
):
    new_warehouse = Warehouse.for_writing(spark, str(tmp_path))
    ingest.load_polls(
        new_warehouse,
        create_df(spark, "live_polls", [FIRST_POLL]),
        LoadSettings(store_raw_json=False),
    )
    assert values(
        new_warehouse.read("snapshots"), "snapshot_id", "source", "raw_json"
    ) == [(11, "live", None)]
    assert values(loaded.read("snapshots").filter("snapshot_id = 11"), "raw_json") == [
        FIRST_POLL["payload"]
    ]
    assert (
        new_warehouse.read("bike_movement").isEmpty()
        and new_warehouse.read("snapshot_gaps").isEmpty()
    )


def test_large_single_file_batch_is_parsed_on_all_cores(spark, tmp_path, monkeypatch):
    def parse_spy(polls_df, original=polls.parse_polls):
        partition_sizes.extend(
            values(
                polls_df.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count(),
                "count",
            )
        )
        return original(polls_df)

    partition_sizes = []
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(polls, "parse_polls", parse_spy)
    input_dir = write_tables(
        tmp_path,
        live_polls=[
            make_raw_poll(n, n, "made-up outage page") for n in range(100 * cores)
        ],
    )
    # Lower the file open cost so that a small file is treated as a large one.
    with session_options(spark, {"spark.sql.files.openCostInBytes": "1"}):
        ingest.load_polls(
            Warehouse.for_writing(spark, None),
            Warehouse(spark, input_dir).read("live_polls"),
        )
    assert (len(partition_sizes), sum(partition_sizes)) == (cores, 100 * cores) and max(
        partition_sizes
    ) < 150


def test_report_for_late_poll_does_not_scan_subsequent_history(spark, tmp_path):
    snapshots = [(1000, at(0), "north"), (1001, at(900), "north")]
    input_dir = write_tables(
        tmp_path,
        live_polls=[make_poll(1000, 0), make_poll(1001, 900)],
        snapshots=snapshots,
        bike_status=[make_sighting(n, n, 49.0) for n in range(900)],
    )
    warehouse = Warehouse.for_writing(spark, input_dir)
    report = ingest.build_poll_report(warehouse, warehouse.read("live_polls"))
    assert values(report, "snapshot_id", "bikes") == [(1000, 0), (1001, 0)]
    assert count_scanned_rows(report) == 4
