"""Test streaming restarts, failure recovery and late data. Full-table results are compared with SQL elsewhere."""

import json
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.feed_builders import (
    bike,
    city,
    make_free_bike_place,
    make_poll,
    make_sighting,
)
from tests.support import (
    at,
    list_parquet_files,
    count_scanned_rows,
    values,
    write_tables,
)
from velolake.plans import compaction
from velolake.sources.warehouse import Warehouse
from velolake.streaming import collector, log_shipping, rollups
from velolake.streaming.runner import read_inbox, start_loading

DAY = 86_400


class StreamingJobHarness:
    """Test harness that runs a streaming job with its own inbox and output directories."""

    def __init__(self, spark, folder, start, table, archive=None):
        self.spark = spark
        self.inbox = folder / "inbox"
        self.output = str(folder / "out")
        self.table, self.deliveries = table, 0
        read_stream = partial(
            read_inbox, spark, str(self.inbox), table, archive=archive
        )
        self.start = lambda **options: start(read_stream(), self.output, **options)

    def land(self, *rows):
        self.deliveries += 1
        write_tables(self.inbox / str(self.deliveries), **{self.table: rows})

    def run(self, *rows):
        self.land(*rows)
        self.start().awaitTermination()

    def result(self, table, *columns):
        return values(Warehouse(self.spark, self.output).read(table), *columns)


@pytest.fixture
def places_dir(spark, tmp_path):
    return write_tables(
        tmp_path / "data",
        places=[{"place_uid": 1, "spot": True, "name": "Market"}, {"place_uid": 2}],
    )


@pytest.fixture(params=["before", "after"])
def crash(request, monkeypatch):
    """Return a function that runs a micro-batch and injects a failure just before or just after the commit."""

    def run_failing_batch(job, *rows):
        original_commit = Warehouse.commit

        def failing_commit(*args, **kwargs):
            if request.param == "after":
                original_commit(*args, **kwargs)
            raise OSError("made-up failure")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Warehouse, "commit", failing_commit)
            job.run(*rows)

    return run_failing_batch


def start_compacting(rows, output, compact_every):
    def load_batch(warehouse, batch_df, receipt):
        warehouse.commit(append={"snapshots": batch_df}, receipt=receipt)

    return start_loading(
        rows, output, "snapshots", load_batch, None, compact_every=compact_every
    )


def test_job_compacts_output_between_batches_and_across_restarts(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, partial(start_compacting, compact_every=2), "snapshots"
    )
    file_counts = []
    for snapshot_id in range(3):
        job.run((snapshot_id, at(600 - snapshot_id)))
        file_counts.append(len(list_parquet_files(f"{job.output}/snapshots")))
    assert file_counts == [1, 1, 2]
    assert job.result("snapshots", "snapshot_id") == [0, 1, 2]


def test_compaction_failure_does_not_stop_job(spark, tmp_path, monkeypatch, caplog):
    original_write = compaction.write_folders
    monkeypatch.setattr(
        compaction,
        "write_folders",
        lambda table, rows, *args: original_write(table, rows.limit(1), *args),
    )
    job = StreamingJobHarness(
        spark, tmp_path, partial(start_compacting, compact_every=1), "snapshots"
    )
    job.run((1, at(0)), (2, at(60)))
    assert job.result("snapshots", "snapshot_id") == [1, 2]
    assert "Compaction replaced nothing" in caplog.text


def test_movements_recover_after_crash(spark, tmp_path, places_dir, crash):
    job = StreamingJobHarness(
        spark,
        tmp_path,
        partial(collector.start_movements, data_dir=places_dir),
        "bike_status",
    )
    crash(
        job,
        make_sighting(1, 0, 49.0),
        make_sighting(2, 60, 49.01),
        make_sighting(3, 120, 49.02),
    )
    job.run(make_sighting(4, 30, 49.0))
    assert job.result(
        "bike_movement", "start_snapshot_id", "end_snapshot_id", "duration_seconds"
    ) == [
        (1, 2, 60),
        (2, 3, 60),
        (3, 4, 0),
    ]


def test_trip_counts_recover_after_crash(spark, tmp_path, crash):
    job = StreamingJobHarness(
        spark, tmp_path, rollups.start_trip_rollup, "bike_movement"
    )
    crash(job, {"end_fetched_at": at(0)})
    job.run({"end_fetched_at": at(60)})
    assert job.result("hourly_trips", "trips") == [2]


def test_processed_files_do_not_accumulate_in_inbox(spark, tmp_path):
    inbox = tmp_path / "inbox"
    archive = tmp_path / "archive"
    processed_ids = []
    spark.range(0, 50, numPartitions=50).toDF("snapshot_id").write.parquet(str(inbox))

    def load_batch(_, batch_df, receipt):
        processed_ids.extend(row.snapshot_id for row in batch_df.collect())

    stream_df = read_inbox(
        spark, str(inbox), "snapshots", max_files=1, archive=str(archive)
    )
    start_loading(
        stream_df, str(tmp_path / "out"), "listing", load_batch, every_s=None
    ).awaitTermination()
    assert sorted(processed_ids) == list(range(50))
    assert (
        len(list_parquet_files(inbox)) <= 1
        and len(list_parquet_files(inbox) | list_parquet_files(archive)) == 50
    )


def test_source_file_is_archived_only_after_commit(spark, tmp_path, crash):
    job = StreamingJobHarness(
        spark,
        tmp_path,
        collector.start_ingest,
        "live_polls",
        archive=str(tmp_path / "archive"),
    )
    crash(job, make_poll(1, 0, city(1, make_free_bike_place(49.0, bike("b1")))))
    (first_file,) = list_parquet_files(job.inbox)
    job.run(make_poll(2, 60, city(1, make_free_bike_place(49.1, bike("b1")))))
    assert (
        not first_file.exists()
        and (tmp_path / "archive" / first_file.relative_to("/")).exists()
    )
    assert job.result("snapshots", "snapshot_id") == [1, 2]
    assert job.result("bike_movement", "start_snapshot_id", "end_snapshot_id") == [
        (1, 2)
    ]


def test_rejects_archive_inside_inbox(spark, tmp_path):
    with pytest.raises(ValueError, match="outside the inbox"):
        read_inbox(spark, str(tmp_path), "live_polls", archive=f"{tmp_path}/done")


def test_gaps_recover_after_crash(spark, tmp_path, crash):
    job = StreamingJobHarness(spark, tmp_path, collector.start_gaps, "snapshots")
    crash(job, (1, at(0), "north"), (2, at(300), "north"))
    job.run((3, at(150), "north"), (4, at(420), "north"))
    assert job.result("snapshot_gaps", "gap_seconds") == [120, 300]


def test_hotspots_recover_after_crash_and_count_late_rows(
    spark, tmp_path, places_dir, crash
):
    job = StreamingJobHarness(
        spark,
        tmp_path,
        partial(rollups.start_station_hotspots, data_dir=places_dir),
        "bike_status",
    )
    crash(
        job,
        make_sighting(1, 0, 49, 1),
        make_sighting(2, 3600, 49, 1),
        make_sighting(3, 40 * DAY, 49, 1),
        make_sighting(3, 40 * DAY, 49, 2, "b2"),
    )
    job.run(make_sighting(4, 60, 49, 1), make_sighting(4, 60, 49, 1, "b2"))
    assert job.result("hourly_hotspots") == [
        (1, at(0), "Market", 3, 2, True),
        (1, at(3600), "Market", 1, 1, True),
        (1, at(40 * DAY), "Market", 1, 1, True),
        (2, at(40 * DAY), None, 1, 1, False),
    ]


def test_late_sighting_rewrites_only_its_partition_without_streaming_state(
    spark, tmp_path
):
    job = StreamingJobHarness(
        spark, tmp_path, rollups.start_active_bikes, "bike_status"
    )
    job.run(make_sighting(1, 0, 49), make_sighting(2, 3 * DAY, 49))
    unaffected_files = sorted(tmp_path.glob("out/*/day=20250606/*"))
    job.land(make_sighting(3, 1, 49), make_sighting(3, 1, 49, bike_number="late"))
    query = job.start()
    query.awaitTermination()
    assert job.result("active_bike_windows", "bikes") == [1, 1, 1, 2, 2, 2]
    assert (
        sorted(tmp_path.glob("out/*/day=20250606/*")) == unaffected_files
        and not query.lastProgress.stateOperators
    )


def test_watermark_bounds_state_size(spark, tmp_path):
    job = StreamingJobHarness(
        spark,
        tmp_path,
        partial(rollups.start_trip_rollup, lateness="1 day"),
        "bike_movement",
    )
    trips = [{"end_fetched_at": at(0)}, {"end_fetched_at": at(3 * DAY)}]
    job.run(*trips)
    job.land(*trips)
    query = job.start()
    query.awaitTermination()
    assert job.result("hourly_trips", "trips") == [1, 2]
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [1]


def test_metadata_feeds_and_polls_update_shared_tables_in_any_order(spark, tmp_path):
    def make_document(fetch_id, source, content):
        return (
            fetch_id,
            1,
            "north",
            source,
            1,
            "made-up/types",
            at(fetch_id),
            json.dumps(content),
        )

    def run_batch(*polls, documents, **options):
        job.land(*polls)
        write_tables(tmp_path / "documents" / str(job.deliveries), meta_feeds=documents)
        job.start(**options).awaitTermination()

    def start_query(polls_df, output, **options):
        documents_df = read_inbox(spark, f"{tmp_path}/documents", "meta_feeds")
        return collector.start_all_feeds(polls_df, documents_df, output, **options)

    job = StreamingJobHarness(spark, tmp_path, start_query, "live_polls")
    point = {"type": "Point", "coordinates": [8, 49]}
    feed = make_document(
        2,
        "gbfs-feed",
        {"data": {"vehicle_types": [{"vehicle_type_id": 5, "name": "Cargo"}]}},
    )
    index = make_document(
        1,
        "gbfs-index",
        {
            "data": {
                "en": {"feeds": [{"name": "vehicle_types", "url": "made-up/types"}]}
            }
        },
    )
    zone, ignored_zone = (
        make_document(n, "flexzone", {"features": [{"id": f"z{n}", "geometry": point}]})
        for n in (3, 5)
    )
    run_batch(
        documents=[feed, zone, make_document(4, "zone-service", "made-up outage page")]
    )
    poll = make_poll(
        1,
        0,
        city(
            1,
            make_free_bike_place(49, bike("b1", bike_type=5), bike("b2", bike_type=6)),
        ),
    )
    run_batch(poll, documents=[index, ignored_zone], zones=False)
    assert job.result("vehicle_types", "vehicle_type_id", "name") == [
        ("5", "Cargo"),
        ("6", None),
    ]
    assert (
        job.result("zones", "zone_id"),
        job.result("skipped_documents", "fetch_id"),
    ) == (["z3"], [4])


def test_continuous_job_picks_up_new_files(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, rollups.start_trip_rollup, "bike_movement"
    )
    job.land({"end_fetched_at": at(0), "distance_m": 100})
    query = job.start(every_s=0.2)
    try:
        query.processAllAvailable()
        write_tables(
            tmp_path / "ready",
            bike_movement=[
                {"end_fetched_at": at(60), "distance_m": 200, "duration_seconds": 90}
            ],
        )
        (tmp_path / "ready").rename(job.inbox / "ready")
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.result("hourly_trips") == [(at(0), 2, 150.0, 1.5)]


def test_log_shipping_deduplicates_lines(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, log_shipping.start_log_events, "log_lines"
    )
    unwrapped_line = ("c1", 1, "fleet", "db", None, '{"level": "info"}')
    other_project_line = ("c2", 1, "other", "app", None, "hello")
    job.run(unwrapped_line, unwrapped_line, other_project_line)
    job.run(unwrapped_line, ("c1", 0, "fleet", "db", None, r'{"log": "two lines\n\n"}'))
    assert job.result("log_events", "line_no", "level", "content") == [
        (0, None, "two lines\n"),
        (1, "info", unwrapped_line[5]),
    ]


def test_replay_rejects_input_directory_as_output(spark, tmp_path):
    input_dir = write_tables(tmp_path, bike_status=[make_sighting(1, 0, 49)])
    with pytest.raises(ValueError, match="output of its own"):
        collector.stream_movements(spark, input_dir, output=input_dir)


def test_metadata_feeds_load_without_rescanning_polls(spark, tmp_path, monkeypatch):
    scanned_row_counts = []
    monkeypatch.setattr(collector, "load_polls", lambda *_: None)
    monkeypatch.setattr(
        collector,
        "load_zones",
        lambda _, df: scanned_row_counts.append(count_scanned_rows(df)),
    )
    write_tables(
        tmp_path / "documents",
        meta_feeds=[(1, 1, "north", "flexzone", 1, "made-up/zones", at(0), "{}")],
    )
    start_query = partial(
        collector.start_all_feeds,
        documents=read_inbox(spark, f"{tmp_path}/documents", "meta_feeds"),
    )
    job = StreamingJobHarness(
        spark,
        tmp_path,
        lambda polls_df, output: start_query(polls_df, output=output),
        "live_polls",
    )
    job.run(*(make_poll(n, n) for n in range(50)))
    assert scanned_row_counts == [1]
