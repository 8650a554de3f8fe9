from datetime import timedelta

from hypothesis import given
from hypothesis import strategies as st

from tests.feed_builders import (
    bike,
    city,
    make_free_bike_place,
    make_poll,
    make_sighting,
)
from tests.support import (
    assert_same_rows,
    at,
    list_parquet_files,
    create_df,
    collect_records,
    values,
    write_tables,
)
from velolake.functions.times import ALL_TIME, HOUR, TimeRange
from velolake.operators import bitmaps, fleet
from velolake.plans import activity, fleet_reports, ingest
from velolake.sources.warehouse import Warehouse

WEEK = 7 * 86_400
REPORTS = {
    False: fleet_reports.activity_by_hour,
    True: fleet_reports.activity_by_weekday_hour,
}
HOUR_BOUNDARY_TIMES = [
    at(HOUR * hour) + timedelta(microseconds=offset)
    for hour in range(3)
    for offset in (-2, -1, 0, 1)
]


@given(*[st.sampled_from([None, *HOUR_BOUNDARY_TIMES])] * 2)
def test_time_range_splits_into_full_and_partial_hours(start, end):
    def contains(time_range, timestamp):
        return (
            (time_range.start or timestamp)
            <= timestamp
            <= (time_range.end or timestamp)
        )

    full_hours, partial_hours = TimeRange(start, end).split_by(HOUR)
    for timestamp in HOUR_BOUNDARY_TIMES:
        assert sum(
            contains(part, timestamp) for part in (full_hours, *partial_hours)
        ) == contains(TimeRange(start, end), timestamp)
        assert contains(full_hours, timestamp) == contains(
            full_hours, timestamp.replace(minute=0, second=0, microsecond=0)
        )


def test_bike_ids_are_contiguous_and_counts_are_exact_across_bitmap_blocks(spark):
    ids = bitmaps.assign_bike_ids(
        spark.range(70_000).selectExpr("string(id) AS bike_number"), highest_id=5
    )
    assert values(ids, "min(bike_id)", "max(bike_id)", "count(DISTINCT bike_id)") == [
        (6, 70_005, 70_000)
    ]
    seconds = spark.range(100_000)
    sightings = seconds.selectExpr(
        "string(id % 70000) AS bike_number", "timestamp_seconds(id) AS fetched_at"
    )
    hourly_bitmaps = bitmaps.build_hourly_bitmaps(
        bitmaps.get_hourly_visits(sightings), ids
    )
    activity_df = bitmaps.activity(
        bitmaps.build_weekly_bitmaps(bitmaps.merged(hourly_bitmaps, hourly_bitmaps))
    )
    assert_same_rows(activity_df, fleet.activity(fleet.get_weekly_presence(sightings)))


def test_incremental_loads_keep_reports_exact_without_scanning_sightings(
    spark, tmp_path
):
    history = [
        make_sighting(1, -WEEK, 49),
        make_sighting(2, 0, 49),
        make_sighting(2, 0, 49, bike_number="B1"),
        make_sighting(3, 4000, 49),
    ]
    output = str(tmp_path / "out")
    hourly_df = activity.index_activity(
        spark, write_tables(tmp_path / "in", bike_status=history), output
    )
    assert values(hourly_df) == [(at(-WEEK), 1), (at(0), 2), (at(HOUR), 1)]

    def load_poll(snapshot_id, seconds, *bike_numbers, domain="north"):
        poll = make_poll(
            snapshot_id,
            seconds,
            city(1, make_free_bike_place(49, *map(bike, bike_numbers))),
        ) | {"domain": domain}
        ingest.load_polls(warehouse, create_df(spark, "live_polls", [poll]))

    warehouse = Warehouse.for_writing(spark, output)
    old_partition_files = list_parquet_files(
        tmp_path / "out/activity_bitmaps/day=20250527"
    )
    load_poll(4, 4100, "b1", "b2")
    id_files = list_parquet_files(tmp_path / "out/bike_ids")
    load_poll(5, 2 * HOUR, "b2")
    assert list_parquet_files(
        tmp_path / "out/bike_ids"
    ) == id_files and old_partition_files < list_parquet_files(
        tmp_path / "out/activity_bitmaps"
    )
    load_poll(6, 60 - WEEK, "b2", "b3", domain="west")
    assert values(warehouse.read("bike_ids"), "bike_id") == [1, 2, 3, 4]

    def compute_from_sightings(time_range, by_weekday):
        return collect_records(
            fleet.activity(
                fleet.get_weekly_presence(warehouse.read("bike_status", time_range)),
                by_weekday,
            )
        )

    for time_range in (
        TimeRange(at(1 - WEEK), at(4000)),
        TimeRange(at(4001), at(4100)),
        TimeRange(at(0), at(2 * HOUR)),
    ):
        assert_same_rows(
            fleet_reports.activity_by_hour(spark, output, time_range),
            compute_from_sightings(time_range, False),
        )
    expected = {
        by_weekday: compute_from_sightings(ALL_TIME, by_weekday)
        for by_weekday in REPORTS
    }
    # Corrupt the files so that any report that reads sightings fails.
    for file in list_parquet_files(tmp_path / "out/bike_status"):
        file.write_bytes(b"unreadable")
    for by_weekday, report in REPORTS.items():
        assert_same_rows(report(spark, output), expected[by_weekday])
