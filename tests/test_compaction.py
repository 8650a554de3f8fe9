from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tests.feed_builders import make_sighting
from tests.support import (
    assert_same_rows,
    at,
    list_parquet_files,
    create_df,
    collect_records,
    count_scanned_rows,
    values,
    write_tables,
)
from velolake.functions.times import TimeRange
from velolake.plans import compaction
from velolake.sources.warehouse import Warehouse

DAY = 86_400


@pytest.fixture
def warehouse(spark, tmp_path):
    """Load two months of snapshots in two commits; the second adds a column that is not in the table schema."""
    warehouse = Warehouse.for_writing(spark, str(tmp_path))
    warehouse.commit(
        append={
            "snapshots": create_df(
                spark, "snapshots", [(1, at(-9 * DAY)), (2, at(60)), (2, at(60))]
            )
        }
    )
    extra_column_df = create_df(
        spark,
        "snapshot_id long, fetched_at timestamp, note string",
        [(3, at(0), "kept")],
    )
    warehouse.commit(append={"snapshots": extra_column_df})
    return warehouse


def test_compaction_enables_data_skipping_for_short_time_ranges(spark, tmp_path):
    warehouse = Warehouse.for_writing(spark, str(tmp_path))
    start = int(at(0).timestamp())
    for batch in range(3):
        ids = spark.range(batch, 300_000, 3, 4).selectExpr(
            "id AS snapshot_id", "string(id % 500) AS bike_number"
        )
        hashed_time_expr = f"timestamp_seconds({start} + pmod(hash(snapshot_id), {20 * DAY})) AS fetched_at"
        warehouse.commit(append={"bike_status": ids.selectExpr("*", hashed_time_expr)})
    time_range = TimeRange(at(7 * DAY), at(7 * DAY + 900))
    expected = collect_records(warehouse.read("bike_status", time_range))
    assert count_scanned_rows(warehouse.read("bike_status", time_range)) == 300_000

    (report,) = compaction.compact(
        spark, warehouse.root, file_bytes=1 << 20, row_group_bytes=1 << 16
    )
    assert (
        report[:4] == ("bike_status", "202506", 300_000, 12)
        and 1 < report.files_after < 6
    )
    assert_same_rows(warehouse.read("bike_status", time_range), expected)
    assert (
        len(expected)
        <= count_scanned_rows(warehouse.read("bike_status", time_range))
        < 9_000
    )
    files = sorted(list_parquet_files(tmp_path / "bike_status"))
    times = [
        time for file in files for time in pq.read_table(file)["fetched_at"].to_numpy()
    ]
    assert all(earlier <= later for earlier, later in pairwise(times))


def test_rewrites_only_partitions_with_new_rows_and_preserves_values(
    spark, warehouse, tmp_path
):
    rows_before = collect_records(
        warehouse.read_as_stored("snapshots").select(
            "snapshot_id", "fetched_at", "note"
        )
    )
    assert [report[1:3] for report in compaction.compact(spark, warehouse.root)] == [
        ("202505", 1),
        ("202506", 3),
    ]
    assert_same_rows(
        warehouse.read_as_stored("snapshots").select(
            "snapshot_id", "fetched_at", "note"
        ),
        rows_before,
    )
    assert compaction.compact(spark, warehouse.root) == []

    june_files = list_parquet_files(tmp_path / "snapshots/month=202506")
    warehouse.commit(
        append={"snapshots": create_df(spark, "snapshots", [(4, at(-10 * DAY))])}
    )
    assert compaction.compact(spark, warehouse.root, TimeRange(at(0))) == []
    assert compaction.compact(spark, warehouse.root) == [
        ("snapshots", "202505", 2, 2, 1)
    ]
    assert list_parquet_files(tmp_path / "snapshots/month=202506") == june_files


@pytest.mark.parametrize(
    "fault", [lambda df: df.distinct(), lambda df: df.replace("kept", "altered")]
)
def test_corrupted_rewrite_preserves_original_files(
    spark, warehouse, tmp_path, monkeypatch, fault
):
    files_before = list_parquet_files(tmp_path)
    original_write = compaction.write_folders
    monkeypatch.setattr(
        compaction,
        "write_folders",
        lambda table, df, *args: original_write(table, fault(df), *args),
    )
    with pytest.raises(compaction.CompactionError, match="snapshots 202506"):
        compaction.compact(spark, warehouse.root)
    assert list_parquet_files(tmp_path) == files_before


def test_history_compaction_is_idempotent_and_works_in_place(spark, tmp_path):
    empty_tables = dict.fromkeys(
        ("snapshots", "city_status", "place_status", "bike_movement"), []
    )
    rows = [
        make_sighting(1, 0, 49),
        make_sighting(5, 900, 49),
        make_sighting(9, 899, 49),
        make_sighting(9, 899, 49, bike_number="B1"),
    ]
    input_dir = write_tables(tmp_path / "data", bike_status=rows, **empty_tables)
    for output in (f"{tmp_path}/out", f"{tmp_path}/out", input_dir):
        assert values(
            compaction.history_compaction(spark, input_dir, output, batches=2).drop(
                "table_name"
            )
        ) == [
            (at(0), 3, 2, at(0), at(899)),
            (at(900), 1, 1, at(900), at(900)),
        ]


def test_highly_compressible_rows_are_sorted_by_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(compaction, "FILE_ROWS", 10_000)
    warehouse = Warehouse.for_writing(spark, str(tmp_path))
    start = int(at(0).timestamp())
    df = spark.range(45_000).selectExpr(
        "id AS snapshot_id", f"timestamp_seconds({start}) AS fetched_at"
    )
    warehouse.commit(append={"bike_status": df})
    compaction.compact(spark, warehouse.root)
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in list_parquet_files(tmp_path / "bike_status")
    ]
    assert (len(row_counts), sum(row_counts)) == (5, 45_000) and max(
        row_counts
    ) < 15_000
