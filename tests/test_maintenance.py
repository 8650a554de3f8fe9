from datetime import UTC, datetime

import pytest

from tests.support import assert_same_rows, at, create_df, values
from velolake.functions.times import TimeRange
from velolake.operators import cleanup
from velolake.plans import maintenance
from velolake.sources.warehouse import Warehouse


def test_cleanup_keeps_backup_and_is_idempotent(spark, small_data_dir, tmp_path):
    output_dir = str(tmp_path)
    assert all(values(maintenance.cleanup_dry_run(spark, small_data_dir))[0])
    original = Warehouse(spark, small_data_dir)
    Warehouse.for_writing(spark, output_dir, original).commit(
        replace={"places": original.read("places")}
    )
    first_run_counts = values(
        maintenance.clean_history(spark, small_data_dir, output_dir),
        "table_name",
        "rows_after",
    )
    assert values(maintenance.verify_cleanup(spark, output_dir)) == [(0, 0, 0, 0, 0)]
    assert_same_rows(
        Warehouse(spark, output_dir).read("bike_status"),
        maintenance.detach_sighting_places(spark, small_data_dir),
    )
    (backup,) = tmp_path.glob("_replaced/*/places")
    assert_same_rows(
        spark.read.parquet(str(backup)).drop("bucket"), original.read("places")
    )

    rerun_report = maintenance.clean_history(spark, output_dir, output_dir)
    assert values(rerun_report) == [
        (table, row_count, row_count, 0, 0) for table, row_count in first_run_counts
    ]


def test_cleanup_fails_if_table_still_references_pseudo_station(
    spark, small_data_dir, monkeypatch
):
    monkeypatch.setattr(cleanup, "detach_places", lambda df, places: df)
    with pytest.raises(maintenance.CleanupError, match="bike_status"):
        maintenance.clean_history(spark, small_data_dir)


def test_schema_upgrade_adds_missing_columns_and_is_idempotent(
    spark, small_data_dir, tmp_path
):
    legacy_warehouse = Warehouse(spark, small_data_dir)
    output_dir = str(tmp_path)
    report = maintenance.conform_legacy_schema(spark, small_data_dir, output_dir)
    assert values(report, "table_name", "column_name", "was_added", "fill_value") == [
        ("bike_movement", "movement_reason", True, "place_change"),
        ("bike_status", "battery_range_km", False, None),
        ("cities", "place_types", True, None),
        ("cities", "return_to_official_only", True, None),
        ("place_status", "bike_types", False, None),
    ]
    for table, column, row_count, null_count in values(
        report, "table_name", "column_name", "row_count", "null_count"
    ):
        legacy_df = legacy_warehouse.read_as_stored(table)
        assert_same_rows(
            Warehouse(spark, output_dir)
            .read_as_stored(table)
            .select(legacy_df.columns),
            legacy_df,
        )
        assert (row_count, null_count) == (
            legacy_df.count(),
            legacy_warehouse.read(table).filter(f"{column} IS NULL").count(),
        )

    rerun_report = maintenance.conform_legacy_schema(spark, output_dir, output_dir)
    assert set(values(rerun_report, "was_added", "fill_value")) == {(False, None)}
    assert_same_rows(
        rerun_report.drop("was_added", "fill_value"),
        report.drop("was_added", "fill_value"),
    )


def test_merges_legacy_and_current_file_schemas(spark, tmp_path):
    table_dir = f"{tmp_path}/bike_movement.parquet"
    common_ddl = "movement_id bigint, end_fetched_at timestamp"
    create_df(spark, f"{common_ddl}, note string", [(1, at(0), "kept")]).write.parquet(
        table_dir
    )
    create_df(
        spark, f"{common_ddl}, movement_reason string", [(2, at(0), "station_change")]
    ).write.mode("append").parquet(table_dir)
    assert values(
        Warehouse(spark, str(tmp_path)).read("bike_movement"), "movement_reason"
    ) == [
        "place_change",
        "station_change",
    ]
    maintenance.conform_legacy_schema(spark, str(tmp_path), str(tmp_path))
    upgraded_df = Warehouse(spark, str(tmp_path)).read_as_stored("bike_movement")
    assert values(upgraded_df, "movement_reason", "note") == [
        ("place_change", "kept"),
        ("station_change", None),
    ]


def test_monthly_rewrite_overwrites_only_target_partition(
    spark, small_data_dir, tmp_path
):
    def list_partition_files(month):
        return {file for file in tmp_path.glob(f"bike_status/month={month}/*.parquet")}

    maintenance.write_monthly_partitions(spark, small_data_dir, str(tmp_path))
    may_files = list_partition_files(202505)
    june_files = list_partition_files(202506)
    mid_june = datetime(2025, 6, 15, tzinfo=UTC)
    report = maintenance.write_monthly_partitions(
        spark, small_data_dir, str(tmp_path), TimeRange(mid_june, mid_june)
    )
    assert set(values(report, "month_key")) == {"202506"}
    assert list_partition_files(202505) == may_files and list_partition_files(
        202506
    ).isdisjoint(june_files)
    for table in maintenance.MONTHLY_TABLES:
        written_df = spark.read.parquet(f"{tmp_path}/{table}").drop("month")
        assert_same_rows(written_df, Warehouse(spark, small_data_dir).read(table))
