import json

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    at,
    list_parquet_files,
    create_df,
    count_scanned_rows,
    values,
    write_tables,
)
from velolake.cli import main
from velolake.functions.times import TimeRange
from velolake.plans import compaction, retention, telemetry
from velolake.sources.warehouse import Warehouse

DAY = 86_400


def line(container, line_no, seconds=None, project="fleet"):
    """Build a log line whose record and envelope timestamps differ. The JSON is truncated if `seconds` is None."""
    envelope = json.dumps(
        {
            "log": json.dumps({"ts": at(99 * DAY).isoformat()}),
            "time": at(seconds or 0).isoformat(),
        }
    )
    return (
        container,
        line_no,
        project,
        "app",
        "north",
        envelope[:-1] if seconds is None else envelope,
    )


def sample(seconds, metric="app_up", instance="i1", value=1.0):
    return (metric, instance, "{}", at(seconds), value)


def store(warehouse, lines=(), samples=()):
    tables = (
        create_df(warehouse.spark, "log_lines", lines),
        create_df(warehouse.spark, "metric_samples", samples),
    )
    retention.store_telemetry(warehouse, *tables)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.for_writing(spark, str(tmp_path))


def test_retention_handles_duplicates_missing_timestamps_and_cutoff_boundary(
    spark, tmp_path
):
    lines = [
        line("c1", 1),
        line("c1", 2, -1),
        line("c1", 3),
        line("c1", 4, 0),
        line("c1", 4, 0),
        line("c1", 50_000),
    ]
    lines += [line("c2", 1, -DAY), line("foreign", 1, 0, project="other")]
    samples = [
        sample(-1),
        sample(0, value=None),
        sample(0, value=None),
        sample(5, ""),
        sample(-DAY, instance="I1"),
    ]
    input_dir = write_tables(tmp_path, log_lines=lines, metric_samples=samples)
    assert values(
        retention.apply_telemetry_retention(spark, input_dir, as_of=at(14 * DAY))
    ) == [
        ("logs", "c1", 5, 2, 3, at(0), at(0)),
        ("logs", "c2", 1, 1, 0, None, None),
        ("metrics", "I1", 1, 1, 0, None, None),
        ("metrics", "i1", 3, 1, 2, at(0), at(5)),
    ]


def test_incremental_loads_deduplicate_and_fill_timestamps_from_stored_rows(warehouse):
    store(warehouse, [line("c1", 1, 0), line("c1", 3)], [sample(0)])
    store(
        warehouse,
        [line("c1", 3), line("c1", 4), line("c1", 5, 60), line("c1", 6)],
        [sample(0), sample(-DAY)],
    )
    timestamps = values(warehouse.read("log_store"), "line_no", "logged_at")
    assert timestamps == [(1, at(0)), (3, at(0)), (4, at(0)), (5, at(60)), (6, at(60))]
    assert values(warehouse.read("sample_store")) == [sample(-DAY), sample(0)]


def test_expiry_rewrites_only_cutoff_partition_and_is_idempotent(
    spark, warehouse, tmp_path
):
    store(warehouse, samples=[sample(seconds) for seconds in (-2 * DAY, -60, 60, DAY)])
    retained_files = list_parquet_files(tmp_path / "sample_store/day=20250604")
    # Corrupt the files to verify that a fully expired partition is dropped without being read.
    for file in list_parquet_files(tmp_path / "sample_store/day=20250601"):
        file.write_bytes(b"unreadable")
    assert (
        main(
            [
                "expire",
                str(tmp_path),
                "--as-of",
                at(DAY).isoformat(),
                "--retention-hours",
                "24",
            ]
        )
        == 0
    )
    assert values(warehouse.read("sample_store"), "ts") == [at(60), at(DAY)]
    assert retained_files < list_parquet_files(tmp_path / "sample_store")
    assert retention.expire(spark, str(tmp_path), at(DAY), retention_hours=24) == {}


def test_latest_values_scan_only_required_metrics_and_include_stale_series(
    spark, warehouse, tmp_path
):
    buckets = [sample(n, "app_iteration_duration_seconds_bucket") for n in range(500)]
    store(
        warehouse,
        samples=[
            *buckets,
            sample(30),
            sample(0, instance="i2"),
            sample(-9 * DAY, instance="gone"),
        ],
    )
    store(warehouse, samples=[sample(15, value=0.0), sample(DAY), sample(0, "app-up")])
    for _ in range(2):
        latest_df = telemetry.latest_metric_values(spark, str(tmp_path), as_of=at(60))
        assert values(latest_df, "instance", "ts") == [
            ("gone", at(-9 * DAY)),
            ("i1", at(30)),
            ("i2", at(0)),
        ]
        assert count_scanned_rows(latest_df) == 5
        assert (
            count_scanned_rows(
                retention.read_samples(warehouse, ["app_up"], TimeRange(at(DAY)))
            )
            == 1
        )
        compaction.compact(spark, str(tmp_path))
    (file,) = list_parquet_files(
        tmp_path / "sample_store/day=20250603/subfolder=app_up"
    )
    assert pq.read_table(file)["ts"].to_pylist() == [at(0), at(15), at(30), at(0)]


def test_reports_match_between_raw_and_stored_telemetry(
    spark, warehouse, small_data_dir
):
    source = Warehouse(spark, small_data_dir)
    retention.store_telemetry(
        warehouse, source.read("log_lines"), source.read("metric_samples")
    )
    for report in (
        telemetry.last_iteration_age,
        telemetry.failure_ratio,
        telemetry.search_logs,
    ):
        assert_same_rows(report(spark, warehouse.root), report(spark, small_data_dir))


def test_store_and_expire_balance_samples_across_tasks(
    spark, warehouse, tmp_path, monkeypatch
):
    def count_rows_per_file():
        return [
            pq.read_metadata(file).num_rows
            for file in list_parquet_files(tmp_path / "sample_store")
        ]

    monkeypatch.setattr(retention, "SAMPLES_PER_TASK", 100)
    store(
        warehouse,
        samples=[sample(seconds) for seconds in (*range(2000), *range(0, 2000, 10))],
    )
    assert sum(count_rows_per_file()) == 2000 and max(count_rows_per_file()) <= 150
    retention.expire(spark, warehouse.root, at(14 * DAY + 100))
    assert sum(count_rows_per_file()) == 1900 and max(count_rows_per_file()) <= 150
