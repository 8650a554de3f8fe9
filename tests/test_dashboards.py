import inspect
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, values
from velolake.functions.times import TimeRange
from velolake.jobs import discover_jobs
from velolake.plans import dashboards
from velolake.sources.warehouse import Warehouse


def test_refresh_overwrites_panels_and_applies_as_of_and_time_range(
    spark, small_data_dir, tmp_path
):
    options = {
        "as_of": datetime(2026, 1, 1, tzinfo=UTC),
        "during": TimeRange(datetime(2025, 5, 29), datetime(2025, 6, 2)),
    }
    dashboards.fleet_dashboard_refresh(spark, small_data_dir, str(tmp_path))
    row_counts = dict(
        values(
            dashboards.fleet_dashboard_refresh(
                spark, small_data_dir, str(tmp_path), **options
            ),
            "panel",
            "row_count",
        )
    )
    assert row_counts["station_hotspots"] == row_counts["trips_per_day"] == 0

    warehouse = Warehouse(spark, str(tmp_path))
    jobs = discover_jobs()
    for panel in row_counts:
        job_kwargs = {
            name: value
            for name, value in options.items()
            if name in inspect.signature(jobs[panel]).parameters
        }
        if job_kwargs:
            assert_same_rows(
                warehouse.read(panel), jobs[panel](spark, small_data_dir, **job_kwargs)
            )


def test_follow_dashboard_retries_transient_failures_and_raises_on_persistent_ones(
    spark, tmp_path, monkeypatch
):
    outcomes = [False] * 4 + [True] + [False] * 6

    def flaky_publish(*_):
        if not outcomes.pop(0):
            raise PySparkException("made-up failure")

    monkeypatch.setattr(dashboards, "_publish_stored", flaky_publish)
    with pytest.raises(PySparkException):
        dashboards.follow_dashboard(spark, str(tmp_path), every_s=0)
    assert outcomes == [False]
