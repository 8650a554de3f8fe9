"""Tests for the physical plan properties needed to scale to large inputs."""

import re
from datetime import datetime

import pytest

from velolake.functions.times import TimeRange
from velolake.jobs import discover_jobs
from velolake.operators import metrics, movements
from velolake.sources import polls
from velolake.sources.warehouse import Warehouse

JOBS = discover_jobs()


def explain_plan(df):
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count(node_name, plan):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_pairing_scans_once_and_never_partitions_by_bike_alone(spark, small_data_dir):
    plan = explain_plan(
        movements.find_displacements(
            Warehouse(spark, small_data_dir).read("bike_status")
        )
    )
    assert (count("Scan", plan), count("Exchange", plan)) == (1, 2)
    assert re.findall(r"hashpartitioning\((\w+)", plan) == ["_chunk", "_side"]
    assert "battery" not in plan


def test_flattening_parses_json_in_one_step_without_shuffle(spark, small_data_dir):
    plan = explain_plan(
        polls.extract_sightings(
            polls.parse_polls(Warehouse(spark, small_data_dir).read("live_polls"))
        )
    )
    assert count("Exchange", plan) == 0
    assert sum("from_json" in line for line in plan.splitlines()) == 1


def test_compute_rates_shuffles_samples_once(spark, small_data_dir):
    samples = Warehouse(spark, small_data_dir).read("metric_samples")
    assert (
        count(
            "Exchange",
            explain_plan(
                metrics.compute_rates(
                    samples, metrics.COUNTER_METRICS, metrics.TREND_WINDOW_S
                )
            ),
        )
        == 1
    )


def test_last_status_is_reduced_before_shuffle(spark, small_data_dir):
    assert re.search(
        r"WindowGroupLimit\n.*\n.*Partial",
        explain_plan(JOBS["current_bike_positions"](spark, small_data_dir)),
    )


def test_time_range_filter_is_pushed_down_to_scan(spark, small_data_dir):
    plan = explain_plan(
        JOBS["activity_by_hour"](spark, small_data_dir, TimeRange(datetime(2025, 6, 1)))
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(fetched_at", plan)
    assert "ReadSchema: struct<fetched_at:timestamp,bike_number:string>" in plan


@pytest.mark.parametrize(
    "name",
    [
        "fleet_indicators",
        "gap_causes",
        "station_catchment",
        "zone_geofence",
        "cleaned_movements",
        "duration_quantiles",
    ],
)
def test_jobs_use_equi_joins_when_broadcast_is_disabled(
    spark, no_broadcasts, small_data_dir, name
):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python",
        explain_plan(JOBS[name](spark, small_data_dir)),
    )
