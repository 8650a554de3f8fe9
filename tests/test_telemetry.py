import json

import pytest

from tests.support import assert_same_rows, at, create_df, values, write_tables
from velolake.functions.times import TimeRange
from velolake.operators import collector_logs, metrics
from velolake.plans import telemetry


def make_metric_series(points, metric=metrics.ITERATIONS, **labels):
    return [
        (metric, "one", json.dumps(labels), at(seconds), value)
        for seconds, value in points
    ]


def log(spark, *contents):
    """Build a log_lines DataFrame for one collector, serializing dicts as JSON records."""
    messages = (
        json.dumps(content) if isinstance(content, dict) else content
        for content in contents
    )
    lines = [
        (
            "c1",
            index * 30_000,
            "fleet",
            "app",
            "north",
            json.dumps({"log": f"{message}\n"}),
        )
        for index, message in enumerate(messages)
    ]
    return create_df(spark, "log_lines", lines + lines[:2])


@pytest.mark.parametrize(
    ("points", "per_minute"),
    [
        pytest.param(
            [(-60, 10), (-30, 13), (-30, 13), (0, 16)], 6, id="both ends are included"
        ),
        pytest.param(
            [(-55, 10), (-40, 12), (-25, 1), (-10, 3), (-5, None)],
            5 * 60 / 45,
            id="a drop is a restart",
        ),
        pytest.param(
            [(-20, 100), (-10, 101)], 25 / 10, id="a distant edge gives half a spacing"
        ),
        pytest.param(
            [(-45, 1), (-30, 11), (-15, 21), (-1, float("nan"))],
            20 * 46.5 / 30,
            id="never back past zero",
        ),
    ],
)
def test_counter_rate_across_hour_boundary(spark, tmp_path, points, per_minute):
    rates_df = telemetry.counter_rates(
        spark, write_tables(tmp_path, metric_samples=make_metric_series(points))
    )
    assert values(rates_df, "eval_time", "per_minute") == [
        (at(0), pytest.approx(per_minute))
    ]


@pytest.mark.parametrize(
    ("growth", "quantiles"),
    [
        (
            {"1": 60, "2.5": 50, "5": 96, "slow": 1, "+Inf": 100},
            (50 / 60, 2.5 + 2.5 * 35 / 36, 5),
        ),
        ({"1": 0, "+Inf": 0}, (None, None, None)),
        ({"+Inf": 5}, (None, None, None)),
    ],
)
def test_histogram_quantiles(spark, growth, quantiles):
    samples = [
        row
        for le, count in growth.items()
        for row in make_metric_series(
            [(-300, 0), (0, count)], metrics.DURATION_BUCKETS, le=le
        )
    ]
    rates_df = metrics.compute_rates(
        create_df(spark, "metric_samples", samples),
        metrics.COUNTER_METRICS,
        metrics.TREND_WINDOW_S,
    )
    result_df = metrics.duration_quantiles(rates_df)
    assert values(result_df, "p50", "p95", "p99") == [pytest.approx(quantiles)]


@pytest.mark.parametrize(
    "report",
    [telemetry.counter_rates, telemetry.failure_ratio, telemetry.duration_quantiles],
)
def test_time_range_report_matches_filtered_full_report(spark, small_data_dir, report):
    full_df = report(spark, small_data_dir)
    eval_times = sorted(set(values(full_df, "eval_time")))
    time_range = TimeRange(
        eval_times[len(eval_times) // 3], eval_times[len(eval_times) // 2]
    )
    assert_same_rows(
        report(spark, small_data_dir, time_range),
        full_df.filter(time_range.holds("eval_time")),
    )


def test_search_matches_against_full_content(spark):
    logs_df = log(
        spark,
        {"level": "info", "stack": "x" * 30_000 + "error"},
        {"msg": "URLError"},
        "read error",
        "ERROR",
        '{"error": "cut',
    )
    assert values(collector_logs.search(logs_df, "error"), "formatted") == [
        " " * 5,
        " " * 5,
        " info    ",
    ]
    assert collector_logs.search(logs_df).count() == 5


def test_search_decodes_json_escapes_in_envelope(spark):
    logs_df = create_df(
        spark,
        "log_lines",
        [
            {
                "container": "c1",
                "line_no": 1,
                "line": r'{"log": "\u0065rror in \"a\/b\""}',
            }
        ],
    )
    assert (
        collector_logs.search(logs_df, "error").count()
        == collector_logs.search(logs_df, '"a/b"').count()
        == 1
    )


def test_counters_and_streaks_follow_line_order_within_a_run(spark):
    def make_iteration_record(event, **fields):
        return {"run_id": "r1", "event": f"ingest_{event}", "duration_ms": 10, **fields}

    logs_df = log(
        spark,
        make_iteration_record("failed", exception_type="URLError"),
        make_iteration_record("success", duration_ms=20_000),
        make_iteration_record("failed", exception_type="OperationalError"),
        make_iteration_record("success", run_id="r2"),
        make_iteration_record("failed", duration_ms="10"),
        make_iteration_record("failed"),
        {"run_id": "r1", "event": "crashed"},
        {"run_id": "r1", "event": "shutdown_complete"},
    )
    last_row = values(
        collector_logs.compute_running_counters(logs_df).drop(
            "container", "finished_at"
        )
    )[-1]
    assert last_row == (150_000, "r1", 4, 3, 1, 1, 1, 20_030, "0" + ",3" * 13)
    runs = values(
        collector_logs.runs(logs_df),
        "run_id",
        "iterations",
        "longest_failure_streak",
        "outcome",
    )
    assert runs == [("r1", 5, 3, "crashed"), ("r2", 1, 0, "open")]


def test_gap_causes_use_exclusive_start_and_inclusive_end(spark):
    gaps_df = create_df(
        spark,
        "snapshot_gaps",
        [
            ("north", at(0), at(9000)),
            ("north", at(9000), at(9100)),
            ("south", at(0), at(9000)),
        ],
    )
    events = {
        0: "startup_success",
        4000: "ingest_failed",
        9000: "ingest_failed",
        9050: "startup_success",
    }
    logs_df = log(
        spark,
        *(
            {"ts": at(seconds).isoformat(), "event": event}
            for seconds, event in events.items()
        ),
    )
    assert values(
        collector_logs.gap_causes(gaps_df, logs_df),
        "domain",
        "gap_start",
        "failures",
        "cause",
    ) == [
        ("north", at(0), 2, "failures"),
        ("north", at(9000), 0, "restart"),
        ("south", at(0), 0, "unexplained"),
    ]
