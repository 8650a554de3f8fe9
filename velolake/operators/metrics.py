"""Collector monitoring based on scraped metric samples. A *series* is one metric, instance and label set."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from velolake.functions.expressions import once
from velolake.functions.times import MICROS_PER_SECOND, MINUTE, timestamp_literal
from velolake.operators.frames import summarize

# Metrics exported by each collector.
UP = "app_up"
BUILD_INFO = "app_build_info"
ITERATIONS = "app_iterations_total"
FAILURES = "app_iteration_failures_total"
FAILURE_REASONS = "app_iteration_failure_reasons_total"
DURATION_BUCKETS = "app_iteration_duration_seconds_bucket"
LAST_ITERATION = "app_last_iteration_timestamp_seconds"
HEADLINE_METRICS = (UP, ITERATIONS, FAILURES, BUILD_INFO)
COUNTER_METRICS = (ITERATIONS, FAILURES, FAILURE_REASONS, DURATION_BUCKETS)

SERIES_KEY = ("metric", "instance", "labels")
TREND_WINDOW_S = 5 * MINUTE

_WINDOWS_PER_BLOCK = 8
_NUMBER_PATTERN = (
    r"r'^([-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?|\+?(?i:inf(inity)?))$'"
)


def get_latest_values(
    samples: DataFrame, as_of: datetime, metrics: Sequence[str] = HEADLINE_METRICS
) -> DataFrame:
    """Return the latest sample of each series at or before `as_of`, with no staleness limit."""
    valid_samples = _filter_valid_samples(samples, metrics).filter(
        f"ts <= {timestamp_literal(as_of)}"
    )
    return summarize(
        valid_samples, SERIES_KEY, "max(ts) AS ts", "max_by(value, ts) AS value"
    )


def last_iteration_age(samples: DataFrame, as_of: datetime) -> DataFrame:
    """Return the seconds since each collector last finished an iteration."""
    age_expr = f"unix_micros({timestamp_literal(as_of)}) / {MICROS_PER_SECOND} - value"
    return get_latest_values(samples, as_of, [LAST_ITERATION]).selectExpr(
        "instance", "labels", "ts", f"{age_expr} AS age_seconds"
    )


def compute_rates(
    samples: DataFrame, metrics: Sequence[str], window_s: int, step_s: int = MINUTE
) -> DataFrame:
    """Compute each counter series' per-second `rate` over sliding windows ending at every multiple of `step_s`.

    A decrease is a counter reset. The sampled span is extrapolated to a window boundary within 1.1 sample
    intervals, otherwise by half an interval, and never back past the counter's zero. Duplicate samples count once.
    """
    window_us = window_s * MICROS_PER_SECOND
    step_us = step_s * MICROS_PER_SECOND
    block_us = _WINDOWS_PER_BLOCK * window_us
    # Partition each series into blocks of evaluation times. Samples just before a block are replicated
    # into it, so every window lies within one block and needs no further shuffle.
    block_samples = (
        _filter_valid_samples(samples, metrics)
        .selectExpr(*SERIES_KEY, "unix_micros(ts) AS at", "value")
        .selectExpr(
            "*",
            f"explode(sequence(floor(at / {block_us}), floor((at + {window_us}) / {block_us}))) AS block",
        )
    )
    window_spec = f"OVER (PARTITION BY block, {', '.join(SERIES_KEY)} ORDER BY at)"
    window_samples = (
        block_samples.selectExpr(
            "*",
            f"lag(at) {window_spec} AS previous_at",
            f"lag(value) {window_spec} AS previous",
        )
        .filter("previous_at IS DISTINCT FROM at")
        .selectExpr(
            "*",
            f"explode(sequence(at + pmod(-at, {step_us}), at + pmod(-at, {step_us}) + {window_us}, {step_us}L)) AS until",
        )
        .filter(f"until - at <= {window_us} AND floor(until / {block_us}) = block")
    )
    increase_expr = f"if(previous_at >= until - {window_us}, if(value < previous, value, value - previous), 0)"
    window_stats = summarize(
        window_samples,
        ["block", *SERIES_KEY, "until"],
        "count(*) - 1 AS steps",
        "max(at) - min(at) AS span",
        f"min(at) - (until - {window_us}) AS head",
        "until - max(at) AS tail",
        "min_by(value, at) AS first_value",
        f"sum({increase_expr}) AS increase",
    )

    def extrapolation_expr(gap_col: str) -> str:
        return f"if(10 * {gap_col} * steps < 11 * span, {gap_col}, span / steps / 2)"

    start_extrapolation = f"least({extrapolation_expr('head')}, if(increase > 0, span * first_value / increase, NULL))"
    return window_stats.filter("steps > 0").selectExpr(
        *SERIES_KEY,
        "timestamp_micros(until) AS eval_time",
        f"increase * (span + {start_extrapolation} + {extrapolation_expr('tail')}) / span / {window_s} AS rate",
    )


def failure_ratio(series_rates: DataFrame) -> DataFrame:
    """Compute the fraction of failed iterations across all collectors."""
    totals = summarize(
        series_rates,
        ["eval_time"],
        f"sum(rate) FILTER (WHERE metric = '{ITERATIONS}') AS iteration_rate",
        f"sum(rate) FILTER (WHERE metric = '{FAILURES}') AS failure_rate",
    )
    return totals.filter("iteration_rate IS NOT NULL").selectExpr(
        "*", "try_divide(failure_rate, iteration_rate) AS ratio"
    )


def failures_by_reason(series_rates: DataFrame) -> DataFrame:
    """Compute failures per second across all collectors, grouped by the `reason` label."""
    reason_expr = "coalesce(get_json_object(labels, '$.reason'), '') AS reason"
    failures = series_rates.filter(col("metric") == FAILURE_REASONS)
    return summarize(failures, ["eval_time", reason_expr], "sum(rate) AS per_second")


def duration_quantiles(
    series_rates: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate iteration duration quantiles across all collectors by interpolating in cumulative histogram buckets."""
    bound_expr = f"try_cast(regexp_substr(trim(get_json_object(labels, '$.le')), {_NUMBER_PATTERN}) AS double)"
    histograms = series_rates.filter(col("metric") == DURATION_BUCKETS)
    rates_by_labels = summarize(
        histograms, ["eval_time", "labels"], "sum(rate) AS rate"
    )
    with_bounds = rates_by_labels.selectExpr(
        "*", f"{once(bound_expr)} AS bound"
    ).filter("bound IS NOT NULL")
    buckets = summarize(with_bounds, ["eval_time", "bound"], "sum(rate) AS rate")
    # Enforce monotonicity: buckets are extrapolated separately, so a sum can fall below that of a lower bucket.
    bucket_window = "OVER (PARTITION BY eval_time ORDER BY bound)"
    monotonic_buckets = buckets.selectExpr(
        "eval_time", "bound", f"max(rate) {bucket_window} AS reached"
    ).selectExpr(
        "*",
        f"lag(bound) {bucket_window} AS lower_bound",
        f"lag(reached, 1, 0) {bucket_window} AS lower_reached",
        "max(if(bound = double('inf'), reached, NULL)) OVER (PARTITION BY eval_time) AS total",
    )

    def quantile_expr(percentile: int) -> str:
        rank = f"({percentile / 100}D * total)"
        lower_bound = "coalesce(lower_bound, 0)"
        interpolated = f"{lower_bound} + (bound - {lower_bound}) * try_divide({rank} - lower_reached, reached - lower_reached)"
        estimate = f"if(bound = double('inf'), lower_bound, {interpolated})"
        return f"min_by({estimate}, bound) FILTER (WHERE total <> 0 AND reached >= {rank} * (1 - 1e-9)) AS p{percentile}"

    return summarize(
        monotonic_buckets.filter("total IS NOT NULL"),
        ["eval_time"],
        *map(quantile_expr, percentiles),
    )


def _filter_valid_samples(samples: DataFrame, metrics: Sequence[str]) -> DataFrame:
    return samples.filter(col("metric").isin(*metrics)).filter(
        "value IS NOT NULL AND NOT isnan(value)"
    )
