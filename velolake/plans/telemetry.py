"""Collector monitoring reports, built from metrics and logs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from velolake.functions.times import ALL_TIME, MINUTE, TimeRange
from velolake.operators import collector_logs, metrics
from velolake.operators.joins import repartition_small_input
from velolake.plans.retention import read_log_lines, read_samples
from velolake.settings import DEFAULT_AS_OF
from velolake.sources.logs import filter_collector_lines, filter_project_lines
from velolake.sources.warehouse import Warehouse

ERROR_TEXT = "error"


def latest_metric_values(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each collector's latest up flag, iteration total, failure total and build information."""
    samples = read_samples(
        Warehouse(spark, data_dir), metrics.HEADLINE_METRICS, TimeRange(end=as_of)
    )
    return metrics.get_latest_values(samples, as_of)


def last_iteration_age(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the seconds elapsed since each collector last completed an iteration."""
    samples = read_samples(
        Warehouse(spark, data_dir), [metrics.LAST_ITERATION], TimeRange(end=as_of)
    )
    return metrics.last_iteration_age(samples, as_of)


def compute_counter_rates(
    source: Warehouse,
    metric_names: Sequence[str],
    during: TimeRange,
    window_s: int = metrics.TREND_WINDOW_S,
) -> DataFrame:
    """Compute counter rates over a time range, reading only the samples within the lookback windows."""
    samples = read_samples(source, metric_names, during.with_lead(window_s))
    return metrics.compute_rates(samples, metric_names, window_s).filter(
        during.holds("eval_time")
    )


def counter_rates(
    spark: SparkSession, data_dir: str, during: TimeRange = ALL_TIME
) -> DataFrame:
    """Compute iterations and failures per minute for each collector, accounting for counter resets."""
    per_second = compute_counter_rates(
        Warehouse(spark, data_dir),
        [metrics.ITERATIONS, metrics.FAILURES],
        during,
        MINUTE,
    )
    return per_second.selectExpr(
        *metrics.SERIES_KEY, "eval_time", f"rate * {MINUTE} AS per_minute"
    )


def failure_ratio(
    spark: SparkSession, data_dir: str, during: TimeRange = ALL_TIME
) -> DataFrame:
    """Compute the fraction of failed iterations over a five-minute sliding window."""
    return metrics.failure_ratio(
        compute_counter_rates(
            Warehouse(spark, data_dir), [metrics.ITERATIONS, metrics.FAILURES], during
        )
    )


def failures_by_reason(
    spark: SparkSession, data_dir: str, during: TimeRange = ALL_TIME
) -> DataFrame:
    """Compute failures per second by reason over a five-minute sliding window."""
    return metrics.failures_by_reason(
        compute_counter_rates(
            Warehouse(spark, data_dir), [metrics.FAILURE_REASONS], during
        )
    )


def duration_quantiles(
    spark: SparkSession, data_dir: str, during: TimeRange = ALL_TIME
) -> DataFrame:
    """Compute p50, p95 and p99 iteration duration over a five-minute sliding window."""
    return metrics.duration_quantiles(
        compute_counter_rates(
            Warehouse(spark, data_dir), [metrics.DURATION_BUCKETS], during
        )
    )


def parse_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse log lines from all of the project's services into events with six searchable fields."""
    lines = repartition_small_input(
        filter_project_lines(read_log_lines(Warehouse(spark, data_dir)))
    )
    return collector_logs.events(lines).drop("content").distinct()


def search_logs(
    spark: SparkSession, data_dir: str, text: str | None = ERROR_TEXT
) -> DataFrame:
    """Return collector log lines in compact form, filtered to those containing `text` if it is given."""
    return collector_logs.search(_read_collector_lines(spark, data_dir), text)


def log_standard_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each collector's log lines that violate the logging standard."""
    return collector_logs.audit_logging_standard(_read_collector_lines(spark, data_dir))


def run_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each collector process's counters and duration histogram from its logged iterations."""
    return collector_logs.compute_running_counters(
        _read_collector_lines(spark, data_dir)
    )


def collector_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each collector process: lifetime, iterations, failures and termination status."""
    return collector_logs.runs(_read_collector_lines(spark, data_dir))


def _read_collector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        filter_collector_lines(read_log_lines(Warehouse(spark, data_dir)))
    )
