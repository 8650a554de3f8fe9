"""Collector log analysis. Lines are keyed by container and line number, and may be delivered more than once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from velolake.functions.times import HOUR, parse_iso, period_index
from velolake.operators.frames import stack, summarize
from velolake.operators.sequences import Timeline
from velolake.sources.logs import (
    EVENT_FIELDS,
    prefilter_by_text,
    with_content,
    with_record,
)
from velolake.sources.scratch import materialize

LINE_KEY = ("container", "line_no")

# The logging standard: required fields, allowed values, and the extra fields required on lifecycle records.
REQUIRED_FIELDS = (
    "ts",
    "level",
    "service",
    "logger",
    "instance",
    "env",
    "run_id",
    "msg",
)
LEVELS = ("debug", "info", "warning", "error")
ENVIRONMENTS = ("dev", "stg", "prod")
TIME_FORMAT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3,}Z\z"
BUILD_FIELDS = ("version", "commit", "config_source", "config_hash")

# Exception types by failure reason, and the bucket upper bounds of the iteration duration histogram.
FAILURE_TYPES = {
    "db": ("OperationalError", "InterfaceError", "UniqueViolation"),
    "http": ("URLError", "HTTPError"),
}
DURATION_BOUNDS_MS = (
    5,
    10,
    25,
    50,
    75,
    100,
    250,
    500,
    750,
    1000,
    2500,
    5000,
    7500,
    10000,
)

_RUN_KEY = ("container", "run_id")
_RUN_TIMELINE = Timeline.by_number(_RUN_KEY, "line_no")
_IS_ITERATION = "event IN ('ingest_success', 'ingest_failed')"
_IS_FAILURE = "event = 'ingest_failed'"
_INCIDENT_EVENTS = ("ingest_failed", "startup_success")


def events(lines: DataFrame) -> DataFrame:
    """Extract each line's searchable fields and content without deduplicating. Accepts batch or streaming input."""
    return with_record(with_content(lines), *EVENT_FIELDS).selectExpr(
        *LINE_KEY,
        "service",
        f"{parse_iso('record.ts')} AS ts",
        *(f"record.{name}" for name in EVENT_FIELDS[1:]),
        "content",
    )


def format_short_lines(lines: DataFrame, text: str | None = None) -> DataFrame:
    """Return deduplicated lines in short format. `is_match` is true if the content contains `text` or none is given."""
    fields = ", ".join(f"coalesce(record.{name}, '')" for name in EVENT_FIELDS)
    contents = with_content(lines).withColumn(
        "is_match", col("content").contains(text) if text else lit(True)
    )
    records = with_record(contents, *EVENT_FIELDS)
    return records.selectExpr(
        *LINE_KEY, f"concat_ws(' ', {fields}) AS formatted", "is_match"
    ).distinct()


def search(lines: DataFrame, text: str | None = None) -> DataFrame:
    """Return the matching rows of `format_short_lines`. Lines that cannot match are filtered out before parsing."""
    return (
        format_short_lines(prefilter_by_text(lines, text) if text else lines, text)
        .filter("is_match")
        .drop("is_match")
    )


def audit_logging_standard(lines: DataFrame) -> DataFrame:
    """Count the lines that violate each rule of the logging standard, per container."""

    def any_field_null(fields: tuple[str, ...]) -> str:
        return f"({' OR '.join(f'record.{name} IS NULL' for name in fields)})"

    rules = {
        "not_json": "record IS NULL",
        "missing_field": f"record IS NOT NULL AND {any_field_null(REQUIRED_FIELDS)}",
        "bad_level": f"record.level NOT IN {LEVELS}",
        "bad_env": f"record.env NOT IN {ENVIRONMENTS}",
        "bad_ts": f"record.ts NOT RLIKE r'{TIME_FORMAT}'",
        "missing_error": "record.level = 'error' AND record.error IS NULL",
        "missing_build": f"record.logger = 'app.lifecycle' AND {any_field_null(BUILD_FIELDS)}",
    }
    records = with_record(with_content(lines), *REQUIRED_FIELDS, *BUILD_FIELDS, "error")
    violations = records.selectExpr(
        *LINE_KEY, *(f"{condition} AS {rule}" for rule, condition in rules.items())
    ).distinct()
    return summarize(
        violations,
        ["container"],
        "count(*) AS lines",
        *(f"count_if({rule}) AS {rule}" for rule in rules),
    )


def compute_running_counters(lines: DataFrame) -> DataFrame:
    """Reconstruct each process's cumulative counters and duration histogram after every iteration."""
    iterations = _parse_records(
        lines, "run_id", "duration_ms", "exception_type"
    ).filter(f"{_IS_ITERATION} AND run_id IS NOT NULL AND duration_ms IS NOT NULL")
    conditions = {
        "iterations_total": "true",
        "failures_total": _IS_FAILURE,
        **{
            f"{reason}_failures": f"{_IS_FAILURE} AND exception_type IN {types}"
            for reason, types in FAILURE_TYPES.items()
        },
    }
    buckets = {
        f"within_{bound}": f"duration_ms <= {bound}" for bound in DURATION_BOUNDS_MS
    }
    increments = {
        name: f"if({condition}, 1L, 0L)"
        for name, condition in (conditions | buckets).items()
    }
    return _RUN_TIMELINE.running_sums(
        iterations, {**increments, "duration_sum_ms": "duration_ms"}
    ).selectExpr(
        *LINE_KEY,
        "run_id",
        "ts AS finished_at",
        *conditions,
        "failures_total - db_failures - http_failures AS unknown_failures",
        "duration_sum_ms",
        f"array_join(cast(array({', '.join(buckets)}) AS array<string>), ',') AS bucket_counts",
    )


def runs(lines: DataFrame) -> DataFrame:
    """Summarize each collector process: start and end times, iterations, failures and outcome."""
    records = materialize(_parse_records(lines, "run_id").filter("run_id IS NOT NULL"))
    failure_streaks = (
        _RUN_TIMELINE.runs(
            records.filter(_IS_ITERATION).select(*_RUN_KEY, "line_no", "event"),
            "earlier.event <> later.event",
        )
        .selectExpr(*_RUN_KEY, "first.event", "length AS streak")
        .filter(_IS_FAILURE)
        .drop("event")
    )
    return summarize(
        stack(records, failure_streaks),
        _RUN_KEY,
        "min(ts) AS started_at",
        "max(ts) AS ended_at",
        f"count_if({_IS_ITERATION}) AS iterations",
        f"count_if({_IS_FAILURE}) AS failures",
        "coalesce(max(streak), 0) AS longest_failure_streak",
        """CASE
            WHEN bool_or(event = 'crashed') THEN 'crashed'
            WHEN bool_or(event = 'shutdown_complete') THEN 'clean'
            ELSE 'open'
        END AS outcome""",
    )


def gap_causes(gaps: DataFrame, lines: DataFrame) -> DataFrame:
    """Classify each feed gap by the failures and restarts that its network's collector logged during it.

    Gaps and records are joined on domain and hour. A domain's gaps do not overlap, so each record matches a few
    dozen gaps at most.
    """
    gap_columns = ["domain", "gap_start", "gap_end", "gap_seconds"]
    hours_expr = f"explode(sequence({period_index('gap_start', HOUR)}, {period_index('gap_end', HOUR)})) AS hour"
    incidents = (
        _parse_records(prefilter_by_text(lines, *_INCIDENT_EVENTS))
        .filter(f"event IN {_INCIDENT_EVENTS}")
        .selectExpr("domain", f"{period_index('ts', HOUR)} AS hour", "ts", "event")
    )
    within_gap = "ts > gap_start AND ts <= gap_end"
    return summarize(
        gaps.selectExpr(*gap_columns, hours_expr).join(
            incidents, ["domain", "hour"], "left"
        ),
        gap_columns,
        f"count_if({within_gap} AND {_IS_FAILURE}) AS failures",
        f"count_if({within_gap} AND event = 'startup_success') AS restarts",
    ).selectExpr(
        "*",
        "CASE WHEN restarts > 0 THEN 'restart' WHEN failures > 0 THEN 'failures' ELSE 'unexplained' END AS cause",
    )


def _parse_records(lines: DataFrame, *fields: str) -> DataFrame:
    """Parse and deduplicate log lines, keeping the line key, domain, timestamp, event and requested fields."""
    records = with_record(with_content(lines), "ts", "event", *fields)
    return records.selectExpr(
        *LINE_KEY,
        "domain",
        f"{parse_iso('record.ts')} AS ts",
        "record.event",
        *(f"record.{name}" for name in fields),
    ).distinct()
