"""Feed continuity: polling gap detection and freshness checks for each network."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from velolake.functions.times import (
    ALL_TIME,
    DAY,
    HOUR,
    TimeRange,
    timestamp_literal,
    period_start,
    whole_seconds_between,
)
from velolake.operators.domains import ensure_overall_domain
from velolake.operators.frames import stack, summarize
from velolake.operators.sequences import Timeline
from velolake.settings import POLL_INTERVAL_S

# Polls over 1.5 intervals apart form a gap. A feed is stale after 3 intervals or 3 minutes, whichever is longer.
GAP_INTERVALS = 1.5
STALE_INTERVALS = 3
MIN_STALE_AGE_S = 180


def is_gap(start: str, end: str, interval_s: int) -> str:
    """Return a SQL predicate that tests for a gap between two polls. Always false if the interval is not positive."""
    return (
        f"{whole_seconds_between(start, end)} > {int(GAP_INTERVALS * interval_s)}"
        if interval_s > 0
        else "false"
    )


def find_history_gaps(
    snapshots: DataFrame, interval_s: int = POLL_INTERVAL_S
) -> DataFrame:
    """Find gaps between each domain's snapshots in event-time order, including late-arriving snapshots."""
    polls = snapshots.select("domain", "fetched_at", "snapshot_id")
    gap_args = ("earlier.fetched_at", "later.fetched_at", interval_s)
    return _select_gap_columns(
        Timeline.by_poll_time("domain").pairs(polls, is_gap(*gap_args)), *gap_args
    )


def find_arrival_gaps(
    last_seen: DataFrame, snapshots: DataFrame, interval_s: int = POLL_INTERVAL_S
) -> DataFrame:
    """Find gaps in arrival (`snapshot_id`) order, as a collector does, measured from the poll-time high-water mark.

    `last_seen` is the output of `get_last_seen` for earlier arrivals. A late or replayed snapshot neither creates nor
    retracts a gap.
    """
    arrivals = stack(last_seen, snapshots.select("domain", "fetched_at", "snapshot_id"))
    with_high_water_mark = Timeline.by_number(
        ("domain",), "snapshot_id"
    ).earlier_maxima(arrivals, {"known_until": "fetched_at"})
    gap_args = ("known_until", "fetched_at", interval_s)
    return _select_gap_columns(
        with_high_water_mark.filter(is_gap(*gap_args)), *gap_args, "snapshot_id"
    )


def get_last_seen(*snapshots: DataFrame) -> DataFrame:
    """Return the latest poll time for each domain."""
    return summarize(stack(*snapshots), ["domain"], "max(fetched_at) AS fetched_at")


def check_freshness(
    snapshots: DataFrame,
    cities: DataFrame,
    as_of: datetime,
    interval_s: int = POLL_INTERVAL_S,
) -> DataFrame:
    """Check whether each domain's latest snapshot is recent enough. A domain with cities but no snapshot fails."""
    max_age_s = max(STALE_INTERVALS * interval_s, MIN_STALE_AGE_S)
    age = whole_seconds_between("fetched_at", timestamp_literal(as_of))
    return get_last_seen(snapshots, cities.select("domain").dropna()).selectExpr(
        "domain",
        "fetched_at AS last_fetched_at",
        f"{age} AS age_seconds",
        f"{max_age_s} AS max_age_seconds",
        f"if({age} <= {max_age_s}, 'ok', 'fail') AS status",
    )


def gap_indicators(snapshots: DataFrame, gaps: DataFrame, as_of: datetime) -> DataFrame:
    """Count the polls missed in gaps ending in the last 24 hours and report the latest gap, by domain and overall."""
    is_recent = TimeRange.looking_back(as_of, DAY).holds("gap_end")
    return summarize(
        ensure_overall_domain(stack(gaps, snapshots.select("domain"))),
        ["domain"],
        f"sum(if({is_recent}, missing_count, 0)) AS missing_snapshots",
        "max(gap_end) AS last_gap_end",
        "max(struct(gap_end, gap_seconds)).gap_seconds AS last_gap_seconds",
    )


def compute_hourly_quality(
    snapshots: DataFrame, gaps: DataFrame, time_range: TimeRange = ALL_TIME
) -> DataFrame:
    """Return each hour's snapshot count and the duration of the longest gap that ended in that hour."""
    events = stack(
        snapshots.selectExpr("fetched_at AS time", "snapshot_id"),
        gaps.selectExpr("gap_end AS time", "gap_seconds"),
    )
    return summarize(
        events.filter(time_range.holds("time")),
        [f"{period_start('time', HOUR)} AS hour_start"],
        "count(snapshot_id) AS snapshots",
        "max(gap_seconds) AS max_gap_seconds",
    )


def longest_gaps(gaps: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the `top_n` longest gaps, breaking ties by earliest end time."""
    return (
        gaps.drop("expected_interval_s")
        .orderBy(desc("gap_seconds"), "gap_end", "domain")
        .limit(top_n)
    )


def _select_gap_columns(
    gaps: DataFrame, start: str, end: str, interval_s: int, *extra_columns: str
) -> DataFrame:
    seconds = whole_seconds_between(start, end)
    return gaps.selectExpr(
        "domain",
        f"{start} AS gap_start",
        f"{end} AS gap_end",
        f"{seconds} AS gap_seconds",
        f"{interval_s} AS expected_interval_s",
        f"{seconds} div {interval_s} - 1 AS missing_count",
        *extra_columns,
    )
