"""Feed freshness checks and reports on polling gaps."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from velolake.functions.times import ALL_TIME, TimeRange
from velolake.operators import collector_logs, gaps
from velolake.plans import state
from velolake.plans.retention import read_log_lines
from velolake.settings import DEFAULT_AS_OF, POLL_INTERVAL_S
from velolake.sources.logs import filter_collector_lines
from velolake.sources.warehouse import Warehouse


def snapshot_gaps(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    poll_interval_s: int = POLL_INTERVAL_S,
) -> DataFrame:
    """Rebuild the gap table from all snapshots. This also corrects gaps that late-arriving polls have since filled."""
    warehouse = Warehouse.for_writing(spark, output, Warehouse(spark, data_dir))
    warehouse.commit(
        replace={
            "snapshot_gaps": gaps.find_history_gaps(
                warehouse.read("snapshots"), poll_interval_s
            )
        }
    )
    return warehouse.read("snapshot_gaps")


def feed_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    poll_interval_s: int = POLL_INTERVAL_S,
) -> DataFrame:
    """Check whether each network's latest snapshot is within the freshness threshold."""
    warehouse = Warehouse(spark, data_dir)
    return gaps.check_freshness(
        state.feed_last_seen(warehouse),
        warehouse.read("cities"),
        as_of,
        poll_interval_s,
    )


def overall_health(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime,
    poll_interval_s: int = POLL_INTERVAL_S,
) -> dict:
    """Summarize the freshness checks. The status is `ok` if there is at least one network and none fails."""
    checks = feed_freshness(spark, data_dir, as_of, poll_interval_s)
    summary = checks.selectExpr(
        "if(bool_and(status = 'ok'), 'ok', 'fail') AS status",
        "count(*) AS domains",
        "count_if(status = 'fail') AS failing",
        "max(age_seconds) AS oldest_age_seconds",
    )
    return summary.first().asDict()


def gap_indicators(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the number of polls missed in the last 24 hours and the latest gap, per network and overall."""
    snapshots = Warehouse(spark, data_dir).read("snapshots")
    return gaps.gap_indicators(snapshots, gaps.find_history_gaps(snapshots), as_of)


def hourly_feed_quality(
    spark: SparkSession, data_dir: str, during: TimeRange = ALL_TIME
) -> DataFrame:
    """Return the snapshot count and the longest gap per hour."""
    snapshots = Warehouse(spark, data_dir).read("snapshots", TimeRange(end=during.end))
    return gaps.compute_hourly_quality(
        snapshots, gaps.find_history_gaps(snapshots), during
    )


def longest_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 longest outages in the full history."""
    return gaps.longest_gaps(
        gaps.find_history_gaps(Warehouse(spark, data_dir).read("snapshots"))
    )


def gap_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each gap with its network's collector logs from the same period."""
    warehouse = Warehouse(spark, data_dir)
    return collector_logs.gap_causes(
        gaps.find_history_gaps(warehouse.read("snapshots")),
        filter_collector_lines(read_log_lines(warehouse)),
    )
