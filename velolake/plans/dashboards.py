"""Dashboard refresh jobs. Each refresh builds one table per panel and replaces them all in a single commit."""

import logging
import time
from collections.abc import Iterable
from datetime import UTC, datetime
from functools import partial
from itertools import count, islice
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from velolake.functions.times import (
    ALL_TIME,
    HOUR,
    TimeRange,
    day_key,
    hour_of_day,
    timestamp_literal,
    utc_date,
)
from velolake.operators import collector_logs, fleet, gaps, metrics, movements, trips
from velolake.operators.frames import stack
from velolake.operators.joins import repartition_small_input
from velolake.plans import (
    activity,
    continuity,
    fleet_reports,
    ingest,
    state,
    telemetry,
    tracking,
    trip_reports,
)
from velolake.plans.retention import read_log_lines
from velolake.session import shared
from velolake.settings import DEFAULT_AS_OF, POLL_INTERVAL_S
from velolake.sources.logs import filter_collector_lines
from velolake.sources.scratch import materialize, scratch_scope
from velolake.sources.warehouse import Rows, Warehouse

log = logging.getLogger(__name__)

_CONSECUTIVE_FAILURE_THRESHOLD = 5
# Panels are written separately from all other tables, so a refresh can run concurrently with a collector's load.
_FLEET_LANE = "fleet-panels"
_TELEMETRY_LANE = "telemetry-panels"
# Include the modification time because an export may be overwritten at the same path.
_FILE_VERSION_EXPR = "concat_ws(' ', _metadata.file_path, unix_millis(_metadata.file_modification_time)) AS file"

_STATE_TABLES = {
    "bike_last_status": state.last_status,
    "feed_last_seen": state.feed_last_seen,
    "latest_polls": state.latest_polls,
}

# The (label, detail, amount) expressions for each panel that `warehouse_dashboard_refresh` returns.
_LISTED_PANELS = {
    "od_matrix": ("start_location", "end_location", "trips"),
    "longest_dwell": ("bike_number", "location_name", "dwell_minutes"),
    "activity_by_weekday_hour": ("dow", "hour_of_day", "bikes_seen"),
    "hourly_trip_stats": (utc_date("hour_start"), hour_of_day("hour_start"), "trips"),
    "gap_indicators": ("domain", "''", "missing_snapshots"),
}


def fleet_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    during: TimeRange = ALL_TIME,
) -> DataFrame:
    """Publish the fleet dashboard, deriving movements and gaps from raw history, and return row counts per panel.

    If `output` is set, daily sighting digests are persisted so the next refresh recomputes only changed days.
    """
    data = Warehouse(spark, data_dir)
    warehouse = Warehouse.for_writing(spark, output, lane=_FLEET_LANE)
    with scratch_scope():
        movements_df = (
            _compute_movements_incrementally(data, warehouse)
            if output
            else movements.find_displacements(data.read("bike_status"))
        )
        get_inferred_movements = shared(lambda: materialize(movements_df))
        get_outages = shared(
            lambda: materialize(gaps.find_history_gaps(data.read("snapshots")))
        )
        panels = _build_fleet_panels(
            data,
            as_of,
            during,
            rides=lambda: get_inferred_movements().filter(
                during.holds("end_fetched_at")
            ),
            all_moves=lambda: stack(
                data.read("bike_movement"), get_inferred_movements()
            ),
            outages=get_outages,
        )
        return _publish(warehouse, panels, as_of)


def prepare_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill any missing tables that the stored dashboard needs, and return row counts per table.

    Later loads keep these tables up to date. This setup job scans all sightings and must not run concurrently
    with a load. Existing tables are left unchanged, except that missing movements are also backfilled if no gap
    has ever been stored.
    """
    warehouse = Warehouse.for_writing(spark, output, Warehouse(spark, data_dir))
    root = warehouse.root
    if not warehouse.has("snapshot_gaps"):
        with scratch_scope():
            tracking.movements_backfill(spark, root, root)
        continuity.snapshot_gaps(spark, root, root)
    if not warehouse.has("activity_bitmaps"):
        activity.index_activity(spark, root, root)
    if missing_tables := {
        name: partial(build_fn, warehouse)
        for name, build_fn in _STATE_TABLES.items()
        if not warehouse.has(name)
    }:
        warehouse.commit(replace=missing_tables)
    return _count_table_rows(
        warehouse,
        ("bike_movement", "snapshot_gaps", "activity_bitmaps", *_STATE_TABLES),
        "table_name",
    )


def stored_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    during: TimeRange = ALL_TIME,
) -> DataFrame:
    """Publish the fleet dashboard from stored movements, gaps and last status, and return row counts per panel.

    Only panel tables are written, so this can run concurrently with a load. After `prepare_dashboard`, it reads
    sightings only for the last day and for the partial hours at each end of the time range.
    """
    warehouse = Warehouse.for_writing(
        spark, output, Warehouse(spark, data_dir), _FLEET_LANE
    )
    return _publish_stored(warehouse, as_of, during)


def follow_dashboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every_s: float = POLL_INTERVAL_S,
    last_hours: int | None = None,
    refreshes: int | None = None,
) -> None:
    """Run `stored_dashboard_refresh` periodically as of the current time, over all history or the `last_hours` window.

    Each refresh discards the previous one, whereas separate runs would each leave a backup. A refresh can fail if
    a load replaces a directory it is reading. The previous panels then remain in place, and the job aborts only
    after several consecutive failures.
    """
    warehouse = Warehouse.for_writing(
        spark, output, Warehouse(spark, data_dir), _FLEET_LANE
    )
    next_run_at = time.monotonic()
    consecutive_failures = 0
    for _ in islice(count(), refreshes):
        time.sleep(max(next_run_at - time.monotonic(), 0))
        next_run_at = time.monotonic() + every_s
        now = datetime.now(UTC)
        try:
            _publish_stored(
                warehouse,
                now,
                (
                    TimeRange.looking_back(now, last_hours * HOUR)
                    if last_hours
                    else ALL_TIME
                ),
            )
            consecutive_failures = 0
        except (PySparkException, Py4JJavaError):
            if (
                consecutive_failures := consecutive_failures + 1
            ) == _CONSECUTIVE_FAILURE_THRESHOLD:
                raise
            log.exception("The refresh as of %s failed", now)


def warehouse_dashboard_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Prepare the dashboard, load the landed polls, refresh as of the latest poll, and return rows from five panels."""
    data = Warehouse(spark, data_dir)
    warehouse = Warehouse.for_writing(spark, output, data)
    prepare_dashboard(spark, warehouse.root, warehouse.root)
    ingest.load_polls(warehouse, data.read("live_polls"))
    as_of = state.get_time_range(state.feed_last_seen(warehouse)).end
    stored_dashboard_refresh(spark, warehouse.root, warehouse.root, as_of)
    return stack(
        *(
            warehouse.read(panel).selectExpr(
                f"'{panel}' AS panel",
                f"string({label}) AS label",
                f"string({detail}) AS detail",
                f"bigint({amount}) AS amount",
            )
            for panel, (label, detail, amount) in _LISTED_PANELS.items()
        )
    )


def telemetry_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    during: TimeRange = ALL_TIME,
) -> DataFrame:
    """Publish the collector monitoring dashboard and return row counts per panel.

    `during` filters the four rate charts. Rates are computed once for the three five-minute charts, and logs are
    parsed once for the two log panels.
    """
    log_lines_df = repartition_small_input(
        filter_collector_lines(read_log_lines(Warehouse(spark, data_dir)))
    )
    with scratch_scope():
        get_rates = shared(
            lambda: materialize(
                telemetry.compute_counter_rates(
                    Warehouse(spark, data_dir), metrics.COUNTER_METRICS, during
                )
            )
        )
        get_logs = shared(
            lambda: materialize(
                collector_logs.format_short_lines(log_lines_df, telemetry.ERROR_TEXT)
            )
        )
        panels = {
            "duration_quantiles": lambda: metrics.duration_quantiles(get_rates()),
            "failure_ratio": lambda: metrics.failure_ratio(get_rates()),
            "failures_by_reason": lambda: metrics.failures_by_reason(get_rates()),
            "counter_rates": partial(telemetry.counter_rates, spark, data_dir, during),
            "search_logs": lambda: get_logs().filter("is_match").drop("is_match"),
            "all_logs": lambda: get_logs().drop("is_match"),
            "latest_metric_values": partial(
                telemetry.latest_metric_values, spark, data_dir, as_of
            ),
            "last_iteration_age": partial(
                telemetry.last_iteration_age, spark, data_dir, as_of
            ),
        }
        return _publish(
            Warehouse.for_writing(spark, output, lane=_TELEMETRY_LANE), panels, as_of
        )


def _build_fleet_panels(
    data: Warehouse,
    as_of: datetime,
    during: TimeRange,
    rides: Rows,
    all_moves: Rows,
    outages: Rows,
) -> dict[str, Rows]:
    """Return builders for all 20 panels, given callables for in-range movements, all movements and all gaps."""
    spark, places_df = data.spark, data.read("places")
    summary_df, count_bikes = activity.get_weekly_summary(data, during)
    get_activity = shared(lambda: materialize(summary_df.distinct()))
    as_of_reports = (
        fleet_reports.fleet_indicators,
        fleet_reports.booking_pressure,
        fleet_reports.station_hotspots,
    )
    time_range_reports = (
        fleet_reports.city_availability,
        trip_reports.hourly_trip_stats,
        trip_reports.trips_per_day,
        trip_reports.trip_distance_histogram,
        trip_reports.trip_duration_histogram,
        trip_reports.od_matrix,
        trip_reports.route_flow_lines,
        trip_reports.station_net_flow,
        trip_reports.rebalancing_suspects,
    )
    return {
        "top_routes": lambda: trips.find_busiest_routes(
            rides(), places_df, trip_reports.TOP_ROUTES
        ),
        "longest_gaps": lambda: gaps.longest_gaps(outages()),
        "activity_by_hour": lambda: count_bikes(get_activity()),
        "bike_states": partial(fleet_reports.bike_states, spark, data.root),
        **{
            report.__name__: partial(report, spark, data.root, as_of)
            for report in as_of_reports
        },
        **{
            report.__name__: partial(report, spark, data.root, during)
            for report in time_range_reports
        },
        "activity_by_weekday_hour": lambda: count_bikes(
            get_activity(), by_weekday=True
        ),
        "gap_indicators": lambda: gaps.gap_indicators(
            state.feed_last_seen(data), outages(), as_of
        ),
        "hourly_feed_quality": lambda: gaps.compute_hourly_quality(
            data.read("snapshots", during), outages(), during
        ),
        "longest_dwell": lambda: fleet.longest_dwell(
            state.last_status(data), data.read("bikes"), places_df, all_moves()
        ),
    }


def _publish_stored(
    warehouse: Warehouse, as_of: datetime, during: TimeRange
) -> DataFrame:
    def get_outages() -> DataFrame:
        """Read stored gaps, or derive them from snapshots if the export has never been loaded or prepared."""
        has_gap_table = warehouse.has("snapshot_gaps")
        return (
            warehouse.read("snapshot_gaps")
            if has_gap_table
            else gaps.find_history_gaps(warehouse.read("snapshots"))
        )

    read_movements = partial(warehouse.read, "bike_movement")
    with scratch_scope():
        panels = _build_fleet_panels(
            warehouse,
            as_of,
            during,
            partial(read_movements, during),
            read_movements,
            get_outages,
        )
        return _publish(warehouse, panels, as_of)


def _compute_movements_incrementally(
    data: Warehouse, warehouse: Warehouse
) -> DataFrame:
    """Return all movements in the sightings, recomputing only days with files added or removed since the last run."""
    spark = data.spark
    day_expr = day_key("fetched_at")
    sightings_df = data.read("bike_status")
    if not (paths := list(map(unquote, sightings_df.inputFiles()))):
        return movements.find_displacements(sightings_df)
    current_files_df = (
        spark.read.format("binaryFile")
        .load(paths)
        .selectExpr(_FILE_VERSION_EXPR, "path")
    )
    processed_files_df = warehouse.read("digested_files")
    removed_df, added_df = processed_files_df.join(
        current_files_df, "file", "left_anti"
    ), processed_files_df.limit(0)
    if new_paths := [
        row.path
        for row in current_files_df.join(
            processed_files_df, "file", "left_anti"
        ).collect()
    ]:
        timestamps_df = spark.read.schema("fetched_at timestamp").parquet(*new_paths)
        added_df = materialize(
            timestamps_df.selectExpr(
                _FILE_VERSION_EXPR, f"{day_expr} AS day"
            ).distinct()
        )
    if changed_days := {
        str(key)
        for (key,) in stack(added_df, removed_df).select("day").distinct().collect()
    }:
        changed_months_df = data.read_periods(
            "bike_status",
            lambda month: any(key.startswith(month) for key in changed_days),
        )
        warehouse.commit(
            replace_periods={
                "sighting_digests": movements.build_daily_digests(
                    changed_months_df.filter(
                        f"{day_expr} IN ({', '.join(changed_days)})"
                    )
                )
            },
            replace={
                "digested_files": stack(
                    processed_files_df.join(current_files_df, "file", "left_semi"),
                    added_df,
                )
            },
        )
    current_days = {
        str(key)
        for (key,) in warehouse.read("digested_files")
        .select("day")
        .distinct()
        .collect()
    }
    return movements.displacements_from_digests(
        warehouse.read_periods("sighting_digests", current_days.__contains__)
    )


def _publish(
    warehouse: Warehouse, panels: dict[str, Rows], as_of: datetime
) -> DataFrame:
    warehouse.commit(replace=panels)
    return _count_table_rows(warehouse, panels, "panel").selectExpr(
        "*", f"{timestamp_literal(as_of)} AS as_of"
    )


def _count_table_rows(
    warehouse: Warehouse, tables: Iterable[str], label_col: str
) -> DataFrame:
    return stack(
        *(
            warehouse.count(name).selectExpr(f"'{name}' AS {label_col}", "row_count")
            for name in tables
        )
    )
