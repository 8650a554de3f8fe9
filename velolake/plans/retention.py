"""Deduplicated log and metric stores for the monitoring dashboard, with time-based retention.

Both stores are partitioned by day, so expired partitions can be dropped without a scan. Samples are subpartitioned
by metric and sorted by series and time. Reports read from the stores when they exist in the warehouse.
"""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from velolake.functions.times import ALL_TIME, HOUR, TimeRange
from velolake.operators import metrics
from velolake.operators.collector_logs import LINE_KEY
from velolake.operators.frames import stack, summarize
from velolake.operators.joins import repartition_small_input
from velolake.operators.sequences import Timeline
from velolake.plans import state
from velolake.session import run_concurrently
from velolake.settings import DEFAULT_EXPIRY_AS_OF, RETENTION_HOURS
from velolake.sources import logs
from velolake.sources.catalog import DEFAULT_PARTITION_KEY, TABLES, subfolder_name
from velolake.sources.scratch import materialize, scratch_scope
from velolake.sources.warehouse import PartitionOverwrite, Warehouse

log = logging.getLogger(__name__)

# Each task sorts the samples it writes. Size tasks by row count, as samples compress too well to size by bytes.
SAMPLES_PER_TASK = 250_000

# Maps each store to its table and the column that identifies a row's origin.
_STORES = {"logs": ("log_store", "container"), "metrics": ("sample_store", "instance")}
_CONTAINER_LOG_TIMELINE = Timeline.by_number(("container",), "line_no")


def apply_telemetry_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_EXPIRY_AS_OF,
    retention_hours: int = RETENTION_HOURS,
) -> DataFrame:
    """Store landed log lines and samples, expire old rows, and report row counts per container and instance."""
    source = Warehouse(spark, data_dir)
    warehouse = Warehouse.for_writing(spark, output)

    def summarize_stores(count_alias: str) -> DataFrame:
        def summarize_store(store: str, table: str, origin_col: str) -> DataFrame:
            ts_col = TABLES[table].time_column
            group_by = [f"'{store}' AS store", f"{origin_col} AS origin"]
            aggs = (
                f"count(*) AS {count_alias}",
                f"min({ts_col}) AS oldest_kept_at",
                f"max({ts_col}) AS newest_kept_at",
            )
            return summarize(warehouse.read(table), group_by, *aggs)

        return stack(
            *(summarize_store(store, *spec) for store, spec in _STORES.items())
        )

    store_telemetry(warehouse, source.read("log_lines"), source.read("metric_samples"))
    before = materialize(
        summarize_stores("rows_before").select("store", "origin", "rows_before")
    )
    expire(spark, warehouse.root, as_of, retention_hours)
    counts = before.join(
        summarize_stores("rows_kept"), ["store", "origin"], "left"
    ).fillna(0, "rows_kept")
    expired_expr = "rows_before - rows_kept AS rows_expired"
    return counts.selectExpr(
        *before.columns, expired_expr, "rows_kept", "oldest_kept_at", "newest_kept_at"
    )


def store_telemetry(
    warehouse: Warehouse, log_lines: DataFrame, samples: DataFrame
) -> None:
    """Append project log lines and metric samples that are not already stored, preserving all columns."""
    with scratch_scope():
        new_lines = partial(_get_new_lines, warehouse, log_lines)
        new_samples = partial(_get_new_samples, warehouse, samples)
        warehouse.commit(append={"log_store": new_lines, "sample_store": new_samples})


def expire(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime,
    retention_hours: int = RETENTION_HOURS,
) -> dict[str, list[str]]:
    """Remove rows more than `retention_hours` older than `as_of`, and return the changed partitions per table.

    Only the cutoff day's partition is scanned, and it is rewritten only if it contains expired rows. Lines without
    a timestamp are retained. As with any overwrite, old partitions are moved to `_replaced/`. This is idempotent.
    """
    warehouse = Warehouse.for_writing(spark, data_dir)
    retention = TimeRange.looking_back(as_of, retention_hours * HOUR)
    cutoff = TimeRange(retention.start, retention.start)

    def build_overwrite(table: str) -> PartitionOverwrite:
        days = (warehouse.own_periods(table) or {}).keys() - {DEFAULT_PARTITION_KEY}
        cutoff_df = warehouse.read_periods(table, cutoff.touches)
        in_range = retention.holds(TABLES[table].time_column)
        expired_days = [day for day in sorted(days) if not retention.touches(day)]
        if cutoff_df.filter(f"NOT ({in_range})").isEmpty():
            return PartitionOverwrite(cutoff_df.limit(0), expired_days)
        retained_df = (
            _range_partition_samples(cutoff_df.filter(in_range))
            if table == "sample_store"
            else cutoff_df.filter(in_range)
        )
        return PartitionOverwrite(
            retained_df, [*expired_days, *filter(cutoff.touches, days)]
        )

    overwrites = run_concurrently(
        spark, {table: partial(build_overwrite, table) for table, _ in _STORES.values()}
    )
    if overwrites := {
        table: overwrite for table, overwrite in overwrites.items() if overwrite.keys
    }:
        warehouse.commit(replace_periods=overwrites)
    changed_partitions = {
        table: list(overwrite.keys) for table, overwrite in overwrites.items()
    }
    log.info(
        "Expired the rows before %s in these days: %s",
        retention.start,
        changed_partitions,
    )
    return changed_partitions


def read_samples(
    data: Warehouse, names: Sequence[str], during: TimeRange = ALL_TIME
) -> DataFrame:
    """Read samples of the given metrics in a time range. Reads from the store prune partitions by day and metric."""
    if not data.has("sample_store"):
        return data.read("metric_samples", during).filter(col("metric").isin(*names))
    samples = data.read_with_folders("sample_store", during.touches)
    partition_filter = col("subfolder").isin(
        *(subfolder_name(lit(name)) for name in names)
    )
    filtered_samples = samples.filter(
        partition_filter & col("metric").isin(*names)
    ).filter(during.holds("ts"))
    return filtered_samples.select(TABLES["sample_store"].schema.names)


def read_log_lines(data: Warehouse) -> DataFrame:
    """Read log lines in the landing schema, from the log store if it exists."""
    return data.read("log_store" if data.has("log_store") else "log_lines").select(
        TABLES["log_lines"].schema.names
    )


def _get_new_lines(warehouse: Warehouse, log_lines: DataFrame) -> DataFrame:
    """Return project lines not yet stored, forward-filling unparseable timestamps from new or stored lines."""
    keys = list(LINE_KEY)
    stored_lines = warehouse.read("log_store")
    new_lines = repartition_small_input(
        logs.filter_project_lines(log_lines)
        .dropDuplicates(keys)
        .join(stored_lines, keys, "left_anti")
    )
    new_lines = materialize(
        logs.with_envelope_time(new_lines).selectExpr(
            "*", "logged_at IS NOT NULL AS has_own_time"
        )
    )
    # Shuffle full rows only for lines without a timestamp; the rest need just their key and timestamp.
    missing_ts = new_lines.filter("NOT has_own_time")
    timestamps = (
        stack(new_lines, stored_lines)
        .filter("has_own_time")
        .select(*keys, "logged_at", "has_own_time")
    )
    timestamps = timestamps.join(
        missing_ts.select("container").distinct(), "container", "left_semi"
    )
    fill_exprs = {"nearest": "if(has_own_time, struct(line_no, logged_at), NULL)"}
    filled = _CONTAINER_LOG_TIMELINE.earlier_maxima(
        stack(missing_ts, timestamps), fill_exprs
    ).filter("NOT has_own_time")
    return stack(
        new_lines.filter("has_own_time"),
        filled.withColumn("logged_at", col("nearest.logged_at")).drop("nearest"),
    )


def _get_new_samples(warehouse: Warehouse, samples: DataFrame) -> DataFrame:
    keys = [*metrics.SERIES_KEY, "ts"]
    if warehouse.has("sample_store"):
        samples = samples.join(
            state.read_overlapping_ranges(warehouse, "sample_store", samples),
            keys,
            "left_anti",
        )
    return _range_partition_samples(samples).dropDuplicates(keys)


def _range_partition_samples(samples: DataFrame) -> DataFrame:
    """Range-partition samples by row count, so each task writes to few directories and duplicates are co-located."""
    return samples.repartitionByRange(
        1 + samples.count() // SAMPLES_PER_TASK, "metric", "ts", "instance", "labels"
    )
