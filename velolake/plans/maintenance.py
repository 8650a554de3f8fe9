"""Table maintenance jobs: cleanup, schema migration, monthly partitioning and audits."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from velolake.functions.times import ALL_TIME, TimeRange, month_key
from velolake.operators import audits, cleanup, movements
from velolake.operators.frames import stack, summarize
from velolake.operators.places import stations
from velolake.plans import ingest, state, tracking
from velolake.session import run_concurrently
from velolake.sources.catalog import TABLES
from velolake.sources.scratch import materialize, scratch_scope
from velolake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MONTHLY_TABLES = ("snapshots", "city_status", "place_status", "bike_status")

# Columns missing from legacy schemas.
ADDED_COLUMNS = {
    "cities": ("place_types", "return_to_official_only"),
    "place_status": ("bike_types",),
    "bike_status": ("battery_range_km",),
    "bike_movement": ("movement_reason",),
}
_ADDED_TYPE_COLUMNS = {
    "vehicle_types": ("description", "rider_capacity", "vehicle_image")
}


class CleanupError(RuntimeError):
    """Raised when pseudo-stations or short movements remain after cleanup, or a station is missing."""


def cleanup_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and references the history cleanup would affect, without modifying any data."""
    return _select_legacy_metrics(
        Warehouse(spark, data_dir),
        legacy_places=("places", "pseudo"),
        legacy_place_status_rows=("place_status", "pseudo"),
        bike_status_references_to_clear=("bike_status", "pseudo"),
        movement_start_references_to_clear=("bike_movement", "pseudo_starts"),
        movement_end_references_to_clear=("bike_movement", "pseudo_ends"),
        movements_below_threshold=("bike_movement", "short"),
    )


def verify_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five violation counts, all zero for clean tables.

    A movement is counted once per distinct pseudo-station it references.
    """
    return _select_legacy_metrics(
        Warehouse(spark, data_dir),
        pseudo_stations=("places", "pseudo"),
        short_movements=("bike_movement", "short"),
        sightings_at_pseudo_stations=("bike_status", "pseudo"),
        status_rows_of_pseudo_stations=("place_status", "pseudo"),
        movements_at_pseudo_stations=(
            "bike_movement",
            "pseudo_starts + pseudo_ends - pseudo_loops",
        ),
    )


def clean_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remove pseudo-stations and short movements from history, preserving all positions, and verify the result.

    The original data remains in the data directory, or in its backups for an in-place run. Places are committed
    last so that a retry can still identify the pseudo-stations. Raises CleanupError if verification fails.
    """
    warehouse = Warehouse.for_writing(spark, output, Warehouse(spark, data_dir))
    with scratch_scope():
        # Verify against the original places: a check against the cleaned table would always pass.
        places = warehouse.read("places")
        legacy_counts = _count_legacy_rows(warehouse, places)
        is_stored = warehouse.has("bike_last_status")
        last_status = (
            warehouse.read_with_folders("bike_last_status")
            if is_stored
            else state.last_status(warehouse)
        )
        originals = {
            "places": places,
            "last_status": last_status,
            "findings": legacy_counts,
        }
        staged = run_concurrently(
            spark, {name: partial(materialize, df) for name, df in originals.items()}
        )
        places, last_status, legacy_counts = staged.values()
        log.info(
            "The cleanup will touch: %s",
            [row.asDict() for row in legacy_counts.collect()],
        )

        warehouse.commit(
            replace={
                "bike_status": cleanup.detach_places(
                    warehouse.read("bike_status"), places
                ),
                "bike_last_status": cleanup.detach_places(last_status, places),
                "bike_movement": cleanup.clean_movements(
                    warehouse.read("bike_movement"), places
                ),
                "place_status": cleanup.drop_pseudo_rows(
                    warehouse.read("place_status"), places
                ),
            }
        )
        warehouse.commit(
            replace={"places": stations(warehouse.read_with_folders("places"))}
        )
        before = stack(legacy_counts, _count_last_status_rows(last_status, places))
        after = stack(
            _count_legacy_rows(warehouse, places),
            _count_last_status_rows(state.last_status(warehouse), places),
        )
        warehouse.commit(
            replace={"cleanup_report": _build_cleanup_report(before, after)}
        )

    report = warehouse.read("cleanup_report")
    if failures := report.filter("violations > 0").collect():
        raise CleanupError(f"Verification failed: {failures}")
    return report


def cleaned_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the movement table after cleanup, in the legacy schema."""
    source = Warehouse(spark, data_dir)
    legacy_movements = source.read("bike_movement").drop(
        "movement_reason", "is_backfilled"
    )
    return cleanup.clean_movements(legacy_movements, source.read("places"))


def detach_sighting_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the sighting history with pseudo-station references cleared."""
    source = Warehouse(spark, data_dir)
    return cleanup.detach_places(source.read("bike_status"), source.read("places"))


def purge_pseudo_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the place status history with pseudo-station rows removed."""
    source = Warehouse(spark, data_dir)
    return cleanup.drop_pseudo_rows(source.read("place_status"), source.read("places"))


def conform_legacy_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate legacy tables to the current schema, preserving all rows and columns, and report on the new columns.

    The vehicle type table is also migrated if it exists, but is excluded from the report.
    """
    warehouse = Warehouse.for_writing(spark, output, Warehouse(spark, data_dir))
    new_columns = ADDED_COLUMNS | _ADDED_TYPE_COLUMNS
    stored = {
        table: warehouse.read_as_stored(table)
        for table in new_columns
        if warehouse.has(table)
    }
    missing = {
        table: [name for name in new_columns[table] if name not in df.columns]
        for table, df in stored.items()
    }

    def migrate_table(table: str) -> DataFrame:
        spec = TABLES[table]
        null_exprs = (
            f"cast(NULL AS {spec.schema[name].dataType.simpleString()}) AS {name}"
            for name in missing[table]
        )
        return spec.with_defaults(stored[table].selectExpr("*", *null_exprs))

    def build_report(table: str) -> DataFrame:
        fill_values = {
            name: f"'{value}'"
            for name, value in TABLES[table].defaults.items()
            if name in missing[table]
        }
        struct_exprs = ", ".join(
            f"""struct(
                '{table}' AS table_name,
                '{name}' AS column_name,
                {name in missing[table]} AS was_added,
                count(*) AS row_count,
                count_if({name} IS NULL) AS null_count,
                string({fill_values.get(name, "NULL")}) AS fill_value)"""
            for name in ADDED_COLUMNS[table]
        )
        return warehouse.read(table).selectExpr(f"inline(array({struct_exprs}))")

    def is_migrated(table: str) -> bool:
        null_dfs = (
            stored[table].filter(f"{name} IS NULL") for name in TABLES[table].defaults
        )
        return (
            warehouse.has_written(table)
            and not missing[table]
            and all(df.isEmpty() for df in null_dfs)
        )

    warehouse.commit(
        replace={
            table: migrate_table(table) for table in stored if not is_migrated(table)
        }
    )
    return stack(*(build_report(table) for table in ADDED_COLUMNS if table in stored))


def upgrade_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run schema migration, cleanup, poll ingestion and backfill on a legacy warehouse, and return all movements.

    The original data remains in the data directory, or in its backups for an in-place run. Every step is
    idempotent, so an interrupted run can be retried. Raises CleanupError if the cleanup fails, a station is lost
    or a pseudo-station is reintroduced.
    """
    source = Warehouse(spark, data_dir)
    warehouse = Warehouse.for_writing(spark, output, source)
    with scratch_scope():
        station_ids = materialize(
            stations(warehouse.read("places")).select("place_uid")
        )
        conform_legacy_schema(spark, warehouse.root, warehouse.root)
        clean_history(spark, warehouse.root, warehouse.root)
        ingest.load_polls(warehouse, source.read("live_polls"))
        if (
            not station_ids.join(warehouse.read("places"), "place_uid", "full")
            .filter("spot IS NOT TRUE")
            .isEmpty()
        ):
            raise CleanupError(
                "After the load, a station is missing or a pseudo-station is stored."
            )
        tracking.movements_backfill(spark, warehouse.root, warehouse.root)
    return movements.drop_storage_columns(warehouse.read("bike_movement"))


def write_monthly_partitions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    during: TimeRange = ALL_TIME,
) -> DataFrame:
    """Partition snapshots and status history by UTC month, and report on the partitions written.

    Every monthly partition that overlaps `during` is overwritten in full.
    """
    warehouse = Warehouse.for_writing(spark, output)
    source = Warehouse(spark, data_dir)
    months = during.whole_months()

    def build_report(table: str) -> DataFrame:
        return summarize(
            warehouse.read(table, months),
            [f"'{table}' AS table_name", f"{month_key('fetched_at')} AS month_key"],
            "count(*) AS row_count",
            "count(DISTINCT snapshot_id) AS snapshot_count",
            "min(fetched_at) AS first_fetched_at",
            "max(fetched_at) AS last_fetched_at",
        )

    warehouse.commit(
        replace_periods={table: source.read(table, months) for table in MONTHLY_TABLES}
    )
    return stack(*map(build_report, MONTHLY_TABLES)).withColumn(
        "month_key", col("month_key").cast("string")
    )


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every foreign key between the stored tables."""
    source = Warehouse(spark, data_dir)
    return audits.count_orphans(
        {table: source.read(table) for table in audits.AUDITED_TABLES}
    )


def station_count_mismatches(
    spark: SparkSession, data_dir: str, during: TimeRange = ALL_TIME
) -> DataFrame:
    """Find polls where a station's reported bike count differs from the number of bikes listed there."""
    source = Warehouse(spark, data_dir)
    return audits.find_count_mismatches(
        source.read("place_status", during),
        source.read("bike_status", during),
        source.read("places"),
    )


def _select_legacy_metrics(
    warehouse: Warehouse, **metrics: tuple[str, str]
) -> DataFrame:
    """Return one row of metrics, each selected from `_count_legacy_rows` by a (table, expression) pair."""
    return _count_legacy_rows(warehouse, warehouse.read("places")).selectExpr(
        *(
            f"max(if(table_name = '{table}', {expr}, NULL)) AS {name}"
            for name, (table, expr) in metrics.items()
        )
    )


def _count_legacy_rows(warehouse: Warehouse, places: DataFrame) -> DataFrame:
    """Return one row of counts per table, using `places` to identify pseudo-stations."""
    counts = {
        "places": cleanup.count_places(warehouse.read("places")),
        "place_status": cleanup.count_rows(warehouse.read("place_status"), places),
        "bike_status": cleanup.count_rows(warehouse.read("bike_status"), places),
        "bike_movement": cleanup.count_movements(
            warehouse.read("bike_movement"), places
        ),
    }
    return stack(
        *(
            df.selectExpr(f"'{table}' AS table_name", "*")
            for table, df in counts.items()
        )
    )


def _count_last_status_rows(last_status: DataFrame, places: DataFrame) -> DataFrame:
    return cleanup.count_rows(last_status, places).selectExpr(
        "'bike_last_status' AS table_name", "*"
    )


def _build_cleanup_report(before: DataFrame, after: DataFrame) -> DataFrame:
    cleared_expr = "if(table_name IN ('bike_status', 'bike_last_status'), pseudo, coalesce(ends_to_detach, 0))"
    combined_counts = stack(
        before.selectExpr(
            "table_name",
            "total AS rows_before",
            f"{cleared_expr} AS references_cleared",
        ),
        after.selectExpr(
            "table_name",
            "total AS rows_after",
            "coalesce(pseudo, affected) AS violations",
        ),
    )
    metric_columns = ("rows_before", "rows_after", "references_cleared", "violations")
    return summarize(
        combined_counts,
        ["table_name"],
        *(f"max({name}) AS {name}" for name in metric_columns),
    )
