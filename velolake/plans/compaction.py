"""Compaction of the small files written by loads into time-sorted files.

A load appends all its rows, including late-arriving ones, so a file may span days and defeat data skipping. A
compacted month is range-partitioned by time and sorted within each file. Parquet statistics then let readers prune
a short time range to a few row groups.
"""

import hashlib
import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from velolake.functions.times import ALL_TIME, MINUTE, TimeRange, period_start
from velolake.operators.frames import stack, summarize
from velolake.operators.joins import estimate_size_bytes
from velolake.session import run_concurrently
from velolake.sources.catalog import TABLES
from velolake.sources.files import Files
from velolake.sources.warehouse import Warehouse, write_folders

log = logging.getLogger(__name__)

FILE_BYTES = 256 << 20
ROW_GROUP_BYTES = 16 << 20
# A single task sorts each file, and status rows compress so well that size on disk is a poor proxy for sort cost.
FILE_ROWS = 2_000_000

# Maps each history table to its ID column, which increases in arrival order, and its entity column.
_HISTORY_TABLE_KEYS = {
    "snapshots": ("snapshot_id", "domain"),
    "city_status": ("snapshot_id", "city_uid"),
    "place_status": ("snapshot_id", "place_uid"),
    "bike_status": ("snapshot_id", "bike_number"),
    "bike_movement": ("movement_id", "bike_number"),
}
# Marker file in a compacted partition, containing a digest of its data file names.
_COMPACTION_MARKER = "_COMPACTED"


class CompactionError(RuntimeError):
    """Raised when the rewritten rows do not match the original rows. The original files are kept."""


class Compacted(NamedTuple):
    table: str
    period: str
    rows: int
    files_before: int
    files_after: int


def compact(
    spark: SparkSession,
    data_dir: str,
    during: TimeRange = ALL_TIME,
    file_bytes: int = FILE_BYTES,
    row_group_bytes: int = ROW_GROUP_BYTES,
) -> list[Compacted]:
    """Compact a warehouse's monthly and daily partitions that overlap `during`, and return statistics for each.

    Partitions with no new rows since their last compaction are skipped. All stored columns are preserved.
    Nothing is replaced until every rewritten partition has been read back and matches the original row count
    and checksum; a mismatch raises CompactionError. An interrupted run is safe to retry.
    """
    warehouse = Warehouse.for_writing(spark, data_dir)
    partitioned_tables = (
        name
        for name, table in TABLES.items()
        if table.time_column and table.period in ("month", "day")
    )
    partitions = [
        (name, key)
        for name in partitioned_tables
        for key in warehouse.own_periods(name) or ()
        if during.touches(key)
    ]
    rewrite = partial(_compact_partition, spark, file_bytes, row_group_bytes)
    results = list(filter(None, warehouse.rewrite_periods(partitions, rewrite)))
    for result in results:
        log.info("Compacted %s %s: %d rows, from %d files into %d", *result)
    return results


def history_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Append the history to the output in batches to simulate loads, compact it, and summarize it per 15 minutes.

    Only rows above the output's maximum ID are appended, so the job is idempotent, even when writing to `data_dir`.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_writing(spark, output)

    def split_into_batches(table: str) -> list[DataFrame]:
        df, (id_column, _) = source.read(table), _HISTORY_TABLE_KEYS[table]
        if target.has(table):
            (high_watermark,) = (
                target.read(table).selectExpr(f"max({id_column})").first()
            )
            df = (
                df
                if high_watermark is None
                else df.filter(f"{id_column} > {high_watermark}")
            )
        min_id, max_id = df.selectExpr(
            f"coalesce(min({id_column}), 0)", f"coalesce(max({id_column}), 0)"
        ).first()
        bounds = [
            min_id + (max_id + 1 - min_id) * i // batches for i in range(batches + 1)
        ]
        return [
            df.filter(f"{id_column} BETWEEN {bounds[i]} AND {bounds[i + 1] - 1}")
            for i in range(batches)
        ]

    def summarize_by_quarter_hour(table: str) -> DataFrame:
        time_column, (_, entity_column) = (
            TABLES[table].time_column,
            _HISTORY_TABLE_KEYS[table],
        )
        return summarize(
            target.read(table),
            [
                f"'{table}' AS table_name",
                f"{period_start(time_column, 15 * MINUTE)} AS quarter_start",
            ],
            "count(*) AS row_count",
            f"count(DISTINCT {entity_column}) AS entities",
            f"min({time_column}) AS first_at",
            f"max({time_column}) AS last_at",
        )

    batches_by_table = run_concurrently(
        spark,
        {table: partial(split_into_batches, table) for table in _HISTORY_TABLE_KEYS},
    )
    for batch_dfs in zip(*batches_by_table.values()):
        target.commit(append=dict(zip(batches_by_table, batch_dfs)))
    compact(spark, target.root)
    return stack(*map(summarize_by_quarter_hour, _HISTORY_TABLE_KEYS))


def _compact_partition(
    spark: SparkSession,
    file_bytes: int,
    row_group_bytes: int,
    name: str,
    key: str,
    old: str,
    new: str,
) -> Compacted | None:
    table, fs = TABLES[name], Files(spark, old)
    files_before = _list_file_names(spark, old)
    if (
        not files_before
        or fs.exists(f"{old}/{_COMPACTION_MARKER}")
        and fs.read_text(f"{old}/{_COMPACTION_MARKER}") == _digest(files_before)
    ):
        return None

    df = spark.read.parquet(old, mergeSchema=True, recursiveFileLookup=True)
    sort_columns = table.sorted_by or (table.time_column,)
    expected_fingerprint = _compute_fingerprint(df)
    num_partitions = 1 + max(
        estimate_size_bytes(df) // file_bytes, expected_fingerprint[0] // FILE_ROWS
    )
    # The row hash is only a tie-breaker, to split a timestamp that has too many rows for one file.
    repartitioned = df.repartitionByRange(
        num_partitions, *sort_columns, xxhash64(*df.columns)
    )
    write_folders(
        table,
        repartitioned,
        new,
        table.subfolders(),
        sort_columns,
        {"parquet.block.size": row_group_bytes},
    )

    if (
        _compute_fingerprint(
            spark.read.schema(df.schema).parquet(new, recursiveFileLookup=True)
        )
        != expected_fingerprint
    ):
        raise CompactionError(
            f"The rewritten rows of {name} {key} differ from the stored ones."
        )
    files_after = _list_file_names(spark, new)
    fs.create(f"{new}/{_COMPACTION_MARKER}", _digest(files_after).encode())
    return Compacted(
        name, key, expected_fingerprint[0], len(files_before), len(files_after)
    )


def _list_file_names(spark: SparkSession, folder: str) -> list[str]:
    df = spark.read.schema("_any int").parquet(folder, recursiveFileLookup=True)
    return sorted(path.rpartition("/")[2] for path in df.inputFiles())


def _digest(names: list[str]) -> str:
    return hashlib.sha256("\n".join(names).encode()).hexdigest()


def _compute_fingerprint(rows: DataFrame) -> tuple:
    """Return the row count and an order-independent checksum, including null flags because Spark's hash skips nulls."""
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in rows.columns)
    return tuple(
        rows.selectExpr(
            "count(*)", f"sum(cast(xxhash64({hash_args}) AS decimal(20, 0)))"
        ).first()
    )
