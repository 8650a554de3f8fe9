"""A directory of plain Parquet tables, compatible with any Parquet reader.

    <root>/<table>/month=YYYYMM/     a history table; a few are partitioned by day instead
    <root>/<table>/bucket=N/         a large table with one row per key, bucketed by network
    <root>/<table>/                  an unpartitioned table
    <root>/<table>.parquet           an export or landed input, used until the table is first written
    <root>/_replaced/<time>/         backups of the directories that a job overwrote

A job writes all its tables to a staging directory before moving them into place, so it can read a table that it
overwrites, and a failed job leaves no partial output. If the move is interrupted, the next writer completes it first.
A warehouse supports one writer at a time, plus one per additional *lane*: a set of tables exclusive to that writer.
"""

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from velolake.functions.times import ALL_TIME, TimeRange
from velolake.session import run_concurrently, session_options
from velolake.sources.catalog import DEFAULT_PARTITION_KEY, TABLES, Table
from velolake.sources.files import Files, TempFolder, parallel_for_each
from velolake.sources.scratch import create_temp_folder


class PartitionOverwrite(NamedTuple):
    """Rows that overwrite the partitions in `keys`. A listed partition with no new rows is dropped."""

    rows: DataFrame
    keys: Collection[str]


# A callable builds its plan while other tables are being written. It may return None to skip the table.
type Rows = DataFrame | PartitionOverwrite | Callable[
    [], DataFrame | PartitionOverwrite | None
]

WRITE_OPTIONS = {
    # Spark's default, INT96, has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Avoid a sort when a task writes to only a few month partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


class Warehouse:
    """The tables under `root`. Reads of missing tables fall back to the origin warehouse, if there is one."""

    def __init__(self, spark: SparkSession, root: str, lane: str = "") -> None:
        self.spark = spark
        self._files = Files(spark, str(root))
        self.root = self._files.absolute(str(root))
        self._is_started = self._files.exists(f"{self.root}/_origin")
        origin = self._is_started and self._files.read_text(f"{self.root}/_origin")
        self._origin = Warehouse(spark, origin) if origin else None
        self._staging = (
            f"{self.root}/_staging-{lane}" if lane else f"{self.root}/_staging"
        )
        self._own_files: dict[str, list[str]] = {}

    @classmethod
    def for_writing(
        cls,
        spark: SparkSession,
        root: str | None,
        origin: "Warehouse | None" = None,
        lane: str = "",
    ) -> "Warehouse":
        """Open the warehouse at `root` or initialize it from `origin`. Use a new scratch directory if `root` is None."""
        warehouse = cls(spark, root or create_temp_folder(spark).location, lane)
        files, root = warehouse._files, warehouse.root
        if not warehouse._is_started:
            files.create(
                f"{root}/_origin",
                origin.root.encode() if origin and origin.root != root else b"",
            )
        for name in files.names(warehouse._staging):
            if files.exists(f"{warehouse._staging}/{name}/_COMPLETE"):
                warehouse._move_in(f"{warehouse._staging}/{name}")
        return cls(spark, root, lane)

    def has(self, name: str) -> bool:
        return self._location(name) is not None

    def has_written(self, name: str) -> bool:
        """Return whether the table has its own directory in this warehouse, ignoring exports and the origin."""
        return self._files.exists(f"{self.root}/{name}")

    def has_receipt(self, receipt: str) -> bool:
        """Return whether a commit has recorded this idempotency marker."""
        return self._files.exists(f"{self.root}/_receipts/{receipt}")

    def own_periods(self, name: str) -> dict[str, str] | None:
        """Return partition paths by key, or None if the table is unpartitioned or not written in this warehouse."""
        return (
            self._periods(name, f"{self.root}/{name}")
            if self.has_written(name)
            else None
        )

    def read(self, name: str, during: TimeRange = ALL_TIME) -> DataFrame:
        """Read a table with the current schema, listing and scanning only the partitions that overlap `during`."""
        rows = self.read_periods(name, during.touches)
        return (
            rows
            if during == ALL_TIME
            else rows.filter(during.holds(TABLES[name].time_column))
        )

    def read_newest_period(self, name: str) -> DataFrame:
        """Read a table, pruning the month or day partitions that cannot contain its latest timestamp."""
        latest_key = max(self._periods(name, self._location(name)) or (), default="")
        return self.read_periods(name, lambda key: key >= latest_key)

    def read_periods(
        self, name: str, partition_filter: Callable[[str], bool]
    ) -> DataFrame:
        """Read a table, pruning the month, day or bucket partitions whose key fails `partition_filter`."""
        rows = self.read_with_folders(name, partition_filter)
        return rows.drop(*TABLES[name].folder_types) if name in TABLES else rows

    def read_with_folders(
        self, name: str, partition_filter: Callable[[str], bool] = lambda _: True
    ) -> DataFrame:
        """Read like `read_periods`, but keep the partition columns. They are null if the data is unpartitioned."""
        table = TABLES.get(name)
        location = self._location(name)
        if not location and not (table and self._is_started):
            raise FileNotFoundError(f"{self.root} has no table {name}")
        if not table:
            return self.spark.read.parquet(location)
        ddl = ", ".join(
            [
                table.ddl,
                *(f"{column} {dtype}" for column, dtype in table.folder_types.items()),
            ]
        )
        if (partitions := self._periods(name, location)) is None:
            return table.with_defaults(self.spark.read.schema(ddl).parquet(location))
        if folders := [
            folder for key, folder in partitions.items() if partition_filter(key)
        ]:
            return table.with_defaults(
                self.spark.read.schema(ddl)
                .option("basePath", location)
                .parquet(*folders)
            )
        return self.spark.sql(
            f"SELECT inline(array(cast(NULL AS struct<{ddl}>))) LIMIT 0"
        )

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table with the merged schema of its files."""
        location = self._location(name)
        partitions = self._periods(name, location)
        folders = [location] if partitions is None else partitions.values()
        reader = self.spark.read.options(
            mergeSchema=True, recursiveFileLookup=partitions is not None
        )
        return reader.parquet(*folders) if folders else self.read(name)

    def count(self, name: str) -> DataFrame:
        """Return a table's `row_count` from its Parquet footers, skipping schema inference."""
        return (
            self.spark.read.schema("_any int")
            .parquet(self._location(name))
            .selectExpr("count(*) AS row_count")
        )

    def commit(
        self,
        append: Mapping[str, Rows] | None = None,
        replace: Mapping[str, Rows] | None = None,
        replace_periods: Mapping[str, Rows] | None = None,
        receipt: str | None = None,
    ) -> None:
        """Write tables to staging concurrently, then move them into place once all writes succeed.

        `append` adds rows, `replace` overwrites whole tables, and `replace_periods` overwrites the partitions that it
        has rows for or lists explicitly. The first write to a table backed by an export or the origin also copies its
        existing rows, except that a table being bucketed for the first time must be supplied in full. `receipt` is
        an idempotency marker committed with the tables, for work that must run only once.
        """
        replace = dict(replace or {})
        replace_periods = dict(replace_periods or {})
        for name in list(replace_periods):
            if TABLES[name].is_bucketed and self.own_periods(name) is None:
                replace[name] = replace_periods.pop(name)
        steps = {"append": append or {}, "replace_periods": replace_periods}
        inherited = [
            name
            for name in chain(*steps.values())
            if not self.has_written(name) and self.has(name)
        ]
        steps |= {
            "adopt": {name: partial(self._for_adoption, name) for name in inherited},
            "replace": replace,
        }
        with self._staged(receipt) as staging:
            writes = {
                f"{step}/{name}": partial(
                    self._write, name, rows, f"{staging}/{step}/{name}"
                )
                for step, tables in steps.items()
                for name, rows in tables.items()
            }
            run_concurrently(self.spark, writes)

    def rewrite_periods[T](
        self, partitions: Iterable[tuple[str, str]], rewrite: Callable[..., T]
    ) -> list[T]:
        """Call `rewrite(table, key, current_path, staging_path)` per partition, then swap in those it wrote."""
        folders = {
            f"{name}/{TABLES[name].period}={key}": (name, key)
            for name, key in partitions
        }
        with self._staged() as staging:
            rewrites = {
                folder: partial(
                    rewrite,
                    *partition,
                    f"{self.root}/{folder}",
                    f"{staging}/replace_periods/{folder}",
                )
                for folder, partition in folders.items()
            }
            return list(run_concurrently(self.spark, rewrites).values())

    @contextmanager
    def _staged(self, receipt: str | None = None) -> Iterator[str]:
        staging = TempFolder(self.spark, self._staging)
        try:
            with session_options(self.spark, WRITE_OPTIONS):
                yield staging.location
        except BaseException:
            staging.remove()
            raise
        if receipt:
            staging.create(f"{staging.location}/receipts/{receipt}")
        staging.create(f"{staging.location}/_COMPLETE")
        self._move_in(staging.location)
        staging.remove()

    def _write(self, name: str, data: Rows, folder: str) -> None:
        data = data() if callable(data) else data
        table = TABLES.get(name)
        rows, keys = data if isinstance(data, PartitionOverwrite) else (data, ())
        if rows is None:
            return
        if table and (mismatches := _find_type_mismatches(name, rows)):
            raise TypeError(f"{name} declares other types for {', '.join(mismatches)}")
        if not (table and table.has_periods):
            rows.write.parquet(folder)
            return
        key_expr = (
            DEFAULT_PARTITION_KEY
            if table.is_bucketed and "bucket" not in rows.columns
            else table.period_key
        )
        write_folders(
            table,
            rows,
            folder,
            {table.period: expr(key_expr), **table.subfolders()},
            table.sorted_by,
        )
        # An empty directory marks a partition for deletion.
        for key in keys:
            self._files.make_folder(f"{folder}/{table.period}={key}")

    def _move_in(self, staging: str) -> None:
        """Move the remaining contents of a completed staging directory into place."""
        files = self._files
        backup_root = f"{self.root}/_replaced/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"

        def replace_folder(step: str, folder: str) -> None:
            source = f"{staging}/{step}/{folder}"
            target = f"{self.root}/{folder}"
            if files.exists(target):
                # Skip backing up this job's own output, so a streaming job does not leave a copy per batch.
                is_own_output = files.names(target) == self._own_files.get(folder)
                files.move(
                    target,
                    (
                        f"{staging}/outdated/{folder}"
                        if is_own_output
                        else f"{backup_root}/{folder}"
                    ),
                )
            entries = files.names(source)
            self._own_files[folder] = [
                name for name in entries if name.endswith(".parquet")
            ]
            files.move(
                source,
                (
                    f"{staging}/emptied/{folder}"
                    if step == "replace_periods" and not entries
                    else target
                ),
            )

        tables = (
            (step, name)
            for step in ("adopt", "replace")
            for name in files.names(f"{staging}/{step}")
        )
        parallel_for_each(replace_folder, tables)
        staged = f"{staging}/replace_periods"
        partitions = (
            f"{name}/{folder}"
            for name in files.names(staged)
            for folder in files.names(f"{staged}/{name}")
        )
        parallel_for_each(
            replace_folder, (("replace_periods", folder) for folder in partitions)
        )
        files.merge(f"{staging}/append", self.root)
        files.merge(f"{staging}/receipts", f"{self.root}/_receipts")

    def _for_adoption(self, name: str) -> DataFrame:
        """Read all stored columns of a table, cast to their declared types."""
        rows = self.read_as_stored(name)
        return rows.withColumns(
            {
                column: rows[column].cast(dtype)
                for column, dtype in _find_type_mismatches(name, rows).items()
            }
        )

    def _location(self, name: str) -> str | None:
        for location in (f"{self.root}/{name}", f"{self.root}/{name}.parquet"):
            if self._files.exists(location):
                return location
        return self._origin and self._origin._location(name)

    def _periods(self, name: str, location: str | None) -> dict[str, str] | None:
        """Return month, day or bucket partition paths by key, or None if the table is not partitioned that way."""
        if not location:
            return {}
        if not TABLES[name].has_periods or location.endswith(".parquet"):
            return None
        folders = {
            folder.partition("=")[2]: f"{location}/{folder}"
            for folder in self._files.names(location)
        }
        return None if "" in folders else folders


def write_folders(
    table: Table,
    rows: DataFrame,
    location: str,
    folders: Mapping[str, Column],
    order: Sequence[str],
    options: Mapping[str, object] | None = None,
) -> None:
    """Write rows partitioned by the `folders` columns, with files sorted by `order` and the table's Bloom filters."""
    rows = rows.withColumns(dict(folders)) if folders else rows
    writer = (
        rows.sortWithinPartitions(*folders, *order) if order else rows
    ).write.options(**options or {})
    if table.looked_up_by:
        bloom = {
            f"enabled#{table.looked_up_by}": True,
            "adaptive.enabled": True,
            "candidates.number": 10,
        }
        writer = writer.options(
            **{
                f"parquet.bloom.filter.{option}": value
                for option, value in bloom.items()
            }
        )
    writer.partitionBy(list(folders)).parquet(location)


def _find_type_mismatches(name: str, rows: DataFrame) -> dict[str, str]:
    """Return the expected type of each column whose type differs from the table schema."""
    expected = {
        column.name: column.dataType.simpleString() for column in TABLES[name].schema
    }
    return {
        column: expected[column]
        for column, dtype in rows.dtypes
        if expected.get(column, dtype) != dtype
    }
