"""State for incremental jobs. Each state table is derived from history only until a load has persisted it."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from velolake.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    EMPTY_TIME_RANGE,
    TimeRange,
    day_key,
)
from velolake.operators import fleet, gaps, merges
from velolake.operators.frames import stack, summarize
from velolake.operators.joins import (
    deduplicate_keys,
    estimate_size_bytes,
    collect_pushdown_values,
    coalesce_small_files,
    lookup,
    apply_pushdown_filter,
    repartition_small_input,
)
from velolake.session import run_concurrently
from velolake.sources.catalog import DEFAULT_PARTITION_KEY, TABLES
from velolake.sources.scratch import materialize
from velolake.sources.warehouse import Warehouse

POLL_KEY = ["snapshot_id", "fetched_at"]

_SMALL_FILE_BYTES = 1 << 20
_STAGED_BYTES_PER_TASK = 8 << 20
_REPARTITIONED_POLLS_PER_TASK = 20_000
# Repartition when an input split exceeds this multiple of the average number of polls per core.
_SKEW_FACTOR = 1.25


def last_status(data: Warehouse) -> DataFrame:
    """Return the latest sighting for each bike."""
    if data.has("bike_last_status"):
        return data.read("bike_last_status")
    return merges.last_status(data.read("bike_status"))


def stage_load(
    warehouse: Warehouse, parsed_polls: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Materialize the parsed polls for reuse, along with the last status if it must be derived from history."""
    to_stage = {"polls": parsed_polls}
    if warehouse.has("bike_status") and not warehouse.has("bike_last_status"):
        to_stage["status"] = last_status(warehouse)
    staged = run_concurrently(
        warehouse.spark,
        {name: partial(materialize, df) for name, df in to_stage.items()},
    )
    polls = staged["polls"]
    # Coalescing makes each consumer copy every full poll before flattening, so it is only worthwhile for small files.
    if estimate_size_bytes(polls) < len(polls.inputFiles()) * _SMALL_FILE_BYTES:
        polls = coalesce_small_files(polls, _STAGED_BYTES_PER_TASK)
    return polls, staged.get("status")


def feed_last_seen(data: Warehouse) -> DataFrame:
    """Return the latest poll timestamp for each network."""
    return (
        data.read("feed_last_seen")
        if data.has("feed_last_seen")
        else gaps.get_last_seen(data.read("snapshots"))
    )


def latest_polls(data: Warehouse) -> DataFrame:
    """Return each network's latest polls with sightings and its latest polls with city rows."""
    if data.has("latest_polls"):
        return data.read("latest_polls")
    status_tables = {
        table: data.read(table) for table in ("bike_status", "city_status")
    }
    return fleet.latest_polls(
        fleet.get_polls_by_table(status_tables, data.read("snapshots"))
    )


class Stretches:
    """The time ranges covered by a set of rows, based on each day's minimum and maximum timestamp.

    Used to prune lookups: a single old row adds only its own timestamp to the scan, not all history since.
    """

    def __init__(
        self, days: Iterable[tuple[int | None, int | None, int | None]]
    ) -> None:
        """Build ranges from (day key, start micros, end micros) tuples. All three are None for null timestamps."""
        self._days, self._spans = [], []
        for day, start, end in sorted(days, key=lambda day_range: day_range[0] or 0):
            self._days.append(str(day or DEFAULT_PARTITION_KEY))
            if (
                day
                and self._spans
                and start - self._spans[-1][1] < HOUR * MICROS_PER_SECOND
            ):
                start = self._spans.pop()[0]
            if day:
                self._spans.append((start, end))

    @classmethod
    def of(cls, df: DataFrame, ts_col: str) -> "Stretches":
        return cls.by_condition(df, ts_col, all="true")["all"]

    @classmethod
    def by_condition(
        cls, df: DataFrame, ts_col: str, **conditions: str
    ) -> dict[str, "Stretches"]:
        """Compute the time ranges of the rows matching each condition in a single pass."""

        def build_bounds_expr(condition: str) -> str:
            micros = f"if({condition}, unix_micros({ts_col}), NULL)"
            return (
                f"if(bool_or({condition}), array(min({micros}), max({micros})), NULL)"
            )

        aggs = (
            f"{build_bounds_expr(condition)} AS `{name}`"
            for name, condition in conditions.items()
        )
        daily_bounds = summarize(df, [f"{day_key(ts_col)} AS day"], *aggs).collect()
        return {
            name: cls((row.day, *row[name]) for row in daily_bounds if row[name])
            for name in conditions
        }

    def __bool__(self) -> bool:
        return bool(self._days)

    def read(self, data: Warehouse, table: str) -> DataFrame:
        ts_col = TABLES[table].time_column
        conditions = [
            TimeRange.from_micros(*span).holds(ts_col) for span in self._spans
        ]
        conditions += (
            [f"{ts_col} IS NULL"] if DEFAULT_PARTITION_KEY in self._days else []
        )
        return self.read_periods(data, table).filter(" OR ".join(conditions) or "false")

    def read_periods(self, data: Warehouse, table: str) -> DataFrame:
        """Read the full monthly or daily partitions that contain these ranges."""
        return data.read_periods(
            table,
            lambda partition_key: any(
                day.startswith(partition_key) for day in self._days
            ),
        )


def read_overlapping_ranges(data: Warehouse, table: str, df: DataFrame) -> DataFrame:
    """Read the rows of a table that fall within the time ranges (`Stretches`) covered by `df`."""
    return Stretches.of(df, TABLES[table].time_column).read(data, table)


def get_time_range(polls: DataFrame) -> TimeRange:
    """Return the time range from the earliest poll to the latest."""
    start, end = polls.selectExpr(
        "unix_micros(min(fetched_at))", "unix_micros(max(fetched_at))"
    ).first()
    return EMPTY_TIME_RANGE if start is None else TimeRange.from_micros(start, end)


class LandedBatch:
    """A batch of landed polls, with pruned lookups into the related warehouse history.

    A *fresh* poll is newer than its network's high-water mark, so file timestamp statistics skip nearly all history.
    A *late* poll is at or before that mark and falls within the time range of many files, so it is also filtered by ID.
    """

    def __init__(self, warehouse: Warehouse, landed_polls: DataFrame) -> None:
        self._warehouse = warehouse
        self._landed = landed_polls
        with_split = landed_polls.selectExpr(
            "domain", *POLL_KEY, "spark_partition_id() AS split"
        )
        counts = materialize(
            summarize(
                with_split,
                ["domain", *POLL_KEY],
                "count(*) AS count",
                "min(split) AS split",
            )
        )
        self._splits = counts.groupBy("split").count()
        with_watermark = lookup(
            counts, feed_last_seen(warehouse).toDF("domain", "known_until"), ["domain"]
        )
        is_late = "fetched_at <= known_until"
        is_duplicate = "count > 1"
        ranges = Stretches.by_condition(
            with_watermark,
            "fetched_at",
            late=is_late,
            fresh=f"({is_late}) IS NOT TRUE",
            repeated=is_duplicate,
        )
        self._polls = counts.select(POLL_KEY)
        self._fresh = ranges["fresh"]
        self._late = ranges["late"]
        self._late_ids = (
            collect_pushdown_values(
                with_watermark.filter(is_late).select("snapshot_id")
            )
            if self._late
            else []
        )
        self._repeated = (
            counts.filter(is_duplicate).select(POLL_KEY) if ranges["repeated"] else None
        )

    def stored(self, table: str, poll_id_col: str = "snapshot_id") -> DataFrame:
        """Read stored rows that may match these polls. For lookups only: may include unrelated or duplicate rows."""
        fresh_df = self._fresh.read(self._warehouse, table)
        return (
            stack(fresh_df, self._stored_for_late(table, poll_id_col))
            if self._late
            else fresh_df
        )

    def unseen(self) -> DataFrame:
        """Return deduplicated polls not previously loaded or rejected. Only duplicated payloads are shuffled."""
        polls = (
            self._landed
            if self._repeated is None
            else deduplicate_keys(self._landed, self._repeated)
        )
        processed_dfs = (
            [self._stored_for_late("snapshots", "snapshot_id")] if self._late else []
        )
        processed_dfs += (
            [self.stored("rejected_polls")]
            if self._warehouse.has("rejected_polls")
            else []
        )
        if not processed_dfs:
            return polls
        # Keep the batch on the right: a semi join holds that side in memory, and late polls may span all history.
        processed_keys = stack(*(df.select(POLL_KEY) for df in processed_dfs)).join(
            self._polls, POLL_KEY, "left_semi"
        )
        return lookup(polls, processed_keys, POLL_KEY, "left_anti")

    def dealt_out(self) -> DataFrame:
        """Return the `unseen` polls, partitioned so that parsing uses every core.

        A batch of any size may consist of a few unsplittable files. Large batches without skew are not repartitioned.
        """
        cores = self._warehouse.spark.sparkContext.defaultParallelism
        total, max_per_split = self._splits.selectExpr(
            "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
        ).first()
        if max_per_split * cores <= _SKEW_FACTOR * total:
            return repartition_small_input(self.unseen())
        return self.unseen().repartition(
            cores * (1 + total // (cores * _REPARTITIONED_POLLS_PER_TASK)),
            "snapshot_id",
        )

    def _stored_for_late(self, table: str, poll_id_col: str) -> DataFrame:
        return apply_pushdown_filter(
            self._late.read(self._warehouse, table), poll_id_col, self._late_ids
        )
