"""Ordered window operations that never load a key's entire history into one task.

A window partitioned only by key would do so. Instead, each key's rows are split into chunks, such as
hours, that are processed independently. A second pass resolves chunk boundaries from one or two rows per
chunk, so the results match a plain window exactly. In that pass, the partition column `_side` is null for a
key's boundary rows, which co-locates them, and is the chunk id for all other rows, which keeps them distributed.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from velolake.functions.times import HOUR, period_index
from velolake.operators.frames import stack, summarize

_FRAME_THROUGH_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_FRAME_UNBOUNDED = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def leading_rows(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Return the first row for each key in the given order, including ties.

    Spark applies a rank limit within each input partition, so only the top-ranked rows are shuffled.
    """
    ranked = rows.selectExpr(
        "*", f"rank() OVER (PARTITION BY {key} ORDER BY {order}) AS _rank"
    )
    return ranked.filter("_rank = 1").drop("_rank")


@dataclass(frozen=True)
class Timeline:
    """Defines how the rows of each key are ordered and chunked.

    The `order` columns must be unique within a key, and the `chunk` expression must be non-decreasing
    in that order. Predicates refer to two consecutive rows as the structs `earlier` and `later`, which hold
    all non-key columns.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    chunk: str

    @classmethod
    def by_poll_time(cls, key: str) -> "Timeline":
        """Create a timeline of status rows ordered by poll time, in hourly chunks."""
        return cls(
            (key,), ("fetched_at", "snapshot_id"), period_index("fetched_at", HOUR)
        )

    @classmethod
    def by_number(cls, keys: tuple[str, ...], sequence_col: str) -> "Timeline":
        """Create a timeline ordered by a sequence number, with at most 16,384 rows per chunk."""
        return cls(keys, (sequence_col,), f"shiftright({sequence_col}, 14)")

    def pairs(self, rows: DataFrame, predicate: str) -> DataFrame:
        """Return the keys, `earlier` and `later` for each pair of consecutive rows that satisfies `predicate`.

        Only matching pairs and each chunk's first and last rows go through the second shuffle.
        """
        paired = self._with_neighbours(
            rows, f"lead(false, 1, true) {self._window('_chunk')} AS _closes_chunk"
        )
        is_boundary = "earlier IS NULL OR _closes_chunk"
        return (
            paired.filter(f"{is_boundary} OR ({predicate})")
            .selectExpr("*", f"if({is_boundary}, NULL, _chunk) AS _side")
            .selectExpr(
                *self.keys,
                f"coalesce(earlier, lag(later) {self._window('_side')}) AS earlier",
                "later",
            )
            .filter(f"earlier IS NOT NULL AND ({predicate})")
        )

    def runs(self, rows: DataFrame, break_condition: str) -> DataFrame:
        """Split each key's rows into runs wherever `break_condition` holds between consecutive rows.

        Each run has the keys, its `length`, its `first` and `last` rows, and the `next` row after it, if any.
        """
        chunk_window = self._window("_chunk")
        full_chunk_window = self._window("_chunk", _FRAME_UNBOUNDED)
        is_run_start = f"earlier IS NULL OR ({break_condition})"
        numbered = self._with_neighbours(
            rows,
            f"row_number() {chunk_window} AS _position",
            f"count(*) {full_chunk_window} AS _chunk_rows",
            f"{self._other_row(rows, 'last', full_chunk_window)} AS _chunk_end",
        )
        segments = numbered.filter(is_run_start).selectExpr(
            *self.keys,
            *self.order,
            "_chunk",
            "_position",
            "later",
            f"coalesce(lead(earlier) {chunk_window}, _chunk_end) AS last",
            f"lead(later) {chunk_window} AS next",
            f"coalesce(lead(_position) {chunk_window}, _chunk_rows + 1) - _position AS length",
        )
        # Only a chunk's first and last segments can belong to a run that spans chunks.
        boundary_window = self._window("_side")
        with_run_ids = (
            segments.selectExpr(
                "*", "if(_position = 1 OR next IS NULL, NULL, _chunk) AS _side"
            )
            .selectExpr(
                "* EXCEPT (next)",
                f"lag(last) {boundary_window} AS earlier",
                f"coalesce(next, lead(later) {boundary_window}) AS next",
            )
            .selectExpr(
                "*",
                f"count_if(_position > 1 OR {is_run_start}) {self._window('_side', _FRAME_THROUGH_CURRENT_ROW)} AS _run",
            )
        )
        return summarize(
            with_run_ids,
            [*self.keys, "_side", "_run"],
            "sum(length) AS length",
            "min_by(later, _chunk) AS first",
            "max_by(last, _chunk) AS last",
            "max_by(next, _chunk) AS next",
        ).drop("_side", "_run")

    def running_sums(self, rows: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
        """Add the running sum of each expression per key, including the current row. `rows` is scanned twice."""
        return self._accumulate(rows, "sum", exprs, _FRAME_THROUGH_CURRENT_ROW)

    def earlier_maxima(
        self,
        rows: DataFrame,
        exprs: Mapping[str, str],
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Add the running maximum of each expression per key, excluding the current row. `rows` is scanned twice.

        If set, `num_partitions` overrides the session's number of shuffle partitions for every sort.
        """
        return self._accumulate(
            rows, "max", exprs, _FRAME_BEFORE_CURRENT_ROW, num_partitions
        )

    def _accumulate(
        self,
        rows: DataFrame,
        agg_func: str,
        exprs: Mapping[str, str],
        frame: str,
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Compute running aggregates, seeding each chunk with an extra row that aggregates all preceding chunks."""
        keys = ", ".join(self.keys)
        order = ", ".join(self.order)
        chunk_keys = [*self.keys, "_chunk"]
        chunked = rows.selectExpr("*", f"{self.chunk} AS _chunk")
        partitioned = (
            chunked.repartition(num_partitions, *chunk_keys)
            if num_partitions
            else chunked
        )
        totals = summarize(
            partitioned,
            chunk_keys,
            *(f"{agg_func}({exprs[name]}) AS {name}" for name in exprs),
        )
        totals = (
            totals.repartition(num_partitions, *self.keys) if num_partitions else totals
        )
        prior_chunks_window = (
            f"OVER (PARTITION BY {keys} ORDER BY _chunk {_FRAME_BEFORE_CURRENT_ROW})"
        )
        seed_fields = ", ".join(
            f"{agg_func}({name}) {prior_chunks_window} AS {name}" for name in exprs
        )
        seed_rows = totals.selectExpr(
            *self.keys, "_chunk", f"struct({seed_fields}) AS _carry", "true AS _is_head"
        )
        chunk_window = f"OVER (PARTITION BY {keys}, _chunk ORDER BY _is_head DESC, {order} {frame})"
        running_aggs = (
            f"{agg_func}(if(_is_head, _carry.{name}, {exprs[name]})) {chunk_window} AS {name}"
            for name in exprs
        )
        # Repartition explicitly so the expressions are evaluated after the shuffle and their results are not shuffled.
        seeded = stack(chunked, seed_rows)
        seeded = (
            seeded.repartition(num_partitions, *chunk_keys)
            if num_partitions
            else seeded.repartition(*chunk_keys)
        )
        return (
            seeded.selectExpr(*rows.columns, "_is_head", *running_aggs)
            .filter("_is_head IS NULL")
            .drop("_is_head")
        )

    def _with_neighbours(self, rows: DataFrame, *window_columns: str) -> DataFrame:
        """Add the structs `later` (current row) and `earlier` (previous row in the chunk), built after the shuffle."""
        chunk_window = self._window("_chunk")
        previous_row = f"if(lag(true, 1, false) {chunk_window}, {self._other_row(rows, 'lag', chunk_window)}, NULL)"
        return (
            rows.selectExpr("*", f"{self.chunk} AS _chunk")
            .selectExpr("*", f"{previous_row} AS earlier", *window_columns)
            .selectExpr("*", f"struct({', '.join(self._fields(rows))}) AS later")
        )

    def _other_row(self, rows: DataFrame, window_func: str, window: str) -> str:
        return f"struct({', '.join(f'{window_func}({field}) {window} AS {field}' for field in self._fields(rows))})"

    def _fields(self, rows: DataFrame) -> list[str]:
        return [column for column in rows.columns if column not in self.keys]

    def _window(self, partition_col: str, frame: str = "") -> str:
        return f"OVER (PARTITION BY {partition_col}, {', '.join(self.keys)} ORDER BY {', '.join(self.order)} {frame})"
