"""Skew-tolerant row numbering within groups of any size, using only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from velolake.operators.frames import summarize
from velolake.operators.joins import lookup
from velolake.sources.scratch import materialize

ROWS_PER_TASK = 1 << 16


def with_ranks(
    df: DataFrame, group_key: str, order: Sequence[str], task_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Add a zero-based `rank` within each `group_key`, sorted ascending by the expressions in `order`.

    Nulls sort first, null keys form one group, and ties are broken arbitrarily. Groups larger than `task_rows` are
    sorted across multiple tasks, with the same result. `df` is scanned more than once, so materialize it if expensive.
    """
    keyed = df.selectExpr("*", f"struct({group_key}) AS _group")
    skewed_keys = materialize(
        keyed.groupBy("_group").count().filter(f"count > {task_rows}").drop("count")
    )
    rank_expr = f"bigint(row_number() OVER (PARTITION BY {group_key} ORDER BY {', '.join(order)})) - 1 AS rank"
    if skewed_keys.isEmpty():
        return df.selectExpr("*", rank_expr)
    regular, skewed = (
        lookup(keyed, skewed_keys, ["_group"], how)
        for how in ("left_anti", "left_semi")
    )
    return regular.selectExpr(*df.columns, rank_expr).union(
        _rank_by_range_partition(skewed, order).select(*df.columns, "rank")
    )


def _rank_by_range_partition(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort range partitions in parallel, then offset each group's ranks by its row count in earlier partitions."""
    sort_keys = ["_group", *map(expr, order), "_tie"]
    # Materialize both generated id columns so that a task retry cannot see different values.
    with_tiebreaker = materialize(
        df.selectExpr("*", "monotonically_increasing_id() AS _tie")
    )
    sorted_df = with_tiebreaker.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    indexed = sorted_df.selectExpr(
        "*", "spark_partition_id() AS _range", "monotonically_increasing_id() AS _place"
    )
    indexed = materialize(indexed.drop("_tie"))
    range_stats = summarize(
        indexed, ["_group", "_range"], "count(*) AS size", "max(_place) + 1 AS beyond"
    )
    offset_expr = (
        "sum(size) OVER (PARTITION BY _group ORDER BY _range) - beyond AS _shift"
    )
    with_offsets = lookup(
        indexed,
        range_stats.selectExpr("_group", "_range", offset_expr),
        ["_group", "_range"],
    )
    return with_offsets.selectExpr("*", "_place + _shift AS rank")
