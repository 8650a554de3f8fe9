"""DataFrame helpers shared across operators."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def summarize(df: DataFrame, group_by: Sequence[str], *aggregates: str) -> DataFrame:
    """Apply `groupBy(...).agg(...)` using SQL expression strings, analogous to `selectExpr`."""
    return df.groupBy(*map(expr, group_by)).agg(*map(expr, aggregates))


def stack(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    A union followed by an aggregation combines metrics from several tables with a single shuffle and no join.
    """
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
