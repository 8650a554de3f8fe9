"""Helpers for building small tables and comparing results. All rows that the tests build are synthetic."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from velolake.session import session_options
from velolake.sources.catalog import TABLES

START = datetime(2025, 6, 3, 6, tzinfo=UTC)


def at(seconds):
    return START + timedelta(seconds=seconds)


def create_df(spark, table_or_ddl, rows):
    """Create a DataFrame with the schema of a catalog table or a DDL string. Omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(table_or_ddl, rows))


def write_tables(folder, **tables):
    """Write each list of rows as `<folder>/<table>.parquet`, and return the folder."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(_to_arrow_table(name, rows), Path(folder) / f"{name}.parquet")
    return str(folder)


def connect_duckdb(folder):
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for file in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
    return connection


def collect_records(result):
    """Collect the rows of a DataFrame or DuckDB relation as dicts, with timestamps in UTC."""
    return (
        result.toArrow() if isinstance(result, DataFrame) else result.to_arrow_table()
    ).to_pylist()


def values(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, or as sorted scalars if only one is given."""
    rows = sorted(
        (
            tuple(row.values())
            for row in collect_records(df.selectExpr(*columns or "*"))
        ),
        key=_sort_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual, expected):
    """Assert that rows and column names match, ignoring row order and floating-point rounding errors."""
    actual, expected = (
        sorted(
            rows if isinstance(rows, list) else collect_records(rows),
            key=lambda row: _sort_key(row.values()),
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert list(got) == list(wanted)
        assert all(
            map(_approx_equal, got.values(), wanted.values())
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def list_parquet_files(folder):
    return set(Path(folder).rglob("*.parquet"))


def count_scanned_rows(df):
    """Count the rows that a query's scans decode, i.e. those not skipped by Parquet statistics and filters."""
    with session_options(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        query = df.select("*")
        query.collect()
    leaves = query._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(n).metrics().apply("numOutputRows").value()
        for n in range(leaves.size())
    )


def _to_arrow_table(table_or_ddl, rows):
    schema = to_arrow_schema(
        TABLES[table_or_ddl].schema
        if table_or_ddl in TABLES
        else StructType.fromDDL(table_or_ddl)
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def _approx_equal(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row):
    """Return a sort key that compares exact values before floats, so that rounding errors cannot reorder rows."""

    def value_key(value):
        if value is None:
            return (0, 0)
        return (1, repr(value) if isinstance(value, dict | list) else value)

    return (
        [(2, 0) if isinstance(value, float) else value_key(value) for value in row],
        [value for value in row if isinstance(value, float)],
    )
