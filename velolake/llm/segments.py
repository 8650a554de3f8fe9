"""Bucketed tables that preserve input partitioning, so joins and aggregations within a `segment` need no shuffle.

A segment is one task's output for its input split. Tables are stored as Parquet bucketed by segment: each task writes
one file, and a downstream task reads the same segments from every table. Spark only gets bucketing metadata from its
catalog, so a directory is temporarily registered as an external table while it is written or opened.
"""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from velolake.session import session_options

SEGMENT = "spark_partition_id() AS segment"

# Segments are hashed into buckets, so allocate several buckets per segment to limit collisions.
_BUCKETS_PER_SEGMENT = 4


@dataclass(frozen=True)
class Layout:
    """The bucket count that tables must share for a co-located join."""

    buckets: int

    @classmethod
    def of(cls, df: DataFrame) -> "Layout":
        """Create a layout sized for the partitions of `df`, capped at `spark.sql.sources.bucketing.maxBuckets`."""
        (max_segment,) = (
            df.selectExpr(SEGMENT).selectExpr("coalesce(max(segment), 0)").first()
        )
        max_buckets = int(
            df.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")
        )
        return cls(min(_BUCKETS_PER_SEGMENT * max_segment + 1, max_buckets))

    def align(self, df: DataFrame) -> DataFrame:
        """Repartition by `segment` to match this layout. Rows that are already aligned are not moved."""
        return df.repartition(self.buckets, "segment")

    def write(
        self, df: DataFrame, folder: str, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Write `df` to a new directory, preserving row order within each task, and return the bucketed table."""
        spark = df.sparkSession
        writer = df.write.options(**options or {})
        # Without concurrent writers, Spark would sort by bucket even though each task writes only one bucket.
        with session_options(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": "2"}
        ), _temporary_table_name(spark) as table:
            writer.bucketBy(self.buckets, "segment").saveAsTable(
                table, "parquet", path=folder, compression="zstd"
            )
            return spark.table(table)

    def read(self, spark: SparkSession, folder: str, columns: str) -> DataFrame:
        """Read a bucketed table saved by `write` in this or an earlier session."""
        with _temporary_table_name(spark) as table:
            bucket_spec = f"CLUSTERED BY (segment) INTO {self.buckets} BUCKETS"
            spark.sql(
                f"CREATE TABLE {table} ({columns}) USING parquet {bucket_spec} LOCATION :folder",
                {"folder": folder},
            )
            return spark.table(table)


def colocated_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which tables co-partitioned by `segment` join without a shuffle, even on additional keys."""
    return session_options(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"segments_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
