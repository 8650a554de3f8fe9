"""Upserts into keyed tables bucketed by network, so that cost scales with the size of the update.

Each row is stored in the bucket of the network that last reported it. A poll covers one network, so loading it reads
and rewrites one bucket per table, whereas hashing by key would touch every bucket. Keys are global, though: a bike may
change networks, and several networks may list the same station. Keys missing from their network's bucket are looked
up in the others, using the key column's Bloom filters for small key sets, and their old buckets are rewritten too.

Rows without a network, such as those from an export, are stored in bucket 0. Since lookups find a row in any
bucket, `spark.velolake.buckets` can be increased at any time as the fleet grows.
"""

from collections.abc import Callable, Set

from pyspark.sql import DataFrame, SparkSession

from velolake.operators.frames import stack
from velolake.operators.joins import collect_pushdown_values, apply_pushdown_filter
from velolake.session import shared
from velolake.sources.catalog import TABLES
from velolake.sources.warehouse import PartitionOverwrite, Warehouse

BUCKETS_OPTION = "spark.velolake.buckets"
_DEFAULT_BUCKETS = 16


def network_bucket_expr(spark: SparkSession) -> str:
    """Build the select expression that derives `bucket` from `domain`. Use the same expression throughout a load."""
    return f"1 + int(pmod(xxhash64(domain), {int(spark.conf.get(BUCKETS_OPTION, str(_DEFAULT_BUCKETS)))})) AS bucket"


def collect_buckets(df: DataFrame) -> set[str]:
    return {str(bucket) for (bucket,) in df.select("bucket").distinct().collect()}


class Upsert:
    """An upsert scoped to the buckets affected by `updates`, whose `bucket` values must be in `target_buckets`.

    If the table is not bucketed yet, all of it is affected. If it does not exist, `initial` can supply seed rows.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        updates: DataFrame,
        target_buckets: Set[str],
        initial: DataFrame | None = None,
    ) -> None:
        self._warehouse = warehouse
        self._table = table
        self._homes = target_buckets
        self._initial = initial
        self._touched = shared(self._find_buckets)
        self.updates = updates

    def stored(self) -> DataFrame:
        """Read existing rows, including `bucket`, from every bucket that contains or will contain an updated key."""
        if self._initial is not None:
            return self._initial.selectExpr("*", "0 AS bucket")
        affected_buckets = self._touched()
        return self._warehouse.read_with_folders(
            self._table,
            lambda bucket: affected_buckets is None or bucket in affected_buckets,
        )

    def stored_with(self, keys_df: DataFrame) -> DataFrame:
        """Read at least the `stored` rows and those matching `keys_df`, without marking more buckets for rewrite.

        If the updates already affect most buckets, a full scan is cheaper than looking up the keys.
        """
        existing_buckets = self._warehouse.own_periods(self._table)
        if existing_buckets is None:
            return self.stored()
        if len(existing_buckets.keys() - self._homes) < len(self._homes):
            return self._warehouse.read_with_folders(self._table)
        additional_df = self._outside(self._touched(), keys_df)
        return (
            self.stored()
            if additional_df is None
            else stack(self.stored(), additional_df)
        )

    def merged(
        self, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> PartitionOverwrite:
        """Build the overwrite for the affected buckets. `merge_fn(stored, updates)` must keep each winning row's `bucket`."""
        # Write one file per bucket, unless a large network needs several tasks.
        return PartitionOverwrite(
            merge_fn(self.stored(), self.updates).hint("rebalance", "bucket"),
            self._touched() or (),
        )

    def _find_buckets(self) -> set[str] | None:
        if self._warehouse.own_periods(self._table) is None:
            return None
        other_bucket_matches_df = self._outside(self._homes, self.updates)
        return (
            set(self._homes)
            if other_bucket_matches_df is None
            else collect_buckets(other_bucket_matches_df) | self._homes
        )

    def _outside(self, buckets: Set[str], keys_df: DataFrame) -> DataFrame | None:
        """Look up keys missing from `buckets` in the other buckets. Return None if no other bucket needs to be read."""
        if self._warehouse.own_periods(self._table).keys() <= buckets:
            return None
        key_column = TABLES[self._table].looked_up_by
        existing_df = self._warehouse.read_periods(self._table, buckets.__contains__)
        missing_keys_df = (
            keys_df.select(key_column)
            .dropna()
            .distinct()
            .join(existing_df, key_column, "left_anti")
        )
        if (pushdown_keys := collect_pushdown_values(missing_keys_df)) == []:
            return None
        other_df = self._warehouse.read_with_folders(
            self._table, lambda bucket: bucket not in buckets
        )
        return (
            apply_pushdown_filter(other_df, key_column, pushdown_keys)
            if pushdown_keys
            else other_df.join(missing_keys_df, key_column, "left_semi")
        )
