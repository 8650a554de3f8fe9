"""Fact-to-dimension joins that handle large dimensions and skewed join keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, expr

from velolake.sources.scratch import materialize

# A key outside the 1,000 most frequent cannot account for more than 0.1% of the rows.
_MAX_SALTED_KEYS = 1000
_MIN_ROWS_TO_SALT = 1000
# Salts are hash partitioned, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 8
# Maximum number of keys to push down to a scan. With many more, every Bloom filter would hit a false positive.
_MAX_PUSHDOWN_KEYS = 200
_SORTED_ROWS_PER_TASK = 250_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, which is based on the sizes of the source files."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return estimate_size_bytes(rows) <= _get_broadcast_threshold(rows)


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition an input that is too small to give every core a split, before expensive per-row work.

    JSON compresses so well that one small file can take minutes to parse. Larger inputs are returned unchanged.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if estimate_size_bytes(rows) < cores * spark._jconf.filesOpenCostInBytes()
        else rows
    )


def coalesce_small_files(rows: DataFrame, bytes_per_task: int) -> DataFrame:
    """Coalesce many small input files into a few partitions to reduce the number of output files."""
    return rows.coalesce(1 + estimate_size_bytes(rows) // bytes_per_task)


def estimate_sort_partitions(spark: SparkSession, count: int) -> int | None:
    """Return the partition count to sort `count` rows in bounded memory on all cores, or None if one is enough."""
    if count <= _SORTED_ROWS_PER_TASK:
        return None
    return max(
        spark.sparkContext.defaultParallelism, 1 + count // _SORTED_ROWS_PER_TASK
    )


def repartition_for_sort(
    rows: DataFrame, count: int, key: str, sequence_col: str
) -> DataFrame:
    """Repartition `count` rows into partitions of bounded size, before a step that sorts within partitions.

    Input splits are sized by compressed bytes and may hold many millions of rows. A key occurs once per
    `sequence_col` value and is only split if it could fill a partition. Input that fits in one is returned unchanged.
    """
    num_partitions = estimate_sort_partitions(rows.sparkSession, count)
    return (
        rows.repartition(
            num_partitions, key, expr(f"{sequence_col} div {_SORTED_ROWS_PER_TASK}")
        )
        if num_partitions
        else rows
    )


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: list[str],
    how: str = "left",
    costly: bool = False,
) -> DataFrame:
    """Join facts to a dimension, using a broadcast join if it fits and salting the hot keys otherwise.

    Finding the hot keys scans the facts a second time, so `costly` facts are materialized before a salted join.
    """
    return lookup_all(facts, [(dimension, on)], how, costly)


def lookup_endpoints(
    movements: DataFrame, places: DataFrame, how: str = "left", costly: bool = False
) -> DataFrame:
    """Join `places` to both movement endpoints as in `lookup`, prefixing its columns with `start_` and `end_`."""
    places, can_broadcast = _prepare_dimension(places)
    join_specs = [
        (
            places.toDF(*(f"{endpoint}_{column}" for column in places.columns)),
            can_broadcast,
            [f"{endpoint}_place_uid"],
        )
        for endpoint in ("start", "end")
    ]
    return _join_dimensions(movements, join_specs, how, costly)


def lookup_all(
    facts: DataFrame,
    dimensions: list[tuple[DataFrame, list[str]]],
    how: str = "left",
    costly: bool = False,
) -> DataFrame:
    """Join facts to several dimensions as in `lookup`. Each is given as a (dimension, join keys) pair."""
    return _join_dimensions(
        facts,
        [(*_prepare_dimension(dimension), on) for dimension, on in dimensions],
        how,
        costly,
    )


def deduplicate_keys(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """Keep one row per key. Only the keys in `repeated` have duplicates, so no other rows are shuffled."""
    key = repeated.columns
    unique_rows, duplicate_rows = (
        lookup(rows, repeated, key, how) for how in ("left_anti", "left_semi")
    )
    return unique_rows.union(duplicate_rows.dropDuplicates(key)).select(rows.columns)


def collect_pushdown_values(keys: DataFrame) -> list | None:
    """Collect a single column's values for `apply_pushdown_filter`, or return None if there are too many."""
    values = [value for (value,) in keys.take(_MAX_PUSHDOWN_KEYS + 1)]
    return values if len(values) <= _MAX_PUSHDOWN_KEYS else None


def apply_pushdown_filter(
    rows: DataFrame, column: str, values: list | None
) -> DataFrame:
    """Filter `column` to `values` unless None. Parquet can then skip row groups by Bloom filter or dictionary."""
    return rows if values is None else rows.filter(col(column).isin(values))


def _prepare_dimension(dimension: DataFrame) -> tuple[DataFrame, bool]:
    """Return the dimension and whether it can be broadcast.

    Size estimates ignore how much filters and aggregations remove. A dimension that looks too large is
    therefore materialized and checked by its actual size before falling back to shuffling the facts.
    """
    if fits_broadcast(dimension):
        return dimension, True
    if _get_broadcast_threshold(dimension) < 0:
        return dimension, False
    materialized = materialize(dimension)
    return materialized, fits_broadcast(materialized)


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def _join_dimensions(
    facts: DataFrame,
    join_specs: list[tuple[DataFrame, bool, list[str]]],
    how: str,
    costly: bool,
) -> DataFrame:
    if costly and not all(can_broadcast for _, can_broadcast, _ in join_specs):
        facts = materialize(facts)
    joined = facts
    for dimension, can_broadcast, on in join_specs:
        joined = (
            joined.join(broadcast(dimension), on, how)
            if can_broadcast
            else _salted_join(joined, dimension, on, how, facts)
        )
    return joined


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: list[str],
    how: str,
    key_source: DataFrame,
) -> DataFrame:
    """Join with hot keys salted in proportion to their row counts, replicating only those keys' dimension rows."""
    num_salts = _SALTS_PER_PARTITION * int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    frequent_keys = (
        key_source.groupBy(*on).count().filter(f"count >= {_MIN_ROWS_TO_SALT}")
    )
    hot_keys = frequent_keys.orderBy(desc("count"), *on).limit(_MAX_SALTED_KEYS)
    hot_keys = broadcast(
        hot_keys.selectExpr(
            *on, f"ceil({num_salts} * count / sum(count) OVER ()) AS _salts"
        )
    )
    has_null_key = " OR ".join(f"{key} IS NULL" for key in on)
    salted_facts = facts.join(hot_keys, on, "left").selectExpr(
        *facts.columns,
        f"pmod(xxhash64(*), if({has_null_key}, {num_salts}, coalesce(_salts, 1))) AS _salt",
    )
    replicated_dimension = dimension.join(hot_keys, on, "left").selectExpr(
        *dimension.columns, "explode(sequence(0L, coalesce(_salts, 1) - 1)) AS _salt"
    )
    return salted_facts.join(replicated_dimension, [*on, "_salt"], how).drop("_salt")
