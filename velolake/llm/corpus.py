"""Shared helpers for corpus operators: table loading, row keys and bounded training samples.

A corpus is a DataFrame with a bigint `doc_id` and a string `text`. Operators select the columns they need
first, so additional columns may have any name. Null text is treated as empty.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from velolake.operators.frames import summarize
from velolake.operators.joins import estimate_size_bytes, lookup
from velolake.sources.scratch import materialize

TEXT_EXPR = "make_valid_utf8(coalesce(text, ''))"

# Identifies rows even when IDs are null or not unique. Rows with the same key are duplicates.
ROW_KEY = "concat(coalesce(string(doc_id), ''), ':', xxhash64(coalesce(text, '')))"

_MIN_TASK_BYTES = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few megabytes, which Spark would otherwise process with fewer tasks than cores."""
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    cores = spark.sparkContext.defaultParallelism
    if 2 * _MIN_TASK_BYTES <= size_bytes < cores * spark._jconf.filesOpenCostInBytes():
        return df.repartition(min(cores, size_bytes // _MIN_TASK_BYTES))
    return df


def get_valid_labels(labels: DataFrame, label_col: str, docs: DataFrame) -> DataFrame:
    """Return one 0/1 `label` per labelled `doc_id` in `docs`. Other values are ignored, and conflicts resolve to 1."""
    valid_labels = labels.selectExpr("doc_id", f"int(`{label_col}`) AS label").filter(
        "label IN (0, 1)"
    )
    return summarize(valid_labels, ["doc_id"], "max(label) AS label").join(
        docs.select("doc_id").distinct(), "doc_id"
    )


def bounded_sample(
    df: DataFrame,
    limit: int,
    key: str,
    strata: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Sample at most `limit` rows by the hash of `key`, with an equal quota per value of the `strata` column.

    Rows are filtered and projected to the `keep` expressions within their partitions, so little data is shuffled.
    """
    if strata:
        stratum_counts = materialize(summarize(df, [strata], "count(*) AS _size"))
        with_counts = lookup(df, stratum_counts, [strata], "inner")
        quota = limit / max(stratum_counts.count(), 1)
    else:
        with_counts = df.selectExpr("*", f"{df.count()}L AS _size")
        quota = limit
    hashed = with_counts.selectExpr(
        "*", f"shiftrightunsigned(xxhash64({key}), 11) AS _draw"
    )
    sampled = hashed.filter(f"_draw / {2**53} * _size < {quota}D")
    return (
        sampled.selectExpr("_draw", *keep or df.columns)
        .orderBy("_draw")
        .limit(limit)
        .drop("_draw")
    )
