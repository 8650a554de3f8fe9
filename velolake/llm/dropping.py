"""Dropping rows from a corpus without moving the texts of the others. Built-in functions only.

An anti-join on keys would shuffle all texts once the keys outgrow a broadcast. But a row of a Parquet table also has
a number within its file, and the numbers to drop take one bit each. These bitmaps are broadcast, for as many files
at a time as the bound allows.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, struct, xxhash64

from velolake.llm.corpus import ROW_KEY
from velolake.operators.frames import summarize
from velolake.operators.joins import lookup
from velolake.sources.scratch import materialize

# A bitmap has 4 kB for 32,768 rows, so this is 16 MB.
MAX_BROADCAST_BITMAPS = 4096

_BLOCK = "bitmap_bucket_number(number + 1)"
_BIT = "bitmap_bit_position(number + 1)"


def drop_rows_by_key(
    docs: DataFrame, unwanted: DataFrame, repeats_too: bool = False
) -> DataFrame:
    """The documents, with all their columns, whose key is not a `row_key` of `unwanted`.

    With `repeats_too`, only one row of each other key stays. Documents that do not come straight from Parquet
    files have no numbers, and are joined by their keys.
    """
    keys = materialize(unwanted.select("row_key").distinct())
    # With the whole row in a struct, no column of the caller's can clash with another.
    columns = [expr(ROW_KEY).alias("row_key"), struct("*").alias("row")]
    if not _is_parquet_scan(docs):
        rows = (
            docs.select(*columns).dropDuplicates(["row_key"])
            if repeats_too
            else docs.select(*columns)
        )
        return rows.join(keys, "row_key", "left_anti").select("row.*")

    origin = docs.metadataColumn("_metadata")
    rows = docs.select(
        *columns,
        xxhash64(origin["file_path"]).alias("file"),
        origin["row_index"].alias("number"),
    )
    places = materialize(rows.drop("row"))
    dropped = lookup(places, keys, ["row_key"], "left_semi")
    if repeats_too:
        repeated = summarize(
            places,
            ["row_key"],
            "count(*) AS n",
            "first(file) AS in_file",
            "first(number) AS stays",
        )
        copies = lookup(places, repeated.filter("n > 1"), ["row_key"], "inner")
        dropped = dropped.union(
            copies.filter("file <> in_file OR number <> stays").select(dropped.columns)
        )
    bitmaps = materialize(
        summarize(
            dropped,
            ["file", f"{_BLOCK} AS block"],
            f"bitmap_construct_agg({_BIT}) AS bits",
        )
    )

    n_batches = -(-bitmaps.count() // MAX_BROADCAST_BITMAPS)
    if n_batches <= 1:
        return _filter_by_bitmaps(rows, bitmaps)
    batches = (f"pmod(file, {n_batches}) = {batch}" for batch in range(n_batches))
    return reduce(
        DataFrame.union,
        (
            materialize(_filter_by_bitmaps(rows.filter(own), bitmaps.filter(own)))
            for own in batches
        ),
    )


def _filter_by_bitmaps(rows: DataFrame, bitmaps: DataFrame) -> DataFrame:
    marked = rows.selectExpr("*", f"{_BLOCK} AS block").join(
        broadcast(bitmaps), ["file", "block"], "left"
    )
    byte = f"int(conv(hex(substring(bits, int({_BIT} div 8) + 1, 1)), 16, 10))"
    return marked.filter(f"bits IS NULL OR getbit({byte}, int({_BIT} % 8)) = 0").select(
        "row.*"
    )


def _is_parquet_scan(rows: DataFrame) -> bool:
    node = rows._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    return (
        node.nodeName() == "LogicalRelation" and node.relation().toString() == "parquet"
    )
