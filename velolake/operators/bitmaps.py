"""Exact distinct bike counts using bitmaps, whose merges are order-independent and idempotent.

Every bike gets a sequential `bike_id`. In each row, the `bikes` bitmap has one bit for each of the 32,768 ids in
its `block`, set if that bike was seen in the hour beginning at `hour_start`.
"""

from pyspark.sql import DataFrame

from velolake.functions.times import HOUR, hour_of_day, period_start, weekday
from velolake.operators.frames import stack, summarize
from velolake.operators.sequences import Timeline

_BIKE_ID_TIMELINE = Timeline(("highest_id",), ("shard", "bike_number"), "shard")
_NUM_SHARDS = 4096


def get_hourly_visits(sightings: DataFrame) -> DataFrame:
    """Deduplicate sightings to one row per bike and hour."""
    return sightings.selectExpr(
        f"{period_start('fetched_at', HOUR)} AS hour_start", "bike_number"
    ).distinct()


def assign_bike_ids(bikes: DataFrame, highest_id: int = 0) -> DataFrame:
    """Assign consecutive ids to distinct bikes, starting at `highest_id + 1`."""
    sharded = bikes.selectExpr(
        "*",
        f"{highest_id}L AS highest_id",
        f"pmod(xxhash64(bike_number), {_NUM_SHARDS}) AS shard",
    )
    numbered = _BIKE_ID_TIMELINE.running_sums(sharded, {"place": "1L"})
    return numbered.selectExpr(*bikes.columns, "highest_id + place AS bike_id")


def build_hourly_bitmaps(visits: DataFrame, bike_ids: DataFrame) -> DataFrame:
    """Aggregate the output of `get_hourly_visits` into one bitmap per hour and block."""
    return summarize(
        visits.join(bike_ids, "bike_number"),
        ["hour_start", "bitmap_bucket_number(bike_id) AS block"],
        "bitmap_construct_agg(bitmap_bit_position(bike_id)) AS bikes",
    )


def merged(*bitmaps: DataFrame) -> DataFrame:
    return summarize(
        stack(*bitmaps), ["hour_start", "block"], "bitmap_or_agg(bikes) AS bikes"
    )


def build_weekly_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Merge hourly bitmaps by `dow` and `hour_of_day` across all weeks."""
    group_keys = (
        f"{weekday('hour_start')} AS dow",
        f"{hour_of_day('hour_start')} AS hour_of_day",
    )
    return summarize(bitmaps, [*group_keys, "block"], "bitmap_or_agg(bikes) AS bikes")


def activity(weekly_bitmaps: DataFrame, by_weekday: bool = False) -> DataFrame:
    """Count distinct bikes per hour of day, or per weekday and hour if `by_weekday` is set."""
    group_keys = ["dow", "hour_of_day"] if by_weekday else ["hour_of_day"]
    block_counts = summarize(
        weekly_bitmaps,
        [*group_keys, "block"],
        "bitmap_count(bitmap_or_agg(bikes)) AS bikes",
    )
    return summarize(block_counts, group_keys, "sum(bikes) AS bikes_seen")
