"""Hourly bitmap index of sighted bikes, so that the activity panels can avoid scanning the sighting history.

`index_activity` builds the initial index. Each load then updates it in the same commit as its sightings.
"""

from collections.abc import Callable, Set
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from velolake.functions.times import HOUR, TimeRange
from velolake.operators import bitmaps, fleet, merges
from velolake.operators.frames import stack, summarize
from velolake.plans.state import Stretches
from velolake.session import shared
from velolake.sources.buckets import Upsert
from velolake.sources.scratch import materialize, scratch_scope
from velolake.sources.warehouse import PartitionOverwrite, Rows, Warehouse


def index_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the bitmap index from all sightings, and use it to count distinct bikes per hour.

    Rerun this after modifying the sightings outside of a load.
    """
    warehouse = Warehouse.for_writing(spark, output, Warehouse(spark, data_dir))
    with scratch_scope():
        visits = materialize(bitmaps.get_hourly_visits(warehouse.read("bike_status")))
        bike_ids = materialize(
            bitmaps.assign_bike_ids(visits.select("bike_number").distinct())
        )
        warehouse.commit(
            replace={
                "bike_ids": bike_ids,
                "activity_bitmaps": bitmaps.build_hourly_bitmaps(visits, bike_ids),
            }
        )
    return summarize(
        warehouse.read("activity_bitmaps"),
        ["hour_start"],
        "sum(bitmap_count(bikes)) AS bikes_seen",
    )


def build_index_updates(
    warehouse: Warehouse, sightings: DataFrame, network_buckets: Set[str]
) -> dict[str, Rows]:
    """Return the daily bitmap partitions and ID buckets to overwrite for new or late sightings, if an index exists."""
    if not warehouse.has("activity_bitmaps"):
        return {}
    id_upsert = Upsert(
        warehouse,
        "bike_ids",
        summarize(sightings, ["bike_number"], "min(bucket) AS bucket"),
        network_buckets,
    )

    @shared
    def get_changed_bikes() -> DataFrame | None:
        """Return the bikes that are new or whose ID moves to their network's bucket, or None if there are none."""
        existing = id_upsert.stored().withColumnRenamed("bucket", "stored_in")
        bikes = (
            id_upsert.updates.join(existing, "bike_number", "left")
            .filter("NOT bucket <=> stored_in")
            .drop("stored_in")
        )
        if (bikes := materialize(bikes)).isEmpty():
            return None
        (max_id,) = (
            warehouse.read("bike_ids").selectExpr("coalesce(max(bike_id), 0)").first()
        )
        new_bikes = bitmaps.assign_bike_ids(
            bikes.filter("bike_id IS NULL").drop("bike_id"), max_id
        )
        return materialize(stack(bikes.filter("bike_id IS NOT NULL"), new_bikes))

    def build_id_updates() -> PartitionOverwrite | None:
        if (bikes := get_changed_bikes()) is None:
            return None
        return id_upsert.merged(
            lambda existing, _: merges.overwrite_rows(existing, bikes, "bike_number")
        )

    def build_bitmap_updates() -> DataFrame:
        existing_bitmaps = Stretches.of(sightings, "fetched_at").read_periods(
            warehouse, "activity_bitmaps"
        )
        id_updates = build_id_updates()
        bike_ids = id_updates.rows if id_updates else id_upsert.stored()
        return bitmaps.merged(
            existing_bitmaps,
            bitmaps.build_hourly_bitmaps(
                bitmaps.get_hourly_visits(sightings), bike_ids
            ),
        )

    return {"activity_bitmaps": build_bitmap_updates, "bike_ids": build_id_updates}


def get_weekly_summary(
    warehouse: Warehouse, during: TimeRange, time_zone: str | None = None
) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Return the bikes seen in each hour of the week, and a function that counts them by hour or `by_weekday`.

    With an index, sightings are read only for partial hours at the range boundaries. The index is bypassed when
    `time_zone` is set, because its UTC hours may not align with local hours.
    """
    if time_zone or not warehouse.has("activity_bitmaps"):
        return (
            fleet.get_weekly_presence(warehouse.read("bike_status", during), time_zone),
            fleet.activity,
        )
    full_hours, partial_hours = during.split_by(HOUR)
    hourly_bitmaps = warehouse.read("activity_bitmaps", full_hours)
    if partial_hours:
        visits = bitmaps.get_hourly_visits(
            stack(*map(partial(warehouse.read, "bike_status"), partial_hours))
        )
        hourly_bitmaps = stack(
            hourly_bitmaps,
            bitmaps.build_hourly_bitmaps(visits, warehouse.read("bike_ids")),
        )
    return bitmaps.build_weekly_bitmaps(hourly_bitmaps), bitmaps.activity
