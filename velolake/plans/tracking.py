"""Infer movements from sightings, either over the full history or incrementally from each bike's last status."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from velolake.functions.times import TimeRange
from velolake.operators import merges, movements
from velolake.operators.frames import stack
from velolake.operators.joins import (
    coalesce_small_files,
    lookup,
    repartition_for_sort,
    estimate_sort_partitions,
)
from velolake.plans import state
from velolake.plans.feeds import flat
from velolake.plans.state import POLL_KEY, LandedBatch
from velolake.settings import MIN_DISTANCE_M, LoadSettings
from velolake.sources import polls
from velolake.sources.buckets import Upsert, collect_buckets, network_bucket_expr
from velolake.sources.catalog import TABLES
from velolake.sources.scratch import materialize, materialized, scratch_scope
from velolake.sources.warehouse import PartitionOverwrite, Rows, Warehouse

log = logging.getLogger(__name__)

_SIGHTING_BYTES_PER_TASK = 1 << 20


class MovementTracker:
    """Pairs sightings into movements and prepares the matching state updates. Shared by all jobs that ingest polls.

    `initial_status` is used when no last status is stored yet. `homes` holds the network buckets of the accepted polls.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        batch: LandedBatch,
        parsed_polls: DataFrame,
        initial_status: DataFrame | None,
    ) -> None:
        self._warehouse = warehouse
        self._landing = batch
        self._parsed = parsed_polls
        self.bucket = network_bucket_expr(warehouse.spark)
        self.homes = collect_buckets(
            polls.filter_accepted_polls(parsed_polls).selectExpr(self.bucket)
        )
        # Materialize once: flattening decodes entire polls, while most consumers of sightings need only a few columns.
        self.sightings = coalesce_small_files(
            materialize(polls.extract_sightings(parsed_polls, self.bucket)),
            _SIGHTING_BYTES_PER_TASK,
        )
        stations = polls.station_rows(parsed_polls, self.bucket)
        counts = polls.count_entries(parsed_polls).first()
        by_bike = repartition_for_sort(
            self.sightings, counts.bikes, "bike_number", "snapshot_id"
        )
        by_place = repartition_for_sort(
            stations, counts.stations, "place_uid", "version.document_id"
        )
        self._status = Upsert(
            warehouse, "bike_last_status", by_bike, self.homes, initial_status
        )
        self._places = Upsert(warehouse, "places", by_place, self.homes)
        self._pairing_tasks = estimate_sort_partitions(warehouse.spark, counts.bikes)

    def movements(self, settings: LoadSettings) -> DataFrame:
        """Return the movements to append. A place counts as a station starting from the first poll that lists it.

        Stored places are looked up only if they appear in the polls or are the last location of a bike in the polls.
        """
        status = self._status.stored()
        sightings = self.unpaired(self.sightings)
        pairs = movements.arrival_displacements(
            status, sightings, settings.min_distance_m, self._pairing_tasks
        )
        new_pairs = movements.not_yet_stored(
            pairs, self._landing.stored("bike_movement", "end_snapshot_id")
        )
        last_locations = status.join(
            self.sightings.select("bike_number").distinct(), "bike_number", "left_semi"
        )
        stations = movements.get_known_stations(
            self._places.stored_with(last_locations),
            polls.extract_station_listings(self._parsed),
        )
        return movements.add_storage_columns(
            movements.classify(new_pairs, stations), is_backfilled=False
        )

    def buckets(self) -> dict[str, Rows]:
        """Return the last status and place buckets that must be overwritten in the same commit as the movements."""
        return {
            "bike_last_status": partial(self._status.merged, merges.merge_last_status),
            "places": partial(
                self._places.merged, partial(merges.merge_rows, key="place_uid")
            ),
        }

    def unpaired(self, df: DataFrame) -> DataFrame:
        """Filter out rows from polls already processed by `track_polls`."""
        if not self._warehouse.has("paired_polls"):
            return df
        return lookup(df, self._landing.stored("paired_polls"), POLL_KEY, "left_anti")


def track_polls(
    warehouse: Warehouse,
    landed_polls: DataFrame,
    settings: LoadSettings = LoadSettings(),
) -> None:
    """Load only movements, last status and stations from landed polls, deferring other tables to a later load.

    The last status never advances without pairing, and polls are recorded in `paired_polls` so that no other job
    pairs them again. Jobs on the same warehouse are therefore idempotent and can run in any order.
    """
    with scratch_scope():
        batch = LandedBatch(warehouse, landed_polls)
        parsed_polls = polls.filter_accepted_polls(
            polls.parse_polls(batch.dealt_out(), ("place", "bike"))
        )
        parsed_polls, initial_status = state.stage_load(
            warehouse, parsed_polls.drop("payload")
        )
        tracker = MovementTracker(warehouse, batch, parsed_polls, initial_status)
        warehouse.commit(
            append={
                "bike_movement": partial(tracker.movements, settings),
                "paired_polls": tracker.unpaired(parsed_polls.select(POLL_KEY)),
            },
            replace_periods=tracker.buckets(),
        )


def read_non_backfilled_movements(warehouse: Warehouse, during: TimeRange) -> DataFrame:
    """Read stored movements, excluding those added by a backfill or repair."""
    return warehouse.read("bike_movement", during).filter("is_backfilled IS NOT TRUE")


def movements_incremental(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: LoadSettings = LoadSettings(),
) -> DataFrame:
    """Infer movements from the landed polls and each bike's last status, without reprocessing history."""
    source = Warehouse(spark, data_dir)
    warehouse = Warehouse.for_writing(spark, output, source)
    landed_polls = source.read("live_polls")
    track_polls(warehouse, landed_polls, settings)
    candidates = movements.drop_storage_columns(
        read_non_backfilled_movements(warehouse, state.get_time_range(landed_polls))
    )
    end_keys = landed_polls.selectExpr(
        *(f"{name} AS end_{name}" for name in POLL_KEY)
    ).distinct()
    return candidates.join(end_keys, end_keys.columns, "left_semi").select(
        candidates.columns
    )


def bike_last_status(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: LoadSettings = LoadSettings(),
) -> DataFrame:
    """Upsert each bike's latest sighting from the landed polls, and store the resulting movements."""
    source = Warehouse(spark, data_dir)
    warehouse = Warehouse.for_writing(spark, output, source)
    track_polls(warehouse, source.read("live_polls"), settings)
    return flat(warehouse.read("bike_last_status"))


def movements_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: LoadSettings = LoadSettings(),
) -> DataFrame:
    """Recompute movements from the full sighting history, then append and return those not already stored."""
    warehouse = Warehouse.for_writing(spark, output, Warehouse(spark, data_dir))
    added = _find_missing_movements(
        warehouse,
        movements.find_displacements(
            warehouse.read("bike_status"), settings.min_distance_m
        ),
    )
    warehouse.commit(append={"bike_movement": added})
    log.info(
        "Backfill added %d movements of at least %g m",
        added.count(),
        settings.min_distance_m,
    )
    return movements.drop_storage_columns(added)


@materialized
def repair_movements(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: LoadSettings = LoadSettings(),
) -> DataFrame:
    """Reconcile movements with the sightings in event-time order, and return each `action`: add or retract.

    Pairing in arrival order creates a spurious backward movement for a late sighting and misses the real ones
    around it. A movement is retracted only if both of its sightings are still stored. Only affected monthly
    partitions are rewritten.
    """
    warehouse = Warehouse.for_writing(spark, output, Warehouse(spark, data_dir))
    stored = warehouse.read("bike_movement")
    sightings = warehouse.read("bike_status")
    expected = materialize(
        movements.find_displacements(sightings, settings.min_distance_m)
    )
    added = _find_missing_movements(warehouse, expected)
    retracted = materialize(
        movements.filter_with_sightings(
            movements.not_yet_stored(stored, expected), sightings
        )
    )
    actions = stack(
        added.selectExpr("'add' AS action", "*"),
        retracted.selectExpr("'retract' AS action", "*"),
    )
    month_expr = TABLES["bike_movement"].period_key
    if months := {
        str(key) for (key,) in actions.selectExpr(month_expr).distinct().collect()
    }:
        affected = warehouse.read_periods("bike_movement", months.__contains__)
        retained = movements.not_yet_stored(
            affected.filter(f"{month_expr} IN ({', '.join(months)})"), retracted
        )
        warehouse.commit(
            replace_periods={
                "bike_movement": PartitionOverwrite(stack(retained, added), months)
            }
        )
    return movements.drop_storage_columns(actions)


def sighting_displacements(
    spark: SparkSession, data_dir: str, min_distance_m: float = 0
) -> DataFrame:
    """Return each bike's consecutive sighting pairs where both have a position, with the distance between them."""
    return movements.find_displacements(
        Warehouse(spark, data_dir).read("bike_status"), min_distance_m
    )


def classify_movements(
    spark: SparkSession, data_dir: str, min_distance_m: float = MIN_DISTANCE_M
) -> DataFrame:
    """Return all movements in the sighting history, stored or not, with their confidence and reason."""
    source = Warehouse(spark, data_dir)
    pairs = movements.find_displacements(source.read("bike_status"), min_distance_m)
    return movements.classify(
        pairs, movements.get_known_stations(source.read("places"))
    )


def jitter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the displacement between consecutive sightings to help tune the distance threshold."""
    return movements.jitter_profile(Warehouse(spark, data_dir).read("bike_status"))


def _find_missing_movements(warehouse: Warehouse, pairs: DataFrame) -> DataFrame:
    missing = movements.not_yet_stored(pairs, warehouse.read("bike_movement"))
    classified = movements.classify(
        missing, movements.get_known_stations(warehouse.read("places"))
    )
    return materialize(movements.add_storage_columns(classified, is_backfilled=True))
