"""The streaming collector, plus standalone jobs for movement and gap detection.

The collector's state, one row per bike or network, is a warehouse table that is committed together with the
rows derived from it. This lets streaming and batch loads share code and resume from each other's state. The
standalone movement job keeps its per-bike state in Spark's state store instead.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from velolake.operators import gaps, movements
from velolake.operators.frames import stack, summarize
from velolake.operators.joins import coalesce_small_files
from velolake.plans import state
from velolake.plans.dimensions import load_vehicle_types, load_zones
from velolake.plans.ingest import load_polls, build_poll_report
from velolake.plans.state import POLL_KEY
from velolake.settings import LoadSettings
from velolake.sources import metadata
from velolake.sources.catalog import TABLES
from velolake.sources.files import TempFolder
from velolake.sources.scratch import materialize
from velolake.sources.warehouse import Warehouse
from velolake.streaming import pairing
from velolake.streaming.runner import (
    get_checkpoint_path,
    read_inbox,
    replay,
    start_loading,
)

_MOVEMENT_JOB = "bike_movements"
_DOCUMENT_BYTES_PER_TASK = 256 << 10


def start_ingest(
    polls: DataFrame,
    output: str,
    settings: LoadSettings = LoadSettings(),
    every_s: float | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Ingest polls as they arrive and update all tables. Invalid polls are quarantined without failing the query."""

    def process_batch(warehouse: Warehouse, batch: DataFrame, _: str) -> None:
        load_polls(warehouse, batch, settings)

    return start_loading(
        polls, output, "ingest", process_batch, every_s, compact_every=compact_every
    )


def start_all_feeds(
    polls: DataFrame,
    documents: DataFrame,
    output: str,
    settings: LoadSettings = LoadSettings(),
    zones: bool = True,
    vehicle_types: bool = True,
    every_s: float | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Ingest polls plus zone and vehicle-type documents as they arrive. Invalid documents are recorded and skipped.

    The inputs are unioned into one stream so that the warehouse has a single writer.
    """
    loaders = {
        load_zones: metadata.ZONE_SOURCES * zones,
        load_vehicle_types: metadata.GBFS_SOURCES * vehicle_types,
    }

    def process_batch(warehouse: Warehouse, batch: DataFrame, _: str) -> None:
        load_polls(
            warehouse,
            batch.filter("is_poll").select(TABLES["live_polls"].schema.names),
            settings,
        )
        staged = _stage_documents(batch)
        for load_documents, sources in loaders.items():
            feed_documents = staged.filter(staged["source"].isin(*sources))
            if not feed_documents.isEmpty():
                load_documents(warehouse, feed_documents)

    combined = stack(polls.selectExpr("*", "true AS is_poll"), documents)
    return start_loading(
        combined,
        output,
        "all_feeds",
        process_batch,
        every_s,
        compact_every=compact_every,
    )


def start_movements(
    sightings: DataFrame,
    output: str,
    data_dir: str,
    settings: LoadSettings = LoadSettings(),
    every_s: float | None = None,
) -> StreamingQuery:
    """Append movements as sightings arrive. Each batch is processed in `snapshot_id` order.

    The only state is each bike's last status; see `pairing.pair_moved_sightings` for the rules. On the first run,
    state is initialized from the sightings already in the output. Polls that another load has written to the
    output are skipped. Stations are reloaded from `data_dir` for each batch.
    """

    def process_batch(warehouse: Warehouse, batch: DataFrame, receipt: str) -> None:
        pairs = materialize(
            movements.measure_displacements(batch, settings.min_distance_m)
        )
        time_ranges = state.Stretches.of(pairs, "end_fetched_at")
        loaded_snapshots = time_ranges.read(warehouse, "snapshots").selectExpr(
            "snapshot_id AS end_snapshot_id"
        )
        new_pairs = movements.not_yet_stored(
            pairs, time_ranges.read(warehouse, "bike_movement")
        )
        new_pairs = new_pairs.join(
            loaded_snapshots, "end_snapshot_id", "left_anti"
        ).select(pairs.columns)
        stations = movements.get_known_stations(
            Warehouse(warehouse.spark, data_dir).read("places")
        )
        new_movements = movements.add_storage_columns(
            movements.classify(new_pairs, stations), is_backfilled=False
        )
        warehouse.commit(append={"bike_movement": new_movements}, receipt=receipt)

    pairs = pairing.pair_moved_sightings(
        sightings, _stream_initial_status(sightings.sparkSession, output)
    )
    return start_loading(pairs, output, _MOVEMENT_JOB, process_batch, every_s)


def read_movement_state(spark: SparkSession, output: str) -> DataFrame:
    """Read each bike's last status from the state store of `start_movements`."""
    return pairing.read_checkpoint_state(
        spark, get_checkpoint_path(output, _MOVEMENT_JOB)
    )


def start_gaps(
    snapshots: DataFrame,
    output: str,
    settings: LoadSettings = LoadSettings(),
    every_s: float | None = None,
) -> StreamingQuery:
    """Append feed gaps as snapshots arrive in `snapshot_id` order."""

    def process_batch(warehouse: Warehouse, batch: DataFrame, receipt: str) -> None:
        last_seen = state.feed_last_seen(warehouse)
        warehouse.commit(
            append={
                "snapshot_gaps": gaps.find_arrival_gaps(
                    last_seen, batch, settings.poll_interval_s
                ).drop("snapshot_id")
            },
            replace={"feed_last_seen": gaps.get_last_seen(last_seen, batch)},
            receipt=receipt,
        )

    return start_loading(
        snapshots.select("snapshot_id", "domain", "fetched_at"),
        output,
        "gaps",
        process_batch,
        every_s,
    )


def stream_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the landed polls into the existing tables and return ingestion metrics per network."""
    warehouse, polls = _stream_polls(spark, data_dir, output)
    events = _read_poll_events(warehouse, polls).select(
        "domain", "reject_reason", "gap_start"
    )
    totals = {
        "city_rows": "cities",
        "station_rows": "places",
        "sightings": "bikes",
        "movements": "movements",
    }
    return summarize(
        stack(build_poll_report(warehouse, polls), events),
        ["domain"],
        "count(snapshot_id) AS accepted",
        "count(reject_reason) AS rejected",
        *(f"coalesce(sum({column}), 0) AS {alias}" for alias, column in totals.items()),
        "count(gap_start) AS gaps",
        "max(fetched_at) AS last_fetched_at",
    )


def stream_load_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the landed polls into the existing tables and return their summary, failure and gap events."""
    return _read_poll_events(*_stream_polls(spark, data_dir, output))


def stream_all_feeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream polls and metadata feeds into the existing tables and return the zones and vehicle types."""
    source = Warehouse(spark, data_dir)
    order_columns = {"live_polls": "snapshot_id", "meta_feeds": "fetch_id"}
    warehouse = replay(
        source,
        order_columns,
        start_all_feeds,
        Warehouse.for_writing(spark, output, source).root,
    )
    bike_counts = summarize(
        warehouse.read("bikes"),
        ["bike_type_id AS vehicle_type_id"],
        "count(*) AS bikes",
    )
    zones = warehouse.read("zones").selectExpr(
        "'zone' AS kind",
        "zone_id AS entry_id",
        "name",
        "zone_type AS category",
        "vertices",
    )
    vehicle_types = warehouse.read("vehicle_types").join(
        bike_counts, "vehicle_type_id", "left"
    )
    vehicle_types = vehicle_types.selectExpr(
        "'vehicle_type' AS kind",
        "vehicle_type_id AS entry_id",
        "name",
        "form_factor AS category",
        "max_range_meters",
        "coalesce(bikes, 0) AS bikes",
    )
    return stack(zones, vehicle_types)


def stream_movements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the sighting history as a stream and return the detected movements."""
    job = partial(start_movements, data_dir=data_dir)
    warehouse = replay(
        Warehouse(spark, data_dir), {"bike_status": "snapshot_id"}, job, output
    )
    return movements.drop_storage_columns(warehouse.read("bike_movement"))


def stream_gaps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the snapshots as a stream and return the detected gaps."""
    return replay(
        Warehouse(spark, data_dir), {"snapshots": "snapshot_id"}, start_gaps, output
    ).read("snapshot_gaps")


def _stage_documents(batch: DataFrame) -> DataFrame:
    """Materialize a mixed batch's metadata documents in evenly sized files, to avoid decoding its polls on each read."""
    documents = batch.filter("is_poll IS NULL").select(
        TABLES["meta_feeds"].schema.names
    )
    repartitioned = documents.repartition(
        batch.sparkSession.sparkContext.defaultParallelism, "fetch_id"
    )
    return coalesce_small_files(materialize(repartitioned), _DOCUMENT_BYTES_PER_TASK)


def _stream_initial_status(spark: SparkSession, output: str) -> DataFrame:
    """Stream the initial state: a copy of each bike's last status in the output, saved on the job's first run."""
    warehouse = Warehouse.for_writing(spark, output)
    inbox = get_checkpoint_path(output, f"{_MOVEMENT_JOB}_start")
    staging = TempFolder(spark, inbox.rpartition("/")[0])
    if not staging.exists(inbox):
        state.last_status(warehouse).write.parquet(staging.location)
        staging.hand_over(inbox)
    return read_inbox(spark, inbox, "bike_last_status")


def _stream_polls(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[Warehouse, DataFrame]:
    source = Warehouse(spark, data_dir)
    output = Warehouse.for_writing(spark, output, source).root
    return replay(
        source, {"live_polls": "snapshot_id"}, start_ingest, output
    ), source.read("live_polls")


def _read_poll_events(warehouse: Warehouse, polls: DataFrame) -> DataFrame:
    events = warehouse.read("load_events", state.get_time_range(polls))
    return events.join(polls.select(POLL_KEY).distinct(), POLL_KEY, "left_semi").select(
        events.columns
    )
