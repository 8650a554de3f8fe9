"""Ingest landed polls into the snapshot, status history, dimension, gap and movement tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from velolake.operators import fleet, gaps, merges
from velolake.operators.frames import stack, summarize
from velolake.plans import activity, state, tracking
from velolake.plans.feeds import read_landed_polls
from velolake.plans.state import POLL_KEY
from velolake.session import run_concurrently, shared
from velolake.settings import LoadSettings
from velolake.sources import polls
from velolake.sources.buckets import Upsert
from velolake.sources.scratch import materialize, scratch_scope
from velolake.sources.warehouse import Rows, Warehouse

log = logging.getLogger(__name__)

_TYPES_RECEIPT = "stored-types-registered"
_REJECTION_MESSAGE = "Rejected %d polls; see rejected_polls"
_LOGGED_TOTALS = (
    "count_if(event = 'ingest_success') AS loaded",
    "count(reject_reason) AS rejected",
    "count(gap_start) AS gaps",
    "max(struct(gap_seconds, domain)).gap_seconds AS longest_gap",
    "max(struct(gap_seconds, domain)).domain AS longest_gap_domain",
    *(
        f"coalesce(sum({name}), 0) AS {name}"
        for name in ("cities", "places", "bikes", "movements", "missing_count")
    ),
)


def load_polls(
    warehouse: Warehouse, landed_df: DataFrame, settings: LoadSettings = LoadSettings()
) -> None:
    """Load new polls as if processed sequentially in `snapshot_id` order, and log a summary.

    All tables are updated in one commit and previously loaded polls are skipped, so it is safe to retry after any
    failure. Invalid polls are quarantined in full in `rejected_polls`. `load_events` records every poll and gap.
    If there are no valid polls, such as during a feed outage, no other table is written. For bikes, places and
    last status, only the buckets of the polled networks are rewritten.
    """
    with scratch_scope():
        batch = state.LandedBatch(warehouse, landed_df)
        # Parse the JSON once. Each table then reads only the nested columns it needs from the staged result.
        parsed_df, initial_status = state.stage_load(
            warehouse, polls.parse_polls(batch.dealt_out())
        )
        tracker = tracking.MovementTracker(warehouse, batch, parsed_df, initial_status)
        if not tracker.homes:
            _quarantine(warehouse, polls.get_rejected_polls(parsed_df))
            return
        bikes_upsert = Upsert(
            warehouse,
            "bikes",
            polls.bike_rows(parsed_df, tracker.bucket),
            tracker.homes,
        )
        snapshots_df = polls.extract_snapshots(parsed_df, settings.store_raw_json)
        last_seen_df = state.feed_last_seen(warehouse)
        get_new_gaps = shared(
            lambda: materialize(
                gaps.find_arrival_gaps(
                    last_seen_df, snapshots_df, settings.poll_interval_s
                )
            )
        )
        get_movements = shared(lambda: materialize(tracker.movements(settings)))
        get_events = shared(
            lambda: _build_load_events(parsed_df, get_movements(), get_new_gaps())
        )
        is_initial_load = not warehouse.has_receipt(_TYPES_RECEIPT)

        commit = partial(
            warehouse.commit,
            append={
                "bike_movement": get_movements,
                "snapshot_gaps": lambda: get_new_gaps().drop("snapshot_id"),
                "load_events": get_events,
                "snapshots": snapshots_df,
                "bike_status": lambda: tracker.sightings.drop("bucket"),
                "place_status": lambda: polls.extract_station_status(parsed_df),
                "city_status": lambda: polls.city_status_rows(parsed_df),
                "rejected_polls": lambda: polls.get_rejected_polls(parsed_df),
                "vehicle_types": lambda: _find_new_vehicle_types(
                    warehouse, bikes_upsert.updates, is_initial_load
                ),
            },
            replace=_build_small_tables(
                warehouse, parsed_df, gaps.get_last_seen(last_seen_df, snapshots_df)
            ),
            replace_periods={
                "bikes": partial(bikes_upsert.merged, merges.merge_bikes),
                **tracker.buckets(),
                **activity.build_index_updates(
                    warehouse, tracker.sightings, tracker.homes
                ),
            },
            receipt=_TYPES_RECEIPT if is_initial_load else None,
        )
        tasks = {
            "commit": commit,
            "totals": lambda: get_events().selectExpr(*_LOGGED_TOTALS).first().asDict(),
        }
        _log_totals(run_concurrently(warehouse.spark, tasks)["totals"])


def ingest_polls(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: LoadSettings = LoadSettings(),
) -> DataFrame:
    """Load all landed polls in one batch and return the stored row counts for each loaded poll."""
    data = Warehouse(spark, data_dir)
    warehouse = Warehouse.for_writing(spark, output, data)
    load_polls(warehouse, data.read("live_polls"), settings)
    return build_poll_report(warehouse, data.read("live_polls"))


def build_poll_report(warehouse: Warehouse, landed_df: DataFrame) -> DataFrame:
    """Count the cities, stations, bikes and detected movements for each landed poll stored in the warehouse."""
    time_range = state.get_time_range(landed_df)
    tables_to_count = {
        "cities": warehouse.read("city_status", time_range),
        "places": warehouse.read("place_status", time_range),
        "bikes": warehouse.read("bike_status", time_range),
        "movements": tracking.read_non_backfilled_movements(
            warehouse, time_range
        ).selectExpr(*(f"end_{name} AS {name}" for name in POLL_KEY)),
    }
    # One late-arriving poll can widen the time range to much of the history, so also prune by snapshot ID range.
    min_id, max_id = landed_df.selectExpr(
        "min(snapshot_id)", "max(snapshot_id)"
    ).first()
    records_df = stack(
        *(
            df.selectExpr(*POLL_KEY, f"true AS {name}")
            for name, df in tables_to_count.items()
        )
    )
    combined_df = stack(
        warehouse.read("snapshots", time_range).select(*POLL_KEY, "domain"),
        landed_df.selectExpr(*POLL_KEY, "true AS is_landed"),
        # Pre-aggregate the counts, since max(domain) would force a sort-based aggregation over all records.
        summarize(
            records_df,
            POLL_KEY,
            *(f"count({name}) AS {name}" for name in tables_to_count),
        ),
    )
    combined_df = combined_df.filter(
        combined_df["snapshot_id"].between(min_id, max_id)
        | combined_df["snapshot_id"].isNull()
    )
    count_exprs = (f"coalesce(sum({name}), 0) AS {name}" for name in tables_to_count)
    report_df = summarize(
        combined_df,
        POLL_KEY,
        "max(domain) AS domain",
        "max(is_landed) AS is_landed",
        *count_exprs,
    )
    return report_df.filter("is_landed AND domain IS NOT NULL").select(
        "snapshot_id", "domain", "fetched_at", *tables_to_count
    )


def feed_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid landed polls and return all rejected polls with their rejection reasons."""
    data = Warehouse(spark, data_dir)
    warehouse = Warehouse.for_writing(spark, output, data)
    with scratch_scope():
        rejected_df = polls.get_rejected_polls(read_landed_polls(data)).dropDuplicates(
            POLL_KEY
        )
        _quarantine(
            warehouse,
            materialize(
                rejected_df.join(
                    warehouse.read("rejected_polls"), POLL_KEY, "left_anti"
                )
            ),
        )
    return warehouse.read("rejected_polls").drop("payload")


def _quarantine(warehouse: Warehouse, rejected_df: DataFrame) -> None:
    if rejected_count := rejected_df.count():
        warehouse.commit(
            append={
                "rejected_polls": rejected_df,
                "load_events": _failures(rejected_df),
            }
        )
        log.error(_REJECTION_MESSAGE, rejected_count)


def _build_small_tables(
    warehouse: Warehouse, parsed_df: DataFrame, last_seen_df: DataFrame
) -> dict[str, Rows]:
    """Build the tables that hold only one or two rows per network or city and are fully overwritten."""
    return {
        "cities": lambda: merges.merge_rows(
            warehouse.read("cities"), polls.city_rows(parsed_df), "city_uid"
        ),
        "countries": lambda: merges.merge_rows(
            warehouse.read("countries"), polls.extract_countries(parsed_df), "domain"
        ),
        "feed_last_seen": last_seen_df,
        "latest_polls": lambda: fleet.latest_polls(
            state.latest_polls(warehouse), polls.extract_status_listings(parsed_df)
        ),
    }


def _find_new_vehicle_types(
    warehouse: Warehouse, polled_bikes_df: DataFrame, is_initial_load: bool
) -> DataFrame | None:
    """Return unregistered vehicle types of the polled bikes, or None. The initial load also checks all stored bikes."""
    stored_bikes_df = (
        warehouse.read("bikes")
        if is_initial_load
        else warehouse.read_periods("bikes", lambda _: False)
    )
    used_types_df = merges.get_types_in_use(stored_bikes_df, polled_bikes_df)
    missing_types_df = materialize(
        merges.find_missing_types(warehouse.read("vehicle_types"), used_types_df)
    )
    return None if missing_types_df.isEmpty() else missing_types_df


def _failures(rejected_df: DataFrame) -> DataFrame:
    return rejected_df.selectExpr(
        *POLL_KEY,
        "domain",
        "'ingest_failed' AS event",
        "'error' AS level",
        "reject_reason",
    )


def _build_load_events(
    parsed_df: DataFrame, movements_df: DataFrame, new_gaps_df: DataFrame
) -> DataFrame:
    movement_counts_df = summarize(
        movements_df, ["end_snapshot_id AS snapshot_id"], "count(*) AS movements"
    )
    success_events_df = (
        polls.summarize_polls(polls.filter_accepted_polls(parsed_df))
        .join(movement_counts_df, "snapshot_id", "left")
        .selectExpr(
            *POLL_KEY,
            "domain",
            "'ingest_success' AS event",
            "'info' AS level",
            "bigint(cities)",
            "bigint(stations) AS places",
            "bigint(bikes)",
            "coalesce(movements, 0) AS movements",
        )
    )
    gap_events_df = new_gaps_df.selectExpr(
        "* EXCEPT (gap_end, expected_interval_s)",
        "gap_end AS fetched_at",
        "'snapshot_gap' AS event",
        "'warn' AS level",
    )
    return stack(
        success_events_df, _failures(polls.get_rejected_polls(parsed_df)), gap_events_df
    )


def _log_totals(totals: dict) -> None:
    log.info(
        "Loaded %(loaded)d polls: %(cities)d city rows, %(places)d station rows, %(bikes)d sightings,"
        " %(movements)d movements",
        totals,
    )
    if totals["rejected"]:
        log.error(_REJECTION_MESSAGE, totals["rejected"])
    if totals["gaps"]:
        log.warning(
            "Found %(gaps)d feed gaps with %(missing_count)d polls missing; the longest is %(longest_gap)d s"
            " in %(longest_gap_domain)s",
            totals,
        )
