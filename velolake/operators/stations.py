"""Supply and demand at official stations."""

from pyspark.sql import DataFrame

from velolake.functions.documents import integer_entries
from velolake.functions.expressions import once
from velolake.functions.geodesy import distance_m
from velolake.functions.times import DAY, HOUR, period_index, period_start
from velolake.operators.frames import summarize
from velolake.operators.gaps import is_gap
from velolake.operators.movements import filter_valid_movements
from velolake.operators.places import filter_station_facts, filter_station_aggregates
from velolake.operators.sequences import Timeline
from velolake.settings import POLL_INTERVAL_S


def changes(polled_stations: DataFrame) -> DataFrame:
    """Return the polls in which a station's position, name, city or rack count changed since its previous poll.

    The place table keeps only the latest values. Relocating a station also moves its bikes, so these
    changes explain some movements that were not rides.
    """
    tracked_columns = ("name", "city_uid", "bike_racks", "lat", "lng")
    history = polled_stations.selectExpr(
        "place_uid",
        "version.document_id AS snapshot_id",
        "version.fetched_at",
        *tracked_columns,
    )
    has_changed = " OR ".join(
        f"NOT earlier.{name} <=> later.{name}" for name in tracked_columns
    )
    pairs = Timeline.by_poll_time("place_uid").pairs(history.distinct(), has_changed)
    return pairs.selectExpr(
        "place_uid",
        "later.snapshot_id",
        "later.fetched_at",
        f"{distance_m('earlier.lat', 'earlier.lng', 'later.lat', 'later.lng')} AS moved_m",
        *(
            f"{row}.{name} AS {prefix}_{name}"
            for name in tracked_columns
            for row, prefix in (("earlier", "old"), ("later", "new"))
        ),
    )


def find_stockouts(
    place_status: DataFrame, places: DataFrame, interval_s: int = POLL_INTERVAL_S
) -> DataFrame:
    """Return the periods in which a station had no bikes to rent. A feed gap ends a period, as stock is unknown."""
    stock = place_status.selectExpr(
        "place_uid", "snapshot_id", "fetched_at", "bikes_available_to_rent AS available"
    )
    after_gap = is_gap("earlier.fetched_at", "later.fetched_at", interval_s)
    before_gap = is_gap("last.fetched_at", "next.fetched_at", interval_s)
    starts_new_run = f"(earlier.available = 0) <> (later.available = 0) OR {after_gap}"
    runs = Timeline.by_poll_time("place_uid").runs(
        stock.filter("available IS NOT NULL"), starts_new_run
    )
    return filter_station_facts(
        runs.filter("first.available = 0"), places, costly=True
    ).selectExpr(
        "place_uid",
        "first.snapshot_id AS first_snapshot_id",
        "first.fetched_at AS started_at",
        "last.fetched_at AS ended_at",
        "length AS polls",
        f"coalesce(next.available > 0 AND NOT {before_gap}, false) AS refilled",
    )


def compute_supply_by_type(place_status: DataFrame, places: DataFrame) -> DataFrame:
    """Compute supply per station and bike type. Each distinct `bike_types` value is parsed once per station."""
    mix_counts = summarize(
        place_status.filter("bike_types IS NOT NULL"),
        ["place_uid", "bike_types"],
        "count(*) AS n",
    )
    # Append a null-key sentinel to every array of entries, so that its group counts all of the station's polls.
    sentinel_entry = "named_struct('key', string(NULL), 'value', 0)"
    entries = (
        filter_station_aggregates(mix_counts, places)
        .selectExpr("place_uid", "n", f"{once(integer_entries('bike_types'))} AS mix")
        .selectExpr(
            "place_uid",
            "n",
            f"inline(array_append(filter(mix, entry -> entry.value > 0), {sentinel_entry}))",
        )
    )
    per_type = summarize(
        entries,
        ["place_uid", "key AS bike_type_id"],
        "sum(n) AS polls_present",
        "max(value) AS max_bikes",
        "sum(n * value) AS total",
    )
    return (
        per_type.selectExpr(
            "*", "max(polls_present) OVER (PARTITION BY place_uid) AS polls"
        )
        .filter("bike_type_id IS NOT NULL")
        .selectExpr(
            "place_uid",
            "bike_type_id",
            "polls",
            "polls_present",
            "max_bikes",
            "total / polls AS avg_bikes",
        )
    )


def compute_daily_imbalance(movements: DataFrame, places: DataFrame) -> DataFrame:
    """Compute each station's daily flows, and the bikes and free racks it needed at midnight to serve them.

    The running balance is computed within each hour, then the hourly minima and maxima are rolled up by day.
    """
    events = filter_valid_movements(movements).selectExpr(
        "stack(2, start_place_uid, start_fetched_at, -1, end_place_uid, end_fetched_at, 1) AS (place_uid, time, change)"
    )
    per_timestamp = summarize(
        events.filter("place_uid IS NOT NULL"),
        ["place_uid", "time"],
        "count_if(change > 0) AS arrivals",
        "sum(change) AS net",
    )
    balances = per_timestamp.selectExpr(
        "*", f"{period_index('time', HOUR)} AS hour"
    ).selectExpr(
        "*", "sum(net) OVER (PARTITION BY place_uid, hour ORDER BY time) AS balance"
    )
    per_hour = summarize(
        balances,
        ["place_uid", "hour", f"{period_start('time', DAY)} AS day_start"],
        "sum(arrivals) AS arrivals",
        "sum(net) AS net",
        "min(balance) AS low",
        "max(balance) AS high",
    ).selectExpr(
        "*",
        "sum(net) OVER (PARTITION BY place_uid, day_start ORDER BY hour) - net AS opening",
    )
    per_day = summarize(
        per_hour,
        ["place_uid", "day_start"],
        "sum(arrivals - net) AS departures",
        "sum(arrivals) AS arrivals",
        "sum(net) AS net",
        "greatest(-min(opening + low), 0) AS bikes_needed",
        "greatest(max(opening + high), 0) AS racks_needed",
    )
    return filter_station_aggregates(per_day, places)
