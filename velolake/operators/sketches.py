"""Approximate aggregations using bounded-size sketches, which are merged before and after the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from velolake.functions.times import DAY, hour_of_day, period_start, utc_date
from velolake.operators.frames import stack, summarize
from velolake.operators.movements import filter_valid_movements
from velolake.operators.places import filter_station_aggregates

# 2^14 HyperLogLog registers: 8 kB at most, with a standard error of 0.8 percent.
_HLL_PRECISION = 14
# Gives a relative rank error of at most 1/1000.
_QUANTILE_ACCURACY = 1000
# With 256 counters, the count error is under 1 percent of the station's departures.
_DESTINATION_COUNTERS = 256
_DESTINATION_ERROR = 0.01


def build_daily_bike_sketches(sightings: DataFrame, places: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the bikes seen per station and day."""
    # Hash the bike number first because the sketch would ignore empty strings.
    daily_sketches = summarize(
        sightings.filter("place_uid IS NOT NULL"),
        ["place_uid", f"{period_start('fetched_at', DAY)} AS day_start"],
        "count(*) AS sightings",
        f"hll_sketch_agg(xxhash64(bike_number), {_HLL_PRECISION}) AS bikes",
    )
    return filter_station_aggregates(daily_sketches, places)


def estimate_distinct_bikes(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct bike count per station for each day and for all time (period key `all`)."""
    daily = sketches.selectExpr(
        "place_uid",
        f"string({utc_date('day_start')}) AS period_key",
        "sightings",
        "bikes",
    )
    all_time = summarize(
        sketches,
        ["place_uid"],
        "'all' AS period_key",
        "sum(sightings) AS sightings",
        "hll_union_agg(bikes) AS bikes",
    )
    return stack(daily, all_time).selectExpr(
        "* EXCEPT (bikes)", "hll_sketch_estimate(bikes) AS approx_bikes"
    )


def compute_trip_quantiles(movements: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of trip distance and duration per day."""
    measures = filter_valid_movements(movements).selectExpr(
        f"{period_start('end_fetched_at', DAY)} AS day_start",
        "stack(2, 'distance_m', distance_m, 'duration_seconds', duration_seconds) AS (measure, value)",
    )
    return _compute_quantiles(
        measures, ["day_start", "measure"], "value", "trips", (50, 90, 99)
    )


def compute_availability_quantiles(
    place_status: DataFrame, places: DataFrame
) -> DataFrame:
    """Compute the approximate p10, p50 and p90 of available bikes per station and hour of day."""
    group_by = ["place_uid", f"{hour_of_day('fetched_at')} AS hour_of_day"]
    return filter_station_aggregates(
        _compute_quantiles(
            place_status, group_by, "bikes_available_to_rent", "polls", (10, 50, 90)
        ),
        places,
    )


def find_frequent_destinations(trips: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Find the destinations that account for at least `min_share` of a station's departures.

    There are no false negatives, but destinations up to two percentage points below the threshold may be included.
    """
    threshold = min_share - _DESTINATION_ERROR
    top_destinations = summarize(
        trips,
        ["start_place_uid"],
        "count(*) AS departures",
        f"approx_top_k(end_place_uid, {_DESTINATION_COUNTERS}, {_DESTINATION_COUNTERS}) AS destinations",
    )
    return (
        top_destinations.selectExpr(
            "start_place_uid", "departures", "inline(destinations)"
        )
        .filter(f"count >= {threshold}D * departures")
        .selectExpr(
            "start_place_uid",
            "item AS end_place_uid",
            "departures",
            "count AS approx_trips",
        )
    )


def _compute_quantiles(
    rows: DataFrame,
    group_by: list[str],
    value_col: str,
    count_alias: str,
    percentiles: Sequence[int],
) -> DataFrame:
    probabilities = ", ".join(str(percentile / 100) for percentile in percentiles)
    quantiles_expr = (
        f"percentile_approx({value_col}, array({probabilities}), {_QUANTILE_ACCURACY})"
    )
    quantile_columns = (
        f"{quantiles_expr}[{index}] AS p{percentile}"
        for index, percentile in enumerate(percentiles)
    )
    return summarize(
        rows.filter(f"{value_col} IS NOT NULL"),
        group_by,
        f"count(*) AS {count_alias}",
        *quantile_columns,
    )
