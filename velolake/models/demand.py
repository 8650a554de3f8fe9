"""A weekly demand forecast for each city."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from velolake.functions.times import (
    HOUR,
    hour_of_day,
    timestamp_literal,
    is_weekend,
    period_index,
)
from velolake.operators.frames import summarize
from velolake.operators.joins import lookup
from velolake.operators.movements import filter_valid_movements
from velolake.operators.places import stations
from velolake.sources.scratch import materialize

WEEK_HOURS = 168

# Exponential decay factor: the weight of each week of history relative to the following week.
_WEEKLY_DECAY = 0.85
# A city needs about this many departures in a slot before its own pattern outweighs the global prior.
_PRIOR_DEPARTURES = 100


def forecast_week(
    movements: DataFrame, places: DataFrame, split_time: datetime
) -> DataFrame:
    """Return forecast and actual hourly departures per city for the 168 hours from the hour-aligned `split_time`.

    The week has 48 slots: 24 weekday hours and 24 weekend hours. A city's total is distributed over
    them using the global profile, then adjusted by the city's own counts, weighted by sample size
    (a gamma-Poisson posterior mean). Only departures before `split_time` are used for training.
    """
    first_hour = period_index(timestamp_literal(split_time), HOUR)
    hour_start = f"timestamp_seconds(({first_hour} + hour) * {HOUR})"
    slot_exprs = [
        f"{is_weekend(hour_start)} AS weekend",
        f"{hour_of_day(hour_start)} AS hour_of_day",
    ]

    starts = filter_valid_movements(movements).selectExpr(
        "movement_id", "start_place_uid AS place_uid", "start_fetched_at"
    )
    departures = lookup(
        starts,
        stations(places).select("place_uid", "city_uid").dropna(),
        ["place_uid"],
        "inner",
    )
    hourly = materialize(
        summarize(
            departures,
            [
                "city_uid",
                f"{period_index('start_fetched_at', HOUR)} - {first_hour} AS hour",
            ],
            "count(*) AS actual",
        )
    )

    history = hourly.filter("hour < 0").selectExpr(
        "*",
        *slot_exprs,
        f"pow({_WEEKLY_DECAY}D, (-1 - hour) div {WEEK_HOURS}) AS weight",
    )
    effective_weeks = history.selectExpr(
        f"(1 - {_WEEKLY_DECAY}D * min(weight)) / (1 - {_WEEKLY_DECAY}D)"
    ).scalar()
    weighted_total = history.selectExpr("sum(weight * actual)").scalar()
    by_city = summarize(history, ["city_uid"], "sum(weight * actual) AS in_city")
    # Safe to broadcast: at most 48 rows.
    by_slot = broadcast(
        summarize(
            history, ["weekend", "hour_of_day"], "sum(weight * actual) AS in_slot"
        )
    )
    by_city_slot = summarize(
        history,
        ["city_uid", "weekend", "hour_of_day"],
        "sum(weight * actual) AS observed",
    )

    correction = f"(observed + {_PRIOR_DEPARTURES}) / (expected + {_PRIOR_DEPARTURES})"
    return (
        by_city.selectExpr("*", f"explode(sequence(0L, {WEEK_HOURS - 1}L)) AS hour")
        .selectExpr("*", *slot_exprs)
        .join(by_slot, ["weekend", "hour_of_day"], "left")
        .join(by_city_slot, ["city_uid", "weekend", "hour_of_day"], "left")
        .join(hourly.filter("hour >= 0"), ["city_uid", "hour"], "left")
        .fillna(0, ["in_slot", "observed", "actual"])
        .withColumns(
            {
                "expected": expr("in_city * in_slot") / weighted_total,
                "weeks": effective_weeks,
            }
        )
        .selectExpr(
            "city_uid",
            f"{hour_start} AS hour_start",
            "actual",
            f"expected * {correction} / (weeks * if(weekend, 2, 5)) AS forecast",
        )
    )
