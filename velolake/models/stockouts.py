"""Stockout risk: the probability that a station with available bikes runs out within a 15-minute window."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from velolake.functions.times import (
    MINUTE,
    hour_of_day,
    timestamp_literal,
    period_start,
)
from velolake.operators.frames import summarize
from velolake.operators.joins import lookup
from velolake.operators.places import filter_station_aggregates
from velolake.sources.scratch import materialize

_QUARTER_HOUR_S = 15 * MINUTE
_PRIOR_EXAMPLES = 10
_EXAMPLE_COLUMNS = ["place_uid", "quarter_start", "available", "ran_empty"]


def predict_risk(
    place_status: DataFrame, places: DataFrame, split_time: datetime
) -> DataFrame:
    """Train a logistic regression on the 15-minute windows before `split_time` and predict `risk` for the rest.

    Stockouts are rare, so station and hour features use a more frequent proxy: the rate of any drop
    in stock. Each training example is excluded from its own station's rate (leave-one-out encoding).
    """
    examples = materialize(
        _build_examples(place_status, places).selectExpr(
            "*", f"quarter_start < {timestamp_literal(split_time)} AS is_past"
        )
    )
    history = examples.filter("is_past")
    stockout_rate, drop_rate = history.selectExpr(
        "coalesce(avg(int(ran_empty)), 0)", "avg(fell)"
    ).first()
    if stockout_rate in (0, 1):
        return examples.filter("NOT is_past").selectExpr(
            *_EXAMPLE_COLUMNS, f"{stockout_rate}D AS risk"
        )

    def smoothed_log_rate(drops: str, total: str) -> str:
        return f"ln((coalesce({drops}, 0) + {_PRIOR_EXAMPLES * drop_rate}D) / (coalesce({total}, 0) + {_PRIOR_EXAMPLES}))"

    features = {
        "scarcity": "1 / available",
        "stock": "ln(available)",
        "station_churn": smoothed_log_rate(
            "station_falls - if(is_past, fell, 0)", "station_cases - int(is_past)"
        ),
        "hour_churn": smoothed_log_rate(
            "hour_falls - if(is_past, fell, 0)", "hour_cases - int(is_past)"
        ),
    }
    by_station = summarize(
        history,
        ["place_uid"],
        "sum(fell) AS station_falls",
        "count(*) AS station_cases",
    )
    # Safe to broadcast: at most 24 rows.
    by_hour = broadcast(
        summarize(
            history,
            ["hour_of_day"],
            "sum(fell) AS hour_falls",
            "count(*) AS hour_cases",
        )
    )
    features_df = (
        lookup(examples, by_station, ["place_uid"])
        .join(by_hour, "hour_of_day", "left")
        .selectExpr(
            *_EXAMPLE_COLUMNS,
            "is_past",
            "double(ran_empty) AS label",
            *(f"{expr} AS {name}" for name, expr in features.items()),
        )
    )
    train_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(features_df.filter("is_past"))
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(train_df)
    # Inline the coefficients: the fitted model references the session, which cannot always be serialized for a task.
    log_odds = " + ".join(
        f"{float(weight)!r}D * {name}"
        for name, weight in zip(features, model.coefficients)
    )
    risk = f"1 / (1 + exp(-({model.intercept!r}D + {log_odds}))) AS risk"
    return features_df.filter("NOT is_past").selectExpr(*_EXAMPLE_COLUMNS, risk)


def _build_examples(place_status: DataFrame, places: DataFrame) -> DataFrame:
    """Build an example per station and 15-minute window that has at least two polls and starts with a rentable bike."""
    windows = summarize(
        place_status.filter("bikes_available_to_rent IS NOT NULL"),
        [
            "place_uid",
            f"{period_start('fetched_at', _QUARTER_HOUR_S)} AS quarter_start",
        ],
        "count(*) AS polls",
        "min_by(bikes_available_to_rent, struct(fetched_at, snapshot_id)) AS available",
        "bool_or(bikes_available_to_rent = 0) AS ran_empty",
        "min(bikes_available_to_rent) AS lowest",
    )
    return filter_station_aggregates(
        windows.filter("polls >= 2 AND available > 0"), places
    ).selectExpr(
        *_EXAMPLE_COLUMNS,
        "int(lowest < available) AS fell",
        f"{hour_of_day('quarter_start')} AS hour_of_day",
    )
