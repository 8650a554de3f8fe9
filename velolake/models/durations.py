"""Trip duration prediction from features that do not depend on the end time."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from velolake.functions.numbers import grid_cell
from velolake.functions.times import hour_of_day, timestamp_literal, is_weekend
from velolake.operators.frames import summarize
from velolake.operators.joins import lookup
from velolake.settings import MIN_DISTANCE_M, POLL_INTERVAL_S
from velolake.sources.scratch import materialize

# Movements above these limits are position faults or absences, not rides.
MAX_DISTANCE_M = 30_000
MAX_DURATION_S = 7200

_NOMINAL_SPEED_MS = 3
_AREA_DEGREES = 0.1
_PRIOR_RIDES = 50
_NUMERIC_FEATURES = ["length", "length_sq"]
_CATEGORICAL_FEATURES = ["bike_type_id", "time_slot", "ends"]


def predict_durations(
    movements: DataFrame, bikes: DataFrame, split_time: datetime
) -> DataFrame:
    """Train on rides that started before `split_time` and predict durations for the rest.

    The target is the log ratio of actual to nominal duration. The model is a ridge regression on
    distance, time slot, endpoint types and bike type, plus a regularized offset per start area.
    The log scale limits the influence of very slow rides and keeps predictions near the median.
    """
    rides = movements.filter(
        f"distance_m BETWEEN {MIN_DISTANCE_M} AND {MAX_DISTANCE_M} AND duration_seconds BETWEEN 1 AND {MAX_DURATION_S}"
    )
    nominal_duration = f"({POLL_INTERVAL_S} + distance_m / {_NOMINAL_SPEED_MS})"
    features_df = rides.selectExpr(
        "movement_id",
        "duration_seconds",
        "bike_number",
        f"start_fetched_at < {timestamp_literal(split_time)} AS is_past",
        f"{nominal_duration} AS nominal",
        f"ln(duration_seconds / {nominal_duration}) AS label",
        "ln(distance_m / 1000) AS length",
        "pow(ln(distance_m / 1000), 2) AS length_sq",
        f"concat({is_weekend('start_fetched_at')}, '/', {hour_of_day('start_fetched_at')} div 2) AS time_slot",
        "concat(start_place_uid IS NULL, '/', end_place_uid IS NULL) AS ends",
        f"xxhash64({grid_cell('start_lat', _AREA_DEGREES)}, {grid_cell('start_lng', _AREA_DEGREES)}) AS area",
    )
    features_df = materialize(
        lookup(
            features_df, bikes.select("bike_number", "bike_type_id"), ["bike_number"]
        ).drop("bike_number")
    )
    train_df = features_df.filter("is_past")
    test_df = features_df.filter("NOT is_past")
    if not train_df.selectExpr("min(label) < max(label)").first()[0]:
        return test_df.selectExpr(
            "movement_id", "duration_seconds", "nominal AS predicted_seconds"
        )

    stages = [
        FeatureHasher(
            inputCols=_CATEGORICAL_FEATURES, outputCol="categories", numFeatures=512
        ),
        VectorAssembler(
            inputCols=[*_NUMERIC_FEATURES, "categories"], outputCol="features"
        ),
        LinearRegression(solver="normal", regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    area_offsets = summarize(
        model.transform(train_df),
        ["area"],
        f"sum(label - prediction) / (count(*) + {_PRIOR_RIDES}) AS area_offset",
    )
    return model.transform(lookup(test_df, area_offsets, ["area"])).selectExpr(
        "movement_id",
        "duration_seconds",
        "nominal * exp(least(greatest(prediction + coalesce(area_offset, 0), -5), 5)) AS predicted_seconds",
    )
