"""Station clustering by time-of-day arrival profile."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from velolake.functions.times import hour_of_day
from velolake.operators.frames import summarize
from velolake.operators.movements import filter_valid_movements
from velolake.operators.places import filter_station_aggregates
from velolake.session import run_concurrently
from velolake.sources.scratch import materialize

_SHARE_START_HOURS = {f"share_{hour:02}": hour for hour in (0, 6, 12, 18)}
_RESTARTS = 3


def cluster_stations(
    movements: DataFrame,
    places: DataFrame,
    num_clusters: int = 3,
    min_arrivals: int = 20,
) -> DataFrame:
    """Return the arrival shares per six-hour period and k-means cluster of each station with at least `min_arrivals`.

    k-means can converge to a poor local optimum, so it is run with several seeds and the lowest-cost model is kept.
    """
    hour = hour_of_day("end_fetched_at")
    share_exprs = (
        f"count_if({hour} BETWEEN {start} AND {start + 5}) / count(*) AS {name}"
        for name, start in _SHARE_START_HOURS.items()
    )
    profiles = summarize(
        filter_valid_movements(movements),
        ["end_place_uid AS place_uid"],
        "count(*) AS arrivals",
        *share_exprs,
    )
    profiles = materialize(
        filter_station_aggregates(
            profiles.filter(f"arrivals >= {min_arrivals}"), places
        )
    )
    if len(profiles.select(*_SHARE_START_HOURS).distinct().take(2)) < 2:
        return profiles.selectExpr("*", "0 AS cluster_id")

    features_df = VectorAssembler(
        inputCols=list(_SHARE_START_HOURS), outputCol="features"
    ).transform(profiles)
    kmeans = partial(
        KMeans, k=num_clusters, maxIter=200, tol=1e-6, predictionCol="cluster_id"
    )
    fit_jobs = {
        f"seed {seed}": partial(kmeans(seed=seed).fit, features_df)
        for seed in range(_RESTARTS)
    }
    best_model = min(
        run_concurrently(features_df.sparkSession, fit_jobs).values(),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features_df).drop("features")
