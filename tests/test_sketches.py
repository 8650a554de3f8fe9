"""Test that approximate reports match exact results within their stated error bounds."""

from collections import Counter

from tests.support import create_df, collect_records, values
from velolake.operators import sketches
from velolake.plans import station_reports, trip_reports

STATION_FILTER = "IN (SELECT place_uid FROM places WHERE spot)"


def assert_quantiles(result_df, exact_groups, probabilities):
    groups = {
        tuple(row.values())[:2]: row["seen"] for row in collect_records(exact_groups)
    }
    rows = values(result_df)
    assert [row[:2] for row in rows] == sorted(groups)
    for first_key, second_key, count, *estimates in rows:
        observations = groups[first_key, second_key]
        assert (
            count == len(observations)
            and estimates == sorted(estimates)
            and set(estimates) <= set(observations)
        )
        for estimate, probability in zip(estimates, probabilities):
            assert (
                sum(value < estimate for value in observations)
                <= (probability + 0.01) * count
            )
            assert (
                sum(value <= estimate for value in observations)
                >= (probability - 0.01) * count
            )


def assert_frequent_routes(result_df, trip_counts):
    departures = Counter()
    for (start, _), count in trip_counts.items():
        departures[start] += count
    actual = {
        (start, end): (total, estimate)
        for start, end, total, estimate in values(result_df)
    }
    assert {
        route
        for route, count in trip_counts.items()
        if 10 * count >= departures[route[0]]
    } <= actual.keys()
    for route, (total, estimate) in actual.items():
        assert (
            total == departures[route[0]]
            and trip_counts[route] >= 0.08 * total
            and abs(estimate - trip_counts[route]) <= 0.02 * total
        )


def test_distinct_bikes(spark, data_dir, duck):
    exact = duck.sql(f"""SELECT place_uid, period, count(*), count(DISTINCT bike_number)
        FROM (SELECT *, unnest([fetched_at::date::text, 'all']) AS period FROM bike_status
            WHERE place_uid {STATION_FILTER})
        GROUP BY ALL ORDER BY ALL""").fetchall()
    estimated = values(station_reports.approx_distinct_bikes(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        abs(actual[3] - expected[3]) <= max(2, 0.05 * expected[3])
        for actual, expected in zip(estimated, exact)
    )


def test_large_fleet_sketches_are_compact_and_mergeable(spark):
    sightings_df = spark.range(400_000).selectExpr(
        "1L AS place_uid",
        "timestamp_seconds(id div 200000 * 86400) AS fetched_at",
        "string(pmod(id, 250000)) AS bike_number",
    )
    daily_df = sketches.build_daily_bike_sketches(
        sightings_df, create_df(spark, "places", [{"place_uid": 1, "spot": True}])
    )
    assert max(values(daily_df, "length(bikes)")) < 17_000
    estimates = values(sketches.estimate_distinct_bikes(daily_df), "approx_bikes")
    assert all(
        abs(actual - expected) < 0.05 * expected
        for actual, expected in zip(estimates, (200_000, 200_000, 250_000), strict=True)
    )


def test_trip_quantiles(spark, data_dir, duck):
    exact = duck.sql(
        """SELECT date_trunc('day', end_fetched_at), measure, list(amount) AS seen
        FROM (UNPIVOT (FROM bike_movement WHERE distance_m >= 60)
            ON distance_m, duration_seconds INTO NAME measure VALUE amount)
        GROUP BY ALL"""
    )
    assert_quantiles(
        trip_reports.approx_trip_quantiles(spark, data_dir), exact, (0.5, 0.9, 0.99)
    )


def test_station_availability(spark, data_dir, duck):
    exact = duck.sql(
        f"""SELECT place_uid, hour(fetched_at), list(bikes_available_to_rent) AS seen
        FROM place_status WHERE bikes_available_to_rent IS NOT NULL AND place_uid {STATION_FILTER} GROUP BY ALL"""
    )
    assert_quantiles(
        station_reports.approx_station_availability(spark, data_dir),
        exact,
        (0.1, 0.5, 0.9),
    )


def test_frequent_routes(spark, data_dir, duck):
    trips = duck.sql(
        f"""SELECT start_place_uid, end_place_uid FROM bike_movement WHERE distance_m >= 60
        AND start_place_uid <> end_place_uid AND start_place_uid {STATION_FILTER} AND end_place_uid {STATION_FILTER}"""
    )
    assert_frequent_routes(
        station_reports.approx_frequent_routes(spark, data_dir),
        Counter(trips.fetchall()),
    )


def test_frequent_routes_with_more_destinations_than_counters(spark):
    end_expr = "CASE WHEN pmod(id, 1000) < 100 THEN -1 WHEN pmod(id, 1000) < 179 THEN -2 ELSE pmod(id, 7001) END"
    trips_df = spark.range(100_000).selectExpr(
        "1L AS start_place_uid", f"{end_expr} AS end_place_uid"
    )
    assert_frequent_routes(
        sketches.find_frequent_destinations(trips_df), Counter(values(trips_df))
    )
