import pytest

from tests.support import assert_same_rows, values
from velolake.operators import joins
from velolake.session import session_options


@pytest.fixture
def facts(spark):
    """Skewed fact table: a third of the rows share one join key, a third have null keys, and some are unmatched."""
    return spark.range(6000).selectExpr(
        "id", "CASE pmod(id, 3) WHEN 0 THEN 7 WHEN 1 THEN id END AS place_uid"
    )


@pytest.fixture
def places(spark):
    return spark.range(5000).selectExpr(
        "id AS place_uid", "concat('place ', id) AS name"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(no_broadcasts, facts, places, how):
    assert not joins.fits_broadcast(places)
    assert_same_rows(
        joins.lookup(facts, places, ["place_uid"], how),
        facts.join(places, "place_uid", how),
    )


def test_salted_endpoint_lookup_matches_plain_joins(no_broadcasts, facts, places):
    movements = facts.selectExpr(
        "id", "place_uid AS start_place_uid", "place_uid + 1 AS end_place_uid"
    )
    expected_df = movements.join(
        places.toDF("start_place_uid", "start_name"), "start_place_uid", "left"
    )
    expected_df = expected_df.join(
        places.toDF("end_place_uid", "end_name"), "end_place_uid", "left"
    )
    assert_same_rows(
        joins.lookup_endpoints(movements, places, costly=True), expected_df
    )


def test_salting_balances_skewed_and_null_keys(spark, no_broadcasts, facts, places):
    with session_options(spark, {"spark.sql.adaptive.enabled": "false"}):
        partitions = joins.lookup(facts, places, ["place_uid"]).selectExpr(
            "spark_partition_id() AS part", "name"
        )
        sizes = values(partitions.groupBy("part").count(), "count")
    assert max(sizes) < 1.5 * 6000 / 8


def test_lookup_avoids_shuffle_when_dimension_size_is_overestimated(spark, facts):
    small_dim_df = spark.range(10**7).filter("id < 10").toDF("place_uid")
    assert not joins.fits_broadcast(small_dim_df)
    assert (
        "hashpartitioning"
        not in joins.lookup(facts, small_dim_df, ["place_uid"])
        ._jdf.queryExecution()
        .simpleString()
    )


def test_only_small_inputs_are_broadcast_or_repartitioned(spark, places):
    large_df = spark.range(10**12)
    assert joins.fits_broadcast(places) and not joins.fits_broadcast(large_df)
    assert joins.repartition_small_input(large_df) is large_df
