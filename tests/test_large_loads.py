"""Tests for the optimizations that bound runtime and memory use on large batches. All polls are synthetic."""

import re

import pytest

from tests.feed_builders import (
    bike,
    city,
    make_free_bike_place,
    make_poll,
    make_sighting,
    make_station,
)
from tests.support import assert_same_rows, at, create_df, values, write_tables
from velolake.operators import joins, merges, movements
from velolake.plans import state, tracking
from velolake.session import session_options
from velolake.sources import polls
from velolake.sources.warehouse import Warehouse


def explain_plan(df):
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.fixture
def parsed(spark):
    poll = make_poll(
        1,
        0,
        city(1, make_free_bike_place(49, bike("b1"))),
        city(2, make_free_bike_place(50, bike("b2"))),
    )
    return polls.parse_polls(create_df(spark, "live_polls", [poll]))


@pytest.mark.parametrize("flatten", [polls.city_rows, polls.city_status_rows])
def test_city_scan_prunes_nested_places_and_bikes(spark, tmp_path, parsed, flatten):
    staged_df, _ = state.stage_load(Warehouse.for_writing(spark, str(tmp_path)), parsed)
    (read_schema,) = re.findall("ReadSchema: .*", explain_plan(flatten(staged_df)))
    assert "places" not in read_schema
    assert values(flatten(staged_df), "city_uid") == [1, 2]
    assert_same_rows(flatten(staged_df), flatten(parsed))


def test_only_small_poll_files_are_coalesced(spark, tmp_path, parsed):
    warehouse = Warehouse.for_writing(spark, str(tmp_path))
    padding_expr = "array_join(transform(sequence(1, 80000), n -> sha2(string(n), 256)), '') AS payload"
    small_df, _ = state.stage_load(warehouse, parsed)
    large_df, _ = state.stage_load(
        warehouse, parsed.selectExpr("* EXCEPT (payload)", padding_expr)
    )
    assert "Coalesce" in explain_plan(polls.extract_sightings(small_df))
    assert "Coalesce" not in explain_plan(polls.extract_sightings(large_df))
    assert values(polls.extract_sightings(large_df), "bike_number", "lat") == [
        ("b1", 49),
        ("b2", 50),
    ]


@pytest.fixture
def crowded(tmp_path, monkeypatch):
    """Four polls of 500 one-bike stations, with a sort target of 50 rows per task. All bikes move in the third poll."""
    monkeypatch.setattr(joins, "_SORTED_ROWS_PER_TASK", 50, raising=False)
    landed_polls = [
        make_poll(
            snapshot_id,
            60 * snapshot_id,
            city(
                1,
                *(
                    make_station(n, 49 + snapshot_id // 3 / 10, bike(f"b{n}"))
                    for n in range(500)
                ),
            ),
        )
        for snapshot_id in range(1, 5)
    ]
    return write_tables(
        tmp_path,
        bike_status=[make_sighting(0, 0, 48.9)],
        places=[],
        live_polls=landed_polls,
    )


def record_max_partition_sizes(monkeypatch, module, func_name):
    """Spy on a merge function and record the row count of the largest incoming partition on each call."""
    sizes = []
    original_func = getattr(module, func_name)

    def spy(stored_df, incoming_df, *args, **kwargs):
        partition_counts = (
            incoming_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        sizes.append(max(values(partition_counts, "count")))
        return original_func(stored_df, incoming_df, *args, **kwargs)

    monkeypatch.setattr(module, func_name, spy)
    return sizes


def test_large_batch_merge_bounds_partition_size(spark, crowded, monkeypatch):
    sighting_sizes, station_sizes = (
        record_max_partition_sizes(monkeypatch, merges, name)
        for name in ("merge_last_status", "merge_rows")
    )
    status = values(
        tracking.bike_last_status(spark, crowded),
        "place_uid",
        "bike_number",
        "snapshot_id",
    )
    assert status == [(n, f"b{n}", 4) for n in range(500)]
    assert max(sighting_sizes) <= 125 and max(station_sizes) <= 125


def test_large_batch_pairing_scales_shuffle_partitions(spark, crowded, monkeypatch):
    pair_dfs = []
    original_func = movements.arrival_displacements
    monkeypatch.setattr(
        movements,
        "arrival_displacements",
        lambda *args: pair_dfs.append(original_func(*args)) or pair_dfs[0],
    )
    actual = values(
        tracking.movements_incremental(spark, crowded), *movements.MOVEMENT_KEY
    )
    assert actual == sorted([("b1", 0, 1), *((f"b{n}", 2, 3) for n in range(500))])
    shuffle_partition_counts = re.findall(
        r"hashpartitioning\(.*, (\d+)\)", explain_plan(pair_dfs[0])
    )
    assert min(map(int, shuffle_partition_counts)) >= 4 * 500 / 50


def test_repartition_for_sort_splits_skewed_key(spark):
    skewed_df = spark.range(1_000_000).selectExpr("'b1' AS bike_number", "id")
    partitions = joins.repartition_for_sort(
        skewed_df, 1_000_000, "bike_number", "id"
    ).selectExpr("spark_partition_id() AS task")
    sizes = values(partitions.groupBy("task").count(), "count")
    assert sum(sizes) == 1_000_000 and len(sizes) > 1
    small_df = skewed_df.limit(10)
    assert joins.repartition_for_sort(small_df, 10, "bike_number", "id") is small_df


def test_late_polls_do_not_broadcast_stored_snapshots(spark, tmp_path):
    stored_snapshots = [(n, at(60 * n), "north") for n in range(5000)]
    duplicates = [make_poll(n, 60 * n) for n in range(0, 5000, 20)]
    landed_df = create_df(spark, "live_polls", [*duplicates, make_poll(5000, 30)])
    unseen_df = state.LandedBatch(
        Warehouse(spark, write_tables(tmp_path, snapshots=stored_snapshots)), landed_df
    ).unseen()
    with session_options(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert [row.snapshot_id for row in unseen_df.collect()] == [5000]
    nodes = [unseen_df._jdf.queryExecution().executedPlan()]
    broadcast_row_counts = []
    for node in nodes:
        nodes.extend(node.children().apply(n) for n in range(node.children().size()))
        if node.nodeName() == "BroadcastExchange":
            broadcast_row_counts.append(node.metrics().apply("numOutputRows").value())
    assert max(broadcast_row_counts) == len(duplicates) + 1
