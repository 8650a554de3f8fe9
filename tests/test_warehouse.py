from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support import create_df, values, write_tables
from velolake.functions.times import TimeRange
from velolake.plans.compaction import compact
from velolake.session import run_concurrently
from velolake.sources import scratch
from velolake.sources.files import Files
from velolake.sources.warehouse import Warehouse

MAY_END = datetime(2025, 5, 31, 23, 59, 59, 999999, UTC)
JUNE_START = datetime(2025, 6, 1, tzinfo=UTC)


def snapshots(spark, *rows):
    return {"snapshots": create_df(spark, "snapshots", rows)}


def ids(warehouse, **options):
    return values(warehouse.read("snapshots", **options), "snapshot_id")


@pytest.fixture
def warehouse(spark, tmp_path):
    base_dir = write_tables(
        tmp_path / "base",
        snapshots=[(1, MAY_END), (2, JUNE_START)],
        cities=[(10, "north")],
    )
    return Warehouse.for_writing(
        spark, str(tmp_path / "own"), Warehouse(spark, base_dir)
    )


def read_parquet_snapshot_ids(warehouse):
    return values(
        warehouse.spark.read.parquet(f"{warehouse.root}/snapshots"), "snapshot_id"
    )


def test_append_keeps_existing_rows_without_modifying_source(
    spark, warehouse, tmp_path
):
    warehouse.commit(append=snapshots(spark, (3, JUNE_START)))
    warehouse.commit(append=snapshots(spark, (4, MAY_END)))
    assert (
        ids(Warehouse(spark, warehouse.root))
        == read_parquet_snapshot_ids(warehouse)
        == [1, 2, 3, 4]
    )
    assert ids(Warehouse(spark, str(tmp_path / "base"))) == [1, 2]


def test_overwrite_can_read_same_table_and_backs_up_other_writers_version(
    spark, warehouse, tmp_path
):
    for writer in (warehouse, warehouse, Warehouse.for_writing(spark, warehouse.root)):
        writer.commit(
            replace={
                "cities": writer.read("cities").selectExpr("city_uid + 1 AS city_uid")
            }
        )
    assert values(spark.read.parquet(f"{warehouse.root}/cities"), "city_uid") == [13]
    (backup,) = tmp_path.glob("own/_replaced/*/cities")
    assert values(spark.read.parquet(str(backup)), "city_uid") == [12]
    assert not list(tmp_path.glob("own/_staging/*"))


def test_partition_overwrite_preserves_other_months(spark, warehouse):
    warehouse.commit(replace_periods=snapshots(spark, (7, JUNE_START)))
    warehouse.commit(append=snapshots(spark, (3, MAY_END), (4, JUNE_START)))
    warehouse.commit(replace_periods=snapshots(spark, (5, JUNE_START)))
    warehouse.commit(append=snapshots(spark, (6, JUNE_START)))
    assert ids(warehouse) == read_parquet_snapshot_ids(warehouse) == [1, 3, 5, 6]


def test_time_range_read_prunes_partitions(warehouse):
    warehouse.commit(replace={"snapshots": warehouse.read("snapshots")})
    june_df = warehouse.read("snapshots", TimeRange(start=JUNE_START))
    assert values(june_df, "snapshot_id") == [2]
    assert all("month=202506" in file for file in june_df.inputFiles())
    assert (
        warehouse.read_newest_period("snapshots").inputFiles() == june_df.inputFiles()
    )
    assert ids(warehouse, during=TimeRange(MAY_END, JUNE_START)) == [1, 2]
    assert ids(warehouse, during=TimeRange(end=datetime(2020, 1, 1))) == []


def test_compaction_merges_appends_into_one_file(spark, warehouse):
    for snapshot_id in range(3, 53):
        warehouse.commit(append=snapshots(spark, (snapshot_id, JUNE_START)))
    compact(spark, warehouse.root, TimeRange(JUNE_START, JUNE_START))
    assert (
        len(warehouse.read("snapshots", TimeRange(start=JUNE_START)).inputFiles()) == 1
    )
    assert read_parquet_snapshot_ids(warehouse) == list(range(1, 53))


def test_failed_commit_never_becomes_visible(spark, warehouse):
    failing_df = spark.range(1).selectExpr(
        "bigint(raise_error('made-up failure')) AS city_uid"
    )
    with pytest.raises(PySparkException):
        warehouse.commit(
            append=snapshots(spark, (3, JUNE_START)), replace={"cities": failing_df}
        )
    reopened = Warehouse.for_writing(spark, warehouse.root)
    assert ids(reopened) == [1, 2]
    reopened.commit(append=snapshots(spark, (4, JUNE_START)))
    assert ids(reopened) == [1, 2, 4]
    assert values(reopened.read("cities"), "city_uid") == [10]


@pytest.mark.parametrize("moves_done", range(5))
def test_next_writer_recovers_interrupted_commit(
    spark, warehouse, monkeypatch, moves_done
):
    warehouse.commit(replace={"cities": warehouse.read("cities")})
    original_move = Files.move
    allowed_moves = iter(range(moves_done))

    def failing_move(files, source, destination):
        if not source.endswith(".draft") and next(allowed_moves, None) is None:
            raise OSError("made-up failure")
        original_move(files, source, destination)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Files, "move", failing_move)
        warehouse.commit(
            snapshots(spark, (3, JUNE_START)),
            {"cities": create_df(spark, "cities", [(11,)])},
            receipt="once",
        )
    for _ in range(2):
        reopened = Warehouse.for_writing(spark, warehouse.root)
        assert (ids(reopened), values(reopened.read("cities"), "city_uid")) == (
            [1, 2, 3],
            [11],
        )
        assert reopened.has_receipt("once")


def test_commit_rejects_mismatched_column_types(spark, warehouse):
    with pytest.raises(TypeError, match="city_uid"):
        warehouse.commit(replace={"cities": spark.sql("SELECT 'ten' AS city_uid")})


def test_missing_table_is_empty_in_warehouse_and_raises_elsewhere(
    spark, warehouse, tmp_path
):
    assert warehouse.read("zones").isEmpty()
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path / "misspelt")).read("zones")


def test_commit_preserves_session_config(spark, warehouse):
    original_conf = spark.conf.getAll
    warehouse.commit(append=snapshots(spark, (3, JUNE_START)))
    assert spark.conf.getAll == original_conf


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope():
        df = run_concurrently(
            spark, {"rows": lambda: scratch.materialize(spark.range(3))}
        )["rows"]
        file = Path(df.inputFiles()[0].removeprefix("file:"))
        assert (
            scratch.get_checkpoint_folder(spark).removeprefix("file:") in str(file)
            and file.exists()
        )
    assert not file.parent.exists()


def test_materialized_operator_deletes_intermediate_files(spark):
    intermediate_dfs = []

    @scratch.materialized
    def double_ids(df):
        intermediate_dfs.append(scratch.materialize(df))
        return intermediate_dfs[0].selectExpr("2 * id AS id")

    assert values(double_ids(spark.range(2)), "id") == [0, 2]
    assert not Path(intermediate_dfs[0].inputFiles()[0].removeprefix("file:")).exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
