import json

import pytest

from tests.feed_builders import bike, city, make_poll, make_station
from tests.support import at, create_df, values, write_tables
from velolake.cli import main
from velolake.plans.compaction import compact


def test_ingests_inbox_and_saves_report(spark, tmp_path):
    polls = [
        make_poll(
            n,
            60 * n,
            city(1, make_station(n, 49 + n / 100, bike("b1"), name=f"Stop {n}")),
        )
        for n in (1, 2, 3)
    ]
    inbox_dir, lake_dir, report_dir = (
        str(tmp_path / name) for name in ("inbox", "lake", "saved")
    )
    create_df(spark, "live_polls", polls).write.json(inbox_dir)
    options = ["--inbox-format", "json", "--no-store-raw-json", "--compact-every", "1"]
    assert main(["follow_ingest", lake_dir, "--inbox", inbox_dir, *options]) == 0
    assert compact(spark, lake_dir) == []
    assert (
        main(
            [
                "od_matrix",
                lake_dir,
                "--start",
                at(121).isoformat(),
                "--save",
                report_dir,
                "--format",
                "json",
            ]
        )
        == 0
    )
    assert values(
        spark.read.json(report_dir), "start_location", "end_location", "trips"
    ) == [("Stop 2", "Stop 3", 1)]


@pytest.mark.parametrize(
    ("options", "status"), [([], "fail"), (["--poll-interval-s", "100"], "ok")]
)
def test_health_sets_exit_status(spark, tmp_path, capsys, options, status):
    input_dir = write_tables(
        tmp_path, snapshots=[(1, at(0), "north"), (2, at(100), "south")], cities=[]
    )
    assert main(["health", input_dir, "--as-of", at(181).isoformat(), *options]) == (
        status == "fail"
    )
    assert json.loads(capsys.readouterr().out)["status"] == status
