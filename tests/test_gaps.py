from tests.support import at, create_df, values
from velolake.operators import gaps


def snapshots(spark, *seconds, domain="north"):
    return create_df(
        spark,
        "snapshots",
        [
            (snapshot_id, at(offset), domain)
            for snapshot_id, offset in enumerate(seconds)
        ],
    )


def test_gap_threshold_and_missing_polls(spark):
    gaps_df = gaps.find_history_gaps(
        snapshots(spark, 0, 0, 90.9, 181.9, 301.9, 541.9, 90_541.9)
    )
    assert values(gaps_df, "gap_seconds", "missing_count") == [
        (91, 0),
        (120, 1),
        (240, 3),
        (90_000, 1499),
    ]


def test_custom_poll_intervals(spark):
    assert values(
        gaps.find_history_gaps(snapshots(spark, 0, 22, 45), interval_s=15),
        "gap_seconds",
        "missing_count",
    ) == [(23, 0)]
    assert gaps.find_history_gaps(snapshots(spark, 0, 600), interval_s=0).isEmpty()


def test_late_snapshot_fills_history_gap_but_does_not_retract_arrival_gap(spark):
    polls = snapshots(spark, 0, 120, 60)
    assert gaps.find_history_gaps(polls).isEmpty()
    assert values(
        gaps.find_arrival_gaps(gaps.get_last_seen(snapshots(spark, -600)), polls),
        "gap_seconds",
    ) == [120, 600]
    assert gaps.find_arrival_gaps(gaps.get_last_seen(polls), polls).isEmpty()


def test_freshness(spark):
    polls = create_df(
        spark,
        "snapshots",
        [(1, at(-180.9), "fresh"), (2, at(-181), "stale"), (3, at(5.9), "ahead")],
    )
    cities = create_df(spark, "cities", [(1, "silent"), (2, None), (3, "fresh")])
    assert values(
        gaps.check_freshness(polls, cities, at(0)), "domain", "age_seconds", "status"
    ) == [
        ("ahead", -5, "ok"),
        ("fresh", 180, "ok"),
        ("silent", None, "fail"),
        ("stale", 181, "fail"),
    ]
    assert set(
        values(
            gaps.check_freshness(polls, cities, at(0), interval_s=100),
            "max_age_seconds",
        )
    ) == {300}


def test_indicators_include_overall_row_for_empty_input(spark):
    empty_df = snapshots(spark)
    assert values(
        gaps.gap_indicators(empty_df, gaps.find_history_gaps(empty_df), at(0))
    ) == [("*", 0, None, None)]
