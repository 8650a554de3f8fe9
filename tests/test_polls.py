import json

from tests.feed_builders import (
    bike,
    city,
    make_free_bike_place,
    make_poll,
    make_raw_poll,
    make_station,
)
from tests.support import create_df, values
from velolake.plans.feeds import flat
from velolake.sources import polls
from velolake.sources.scratch import materialize


def parse_landed_polls(spark, *landed_polls):
    return polls.parse_polls(create_df(spark, "live_polls", landed_polls))


def test_reject_reasons(spark):
    bad_second_country_payload = json.dumps(
        {"countries": [{"domain": "north"}, {"cities": [{}]}, 7]}
    )
    valid_payload = make_poll(0, 0)["payload"]
    # The malformed payloads are intentional.
    cases = [
        (make_raw_poll(0, 0, None), "bad_json"),
        (make_raw_poll(1, 0, "<html>busy</html>"), "bad_json"),
        (make_raw_poll(2, 0, '{"countries": [{"domain": "north"}]'), "bad_json"),
        (make_raw_poll(3, 0, "[]"), "bad_json"),
        (make_raw_poll(4, 0, "{}"), "no_country"),
        (make_raw_poll(5, 0, '{"countries": []}'), "no_country"),
        (make_poll(6, 0, city(None), domain=5), "no_country"),
        (make_poll(7, 0, city("1")), "bad_city"),
        (make_poll(8, 0, city(1), city(1, make_station(None, 49))), "bad_city"),
        (make_poll(9, 0, city(1), "stray"), "bad_city"),
        (make_poll(10, 0, city(1, make_station(None, 49))), "bad_station"),
        (
            make_poll(
                11,
                0,
                city(1, make_station(5, 49)),
                {"uid": 2},
                city(3, make_station(5, 49)),
            ),
            "bad_station",
        ),
        (
            make_poll(
                12,
                0,
                city(
                    1,
                    make_station(5, 49, bike("7")),
                    {"uid": 6},
                    make_free_bike_place(49, bike("7")),
                ),
            ),
            "repeated_bike",
        ),
        (
            make_poll(
                13,
                0,
                city(
                    1,
                    make_free_bike_place(
                        49, bike("7"), bike("07"), bike(""), bike(""), {}
                    ),
                    make_free_bike_place(49),
                ),
            ),
            None,
        ),
        (
            make_poll(
                14,
                0,
                city(1, make_station(None, 49, spot="true"), make_station(2**40, 49)),
            ),
            None,
        ),
        (make_poll(15, 0, domain=""), None),
        (make_raw_poll(16, 0, bad_second_country_payload), None),
        (make_raw_poll(17, 0, f'{valid_payload},"x":1'), "bad_json"),
        (make_raw_poll(18, 0, f'1,"body":{valid_payload}'), "bad_json"),
        (make_raw_poll(19, 0, f"{valid_payload},{valid_payload}"), "bad_json"),
        (make_raw_poll(20, 0, f"{valid_payload}]"), "bad_json"),
        (
            make_raw_poll(
                21, 0, valid_payload.replace('"north"', '"north", "name": tru')
            ),
            "bad_json",
        ),
        (make_raw_poll(22, 0, "null"), "bad_json"),
    ]
    parsed_df = parse_landed_polls(spark, *(poll for poll, _ in cases))
    assert values(parsed_df, "snapshot_id", "reject_reason") == [
        (poll["snapshot_id"], reason) for poll, reason in cases
    ]


def test_invalid_elements_and_duplicate_keys_do_not_drop_sibling_records(spark):
    poll = make_poll(
        1,
        0,
        city(
            1,
            make_station(5, 49, bike("a"), 7, bike("b")),
            "stray",
            make_station(6, 49, bike("c")),
            twice=1,
        ),
    )
    poll["payload"] = poll["payload"].replace('"twice": 1', '"twice": 1, "twice": 2')
    parsed_df = parse_landed_polls(spark, poll)
    assert values(polls.extract_sightings(parsed_df), "bike_number", "place_uid") == [
        ("a", 5),
        ("b", 5),
        ("c", 6),
    ]
    assert values(polls.station_rows(parsed_df), "place_uid", "city_uid") == [
        (5, 1),
        (6, 1),
    ]


def test_duplicate_key_in_free_form_value_drops_only_that_value(spark):
    poll = make_poll(
        1,
        0,
        city(
            1,
            {"bike_types": {"7": 1}, **make_station(5, 49, bike("a"))},
            make_station(6, 49, bike("b")),
        ),
    )
    poll["payload"] = poll["payload"].replace('"7": 1', '"7": 1, "7": 2')
    parsed_df = parse_landed_polls(spark, poll)
    assert values(polls.extract_sightings(parsed_df), "bike_number", "place_uid") == [
        ("a", 5),
        ("b", 6),
    ]
    assert values(polls.extract_station_status(parsed_df), "bike_types") == ["{}", "{}"]


def test_bikes_inherit_place_coordinates(spark):
    charged_bike = bike("1", battery_pack={"percentage": 80, "estimated_range_km": 31})
    places = [
        make_station(5, 49.0, charged_bike, bike(None), "stray"),
        make_free_bike_place(49.5, bike("2", battery_pack=[])),
        make_free_bike_place(49.7, bike("3"), lng=None),
    ]
    sightings = polls.extract_sightings(
        parse_landed_polls(spark, make_poll(1, 0, city(1, *places)))
    )
    assert values(
        sightings,
        "bike_number",
        "place_uid",
        "lat",
        "lng",
        "battery_pack_pct",
        "battery_range_km",
    ) == [
        ("1", 5, 49.0, 8.4, 80, 31.0),
        ("2", None, 49.5, 8.4, None, None),
        ("3", None, None, None, None, None),
    ]


def test_only_stations_become_places(spark):
    parsed_df = parse_landed_polls(
        spark,
        make_poll(
            1,
            0,
            city(
                1,
                make_station(
                    5,
                    49,
                    place_type=0,
                    bikes=2,
                    bike_types={"9": 1, "10": 1, "x": None},
                ),
                make_free_bike_place(49),
            ),
        ),
    )
    assert values(
        polls.station_rows(parsed_df), "place_uid", "city_uid", "place_type"
    ) == [(5, 1, "0")]
    assert values(
        flat(polls.extract_station_status(parsed_df)),
        "bikes",
        "free_racks",
        "bike_types",
    ) == [(2, None, "10=1,9=1")]


def test_city_fallbacks(spark):
    corner = {"lat": 1.0, "lng": 2.0}
    cities = (
        city(
            1,
            domain="own",
            refresh_rate="9000",
            bounds={"south_west": corner, "north_east": corner},
            place_types={"a": 1},
        ),
        city(
            2,
            domain="",
            refresh_rate=0,
            bounds={"south_west": corner, "north_east": {}},
            place_types=[],
        ),
        city(3, refresh_rate="soon", bounds=[]),
    )
    cities_df = polls.city_rows(
        parse_landed_polls(
            spark,
            make_poll(1, 0, *cities, domain="country"),
            make_poll(2, 0, city(4, refresh_rate=500), domain=""),
        )
    )
    assert values(
        cities_df,
        "city_uid",
        "domain",
        "refresh_rate_ms",
        "bounds.min_lng",
        "place_types",
    ) == [
        (1, "own", 9000, 2.0, '{"a":1}'),
        (2, "country", None, None, "{}"),
        (3, "country", None, None, "{}"),
        (4, "north", 500, None, "{}"),
    ]


def test_parses_multi_megabyte_poll_without_truncation(spark):
    fleet = [
        bike(str(number), state="ok", lock_types=["frame_lock"], boardcomputer=number)
        for number in range(40_000)
    ]
    poll = make_poll(1, 0, city(1, make_station(5, 49, *fleet)))
    assert len(poll["payload"]) > 3_000_000
    assert polls.extract_sightings(parse_landed_polls(spark, poll)).count() == len(
        fleet
    )


def test_stored_poll_summary_prunes_array_columns(spark, capsys):
    poll = make_poll(
        1,
        0,
        city(
            1,
            make_station(5, 49, bike("a"), bike("")),
            make_free_bike_place(49, bike("b")),
        ),
        city(2),
    )
    summary_df = polls.summarize_polls(
        materialize(parse_landed_polls(spark, poll, make_raw_poll(2, 0, None)))
    )
    assert values(summary_df, "snapshot_id", "cities", "stations", "bikes") == [
        (1, 2, 1, 2),
        (2, 0, 0, 0),
    ]
    summary_df.explain("formatted")
    (read_schema,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("ReadSchema")
    )
    assert "array" not in read_schema
