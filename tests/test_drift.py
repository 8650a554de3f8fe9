"""Feed drift tests. Payloads are synthetic and written as strings to control their exact JSON serialization."""

from tests.feed_builders import make_raw_poll
from tests.support import at, create_df, values, write_tables
from velolake.operators import drift
from velolake.plans import feeds

POINT = '{"type": "Point", "coordinates": [100, 0.0001]}'


def document(fetch_id, seconds, *features, source="flexzone", city_uid=None):
    payload = f'{{"features": [{", ".join(features)}]}}'
    return (fetch_id, 1, "north", source, city_uid, "feeds/zones", at(seconds), payload)


def make_zone_json(zone_id, properties=None, geometry=POINT):
    return f'{{"id": {zone_id}, "geometry": {geometry}' + (
        f', "properties": {properties}}}' if properties else "}"
    )


def test_profiles_nested_fields_with_duplicate_keys_escapes_and_unexpected_types(
    spark, tmp_path
):
    bikes = r'[{"n": "12", "battery_pack": {"pct": -1e3}}, {"n": 1, "\u006e": null, "battery_pack": []}, 7, {}]'
    cities = f'[null, {{"places": [{{"bike_list": {bikes}}}]}}, {{"places": {{}}}}]'
    full_payload = f'{{"countries": [{{"cities": {cities}}}, {{"x": 1}}]}}'
    polls = [
        make_raw_poll(1, 60, full_payload),
        make_raw_poll(1, 60, full_payload),
        make_raw_poll(2, 0, '{"countries": [{"cities": [], "": true}]}'),
    ]
    invalid_payloads = [
        None,
        full_payload[:-1],
        full_payload + "]",
        f"[{full_payload}]",
        '{"countries": {"cities": []}}',
        '{"countries": ["{}"]}',
    ]
    polls += [
        make_raw_poll(3 + n, 0, payload) for n, payload in enumerate(invalid_payloads)
    ]
    profile = feeds.feed_field_profile(spark, write_tables(tmp_path, live_polls=polls))
    assert values(
        profile, "level", "field", "json_type", "occurrences", "objects", "polls"
    ) == [
        ("battery_pack", "pct", "number", 1, 1, 1),
        ("bike", "battery_pack", "array", 1, 3, 1),
        ("bike", "battery_pack", "object", 1, 3, 1),
        ("bike", "n", "null", 1, 3, 1),
        ("bike", "n", "string", 1, 3, 1),
        ("city", "places", "array", 1, 2, 1),
        ("city", "places", "object", 1, 2, 1),
        ("country", "", "boolean", 1, 2, 1),
        ("country", "cities", "array", 2, 2, 2),
        ("place", "bike_list", "array", 1, 1, 1),
    ]
    assert values(
        profile.filter("field = 'cities'"), "first_seen_at", "last_seen_at"
    ) == [(at(0), at(60))]


def test_zone_changes_are_detected_by_value_within_each_feed(spark, tmp_path):
    properties = '{"name": "Café 1.0", "fee": [2, 0]}'
    equivalent_properties = r'{ "fee": [2.00, -0e1], "name": "Caf\u00e9 1.0" }'
    documents = [
        document(
            9,
            0,
            make_zone_json(1, '{"name": "overridden"}'),
            make_zone_json(1, properties),
            make_zone_json(2),
            make_zone_json(3, "{}"),
        ),
        document(
            2,
            60,
            make_zone_json(
                1, equivalent_properties, '{"coordinates":[1E2,1e-4],"type":"Point"}'
            ),
            make_zone_json(2, "null"),
            make_zone_json(3),
        ),
        (3, 1, "north", "flexzone", None, "feeds/zones", at(60), '{"features": null}'),
        *[
            document(
                4,
                60,
                make_zone_json('"1"', properties.replace("1.0", "1")),
                make_zone_json(2, geometry=POINT.replace("100", "1e3")),
            )
        ]
        * 2,
        document(5, 30, source="zone-service"),
        document(6, 30, make_zone_json(2), city_uid=7),
        document(7, 3 * 86_400, city_uid=7),
    ]
    changes = feeds.zone_changes(spark, write_tables(tmp_path, meta_feeds=documents))
    assert values(
        changes,
        "fetch_id",
        "zone_id",
        "change_kind",
        "geometry_changed",
        "properties_changed",
        "name",
    ) == [
        (2, "3", "changed", False, True, None),
        (4, "1", "changed", False, True, "Café 1"),
        (4, "2", "changed", True, False, None),
        (4, "3", "removed", None, None, None),
        (6, "2", "added", None, None, None),
        (7, "2", "removed", None, None, None),
        (9, "1", "added", None, None, "Café 1.0"),
        (9, "2", "added", None, None, None),
        (9, "3", "added", None, None, None),
    ]


def test_payload_is_parsed_once_as_strict_json(spark):
    json_fragments = [
        '"a": 1e999',
        '"a": ' + "9" * 50,
        '"a": NaN',
        '"a": -Infinity',
        '"a": 01',
        "'a': 1",
        r'"\ud800": {}',
    ]
    polls = [
        make_raw_poll(n, 0, f'{{"countries": [{{{fields}}}]}}')
        for n, fields in enumerate(json_fragments)
    ]
    profile = drift.profile_fields(create_df(spark, "live_polls", polls))
    assert values(profile, "field", "json_type", "polls", "objects") == [
        ("?", "object", 1, 3),
        ("a", "number", 2, 3),
    ]
    plan = profile._jdf.queryExecution().analyzed().toString()
    assert "from_json" not in plan and "to_json" not in plan
