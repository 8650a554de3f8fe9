"""Builders for synthetic bike-share feed polls."""

import json

from tests.support import at


def make_poll(snapshot_id, seconds, *cities, domain="north", **country_fields):
    payload = {
        "countries": [{"domain": domain, "cities": list(cities), **country_fields}]
    }
    return make_raw_poll(snapshot_id, seconds, json.dumps(payload))


def make_raw_poll(snapshot_id, seconds, payload):
    return {
        "snapshot_id": snapshot_id,
        "domain": "north",
        "fetched_at": at(seconds),
        "payload": payload,
    }


def city(uid, *places, **fields):
    return {"uid": uid, "places": list(places), **fields}


def make_station(uid, lat, *bikes, **fields):
    return {
        "uid": uid,
        "spot": True,
        "lat": lat,
        "lng": 8.4,
        "bike_list": list(bikes),
        **fields,
    }


def make_free_bike_place(lat, *bikes, **fields):
    """Build the virtual place that the feed generates for a free-floating bike."""
    return make_station(900, lat, *bikes, **{"spot": False, **fields})


def bike(number, **fields):
    return {"number": number, **fields}


def make_sighting(
    snapshot_id, seconds, lat, place_uid=None, bike_number="b1", **fields
):
    position = {"lat": lat, "lng": 8.4, "place_uid": place_uid}
    return {
        "snapshot_id": snapshot_id,
        "fetched_at": at(seconds),
        "bike_number": bike_number,
        **position,
        **fields,
    }
