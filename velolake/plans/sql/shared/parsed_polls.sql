-- Each landed poll once. DuckDB converts wrongly typed values where it can, so those are tested elsewhere.
SELECT *, coalesce(json_type(try_cast(payload AS json)) = 'OBJECT', false) AS readable,
    from_json(try_cast(payload AS json) -> '$.countries[0]', '{
        "domain": "text", "name": "text", "country": "text", "country_name": "text", "timezone": "text",
        "currency": "text", "hotline": "text", "email": "text", "website": "text", "terms": "text", "policy": "text",
        "pricing": "text", "system_operator_address": "text", "country_calling_code": "text",
        "cities": [{
            "uid": "bigint", "domain": "text", "name": "text", "alias": "text", "lat": "double", "lng": "double",
            "zoom": "int", "refresh_rate": "int", "website": "text", "return_to_official_only": "boolean",
            "bounds": {
                "south_west": {"lat": "double", "lng": "double"}, "north_east": {"lat": "double", "lng": "double"}},
            "place_types": "json", "booked_bikes": "int", "set_point_bikes": "int", "available_bikes": "int",
            "bike_types": "map(text, int)",
            "places": [{
                "uid": "bigint", "name": "text", "number": "int", "spot": "boolean", "terminal_type": "text",
                "lat": "double", "lng": "double", "maintenance": "boolean", "active_place": "int", "bike": "boolean",
                "booked_bikes": "int", "bikes": "int", "bikes_available_to_rent": "int", "bike_racks": "int",
                "free_racks": "int", "special_racks": "int", "free_special_racks": "int", "rack_locks": "boolean",
                "place_type": "text", "address": "text", "bike_types": "map(text, int)",
                "bike_list": [{
                    "number": "text", "bike_type": "text", "boardcomputer": "bigint", "electric_lock": "boolean",
                    "lock_types": ["text"], "active": "boolean", "state": "text", "pedelec_battery": "int",
                    "battery_pack": {"percentage": "int", "estimated_range_km": "double"}}]}]}]}') AS country
FROM (SELECT DISTINCT * FROM live_polls)
