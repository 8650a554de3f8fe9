-- uses: fleet_status
SELECT domain, bikes_listed, available_bikes, reserved_bikes, bikes_in_use, inactive_bikes
FROM fleet_status WHERE domain <> '*'
