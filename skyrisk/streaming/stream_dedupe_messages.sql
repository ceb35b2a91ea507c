-- uses: raw_records
SELECT
    icao24, callsign, "timestamp", flight_date, msg_partition, msg_offset, latitude, longitude,
    baro_altitude, on_ground
FROM raw_records
WHERE icao24 IS NOT NULL AND "timestamp" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY icao24, callsign, "timestamp" ORDER BY arrival) = 1
