-- uses: raw_records
SELECT icao24, arrived AS last_heard, callsign, latitude, longitude, baro_altitude
FROM raw_records
WHERE icao24 IS NOT NULL
QUALIFY NOT on_ground AND coalesce(
    lead(msg_us) OVER (PARTITION BY icao24 ORDER BY arrival),
    (SELECT epoch_us(max(msg_time)) FROM flight_messages)
) - msg_us > 300000000
