-- uses: json_records
SELECT
    msg_partition, msg_offset, malformed, icao24, callsign, origin_country, latitude, longitude,
    baro_altitude, velocity, vertical_rate, true_track, on_ground, "timestamp"
FROM json_records
WHERE topic = 'raw'
