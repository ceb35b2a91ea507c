-- uses: raw_records
SELECT
    icao24, min(state_time) OVER (PARTITION BY icao24) AS first_time, state_time, callsign,
    origin_country, latitude, longitude, baro_altitude, velocity, on_ground, source
FROM (
    SELECT 'history' AS source, snapshot_time AS state_time, * EXCLUDE (fetch_time)
    FROM flight_states
    UNION ALL BY NAME
    SELECT 'topic' AS source, "timestamp" AS state_time, * FROM raw_records
)
WHERE icao24 IS NOT NULL AND state_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY icao24
    ORDER BY state_time DESC, source DESC, msg_partition DESC, msg_offset DESC, snapshot_id DESC,
        pos DESC
) = 1
