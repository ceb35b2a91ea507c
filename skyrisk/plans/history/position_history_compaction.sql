-- uses: stored_records
SELECT
    icao24, time_position, latitude, longitude,
    DATE '1970-01-01' + floor(time_position / 86400)::INT AS position_date,
    count(*) OVER report AS sightings,
    min(snapshot_time) OVER report AS first_seen,
    max(snapshot_time) OVER report AS last_seen,
    callsign, baro_altitude, velocity, on_ground
FROM stored_records
WHERE icao24 IS NOT NULL AND time_position IS NOT NULL AND latitude + longitude IS NOT NULL
WINDOW report AS (PARTITION BY icao24, time_position, latitude, longitude)
QUALIFY row_number() OVER (report ORDER BY snapshot_time, snapshot_id, pos) = 1
