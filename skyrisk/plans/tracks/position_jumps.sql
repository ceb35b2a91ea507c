WITH reports AS (
    SELECT * FROM flight_states
    WHERE icao24 IS NOT NULL AND time_position IS NOT NULL AND latitude + longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY icao24, time_position ORDER BY snapshot_id, pos) = 1
),
steps AS (
    SELECT
        *,
        time_position - lag(time_position) OVER track AS gap_seconds,
        lag(latitude) OVER track AS from_lat,
        lag(longitude) OVER track AS from_lon
    FROM reports
    WINDOW track AS (PARTITION BY icao24 ORDER BY time_position)
)
SELECT
    icao24, time_position, snapshot_id, pos, latitude, longitude, gap_seconds,
    2 * 6371 * asin(sqrt(least(1, abs(
        sin(radians(latitude - from_lat) / 2) ^ 2 + cos(radians(from_lat))
        * cos(radians(latitude)) * sin(radians(longitude - from_lon) / 2) ^ 2
    )))) AS distance_km,
    1000 * distance_km / gap_seconds AS implied_speed_ms
FROM steps
WHERE implied_speed_ms > 400
