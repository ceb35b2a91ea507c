-- uses: aircraft_fixes
WITH steps AS (
    SELECT
        *,
        (
            NOT lag(on_ground) OVER track AND callsign = lag(callsign) OVER track
            AND snapshot_time - lag(snapshot_time) OVER track <= 900
        ) IS true AS continues,
        lag(latitude) OVER track AS from_lat,
        lag(longitude) OVER track AS from_lon
    FROM aircraft_fixes
    WINDOW track AS (PARTITION BY icao24 ORDER BY snapshot_time)
),
numbered AS (
    SELECT *, sum((NOT continues)::INT) OVER (PARTITION BY icao24 ORDER BY snapshot_time) AS leg
    FROM steps
    WHERE NOT on_ground
)
SELECT
    icao24, min(snapshot_time) AS start_time, max(snapshot_time) AS end_time, callsign,
    count(*) AS points,
    sum(CASE WHEN continues THEN 2 * 6371 * asin(sqrt(least(1, abs(
        sin(radians(latitude - from_lat) / 2) ^ 2 + cos(radians(from_lat))
        * cos(radians(latitude)) * sin(radians(longitude - from_lon) / 2) ^ 2
    )))) ELSE 0 END) AS distance_km,
    max(baro_altitude) AS max_altitude_m
FROM numbered
GROUP BY icao24, callsign, leg
