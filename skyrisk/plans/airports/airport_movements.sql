-- uses: airport_fixes
WITH movements AS (
    SELECT
        a.icao24, b.snapshot_time AS movement_time,
        if(a.on_ground, 'takeoff', 'landing') AS movement, b.callsign,
        if(a.on_ground, a.airport_id, b.airport_id) AS airport_id
    FROM airport_fixes a
    JOIN airport_fixes b ON b.icao24 = a.icao24 AND b.fix = a.fix + 1
    WHERE b.snapshot_time - a.snapshot_time <= 300 AND a.on_ground <> b.on_ground
)
SELECT
    *,
    CASE WHEN movement = 'takeoff' AND lag(movement) OVER history = 'landing'
        AND lag(airport_id) OVER history = airport_id
    THEN movement_time - lag(movement_time) OVER history END AS ground_seconds
FROM movements
WINDOW history AS (PARTITION BY icao24 ORDER BY movement_time)
