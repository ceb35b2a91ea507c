-- uses: airport_fixes
SELECT
    icao24,
    lag(airport_id) OVER stops AS origin_id,
    airport_id AS destination_id,
    snapshot_time - lag(snapshot_time) OVER stops AS seconds
FROM airport_fixes
WHERE on_ground
WINDOW stops AS (PARTITION BY icao24 ORDER BY fix)
QUALIFY fix - lag(fix) OVER stops > 1 AND seconds <= 21600
    AND origin_id + destination_id IS NOT NULL
