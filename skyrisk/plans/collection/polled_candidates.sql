-- uses: flight_snapshot_collection, cell_weather
-- The candidates of each poll that have weather, numbered `i` out of all its `n` candidates.
SELECT f.*, w.* EXCLUDE (latitude, longitude, fetch_time)
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY poll_id ORDER BY pos) - 1 AS i,
        count(*) OVER (PARTITION BY poll_id) AS n
    FROM flight_snapshot_collection
    WHERE on_ground IS NOT true AND latitude <> 0 AND longitude <> 0
) f
JOIN cell_weather w
    ON w.cell_lat = floor(f.latitude) AND w.cell_lon = floor(f.longitude)
    AND w.fetch_us <= f.snapshot_time * 1000000 AND f.snapshot_time * 1000000 < w.until_us
