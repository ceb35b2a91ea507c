-- uses: records_with_weather, scored_observations
WITH adjacent AS (
    SELECT cell_lat + north AS cell_lat, cell_lon + east AS cell_lon, fetch_us
    FROM scored_observations, range(-1, 2) AS n(north), range(-1, 2) AS e(east)
    WHERE north <> 0 OR east <> 0
),
checked AS (
    SELECT *, observation_id IS NULL AS is_uncovered, EXISTS (
        SELECT 1 FROM adjacent a
        WHERE a.cell_lat = floor(f.latitude) AND a.cell_lon = floor(f.longitude)
            AND f.snapshot_time * 1000000 - a.fetch_us BETWEEN 0 AND 3599999999
    ) AS has_near
    FROM records_with_weather f
    WHERE is_candidate
)
SELECT
    floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon, hour_start,
    count(*) AS positions,
    count(*) FILTER (is_uncovered) AS uncovered,
    count(DISTINCT icao24) FILTER (is_uncovered) AS aircraft,
    count(*) FILTER (is_uncovered AND has_near) AS near_covered
FROM checked
GROUP BY ALL
HAVING uncovered > 0
