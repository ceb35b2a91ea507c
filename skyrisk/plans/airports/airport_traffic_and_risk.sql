-- uses: stored_records, nearest_airports, scored_observations
WITH traffic AS (
    SELECT
        airport_id, hour_start, count(*) AS positions, count(*) FILTER (on_ground) AS grounded,
        count(DISTINCT icao24) AS aircraft
    FROM stored_records
    JOIN nearest_airports USING (latitude, longitude)
    GROUP BY ALL
)
SELECT
    t.*, count(observation_id) AS observations, avg((risk_level = 'HIGH')::INT) AS high_share
FROM traffic t
JOIN airports a USING (airport_id)
LEFT JOIN scored_observations
    ON cell_lat = floor(a.latitude) AND cell_lon = floor(a.longitude)
    AND date_trunc('hour', fetch_time) = hour_start
GROUP BY ALL
