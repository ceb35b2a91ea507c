-- uses: airport_movements, cell_weather
SELECT
    airport_id, risk_level, count(*) AS turnarounds,
    avg(ground_seconds) AS avg_ground_seconds,
    max(ground_seconds) AS max_ground_seconds
FROM airport_movements
JOIN airports a USING (airport_id)
LEFT JOIN cell_weather
    ON cell_lat = floor(a.latitude) AND cell_lon = floor(a.longitude)
    AND fetch_us <= movement_time * 1000000 AND movement_time * 1000000 < until_us
WHERE ground_seconds IS NOT NULL
GROUP BY ALL
