-- uses: enriched_records
WITH gaps AS (
    SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY icao24 ORDER BY "timestamp") AS gap
    FROM enriched_records
    WHERE icao24 IS NOT NULL AND "timestamp" IS NOT NULL AND risk_level = 'HIGH'
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 300) OVER (PARTITION BY icao24 ORDER BY "timestamp") AS episode
    FROM gaps
)
SELECT
    icao24, min("timestamp") AS start_time, max("timestamp") AS end_time, count(*) AS alerts,
    max(wind_speed) AS max_wind_speed
FROM numbered
GROUP BY icao24, episode
