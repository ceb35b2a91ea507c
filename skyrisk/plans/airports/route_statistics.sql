-- uses: flown_trips
SELECT
    origin_id, destination_id, count(*) AS trips, count(DISTINCT icao24) AS aircraft,
    median_seconds, count(*) FILTER (seconds >= median_seconds + 900) AS slow_trips
FROM (
    SELECT *, median(seconds) OVER (PARTITION BY origin_id, destination_id) AS median_seconds
    FROM flown_trips
)
GROUP BY ALL
