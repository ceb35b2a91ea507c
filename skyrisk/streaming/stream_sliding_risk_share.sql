-- uses: enriched_records
SELECT
    (floor(latitude / 5) * 5)::INT AS south,
    (floor(longitude / 5) * 5)::INT AS west,
    date_trunc('minute', arrived) - to_minutes(back) AS window_start,
    count(*) AS messages,
    count(*) FILTER (risk_level = 'HIGH') AS high,
    high / messages AS high_share,
    max(wind_speed) AS max_wind_speed
FROM enriched_records, range(5) AS minutes(back)
WHERE latitude + longitude IS NOT NULL
GROUP BY 1, 2, 3
