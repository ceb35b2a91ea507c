-- uses: json_records
SELECT
    risk_level,
    time_bucket(INTERVAL 30 SECOND, arrived) AS window_start,
    window_start + INTERVAL 30 SECOND AS window_end,
    count(*) AS flight_count,
    avg(delay_probability) AS avg_delay_prob,
    avg(temperature) AS avg_temp,
    avg(wind_speed) AS avg_wind_speed
FROM json_records
WHERE topic = 'enriched'
GROUP BY 1, 2
