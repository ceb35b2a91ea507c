-- uses: published_samples
SELECT
    risk_level,
    time_bucket(INTERVAL 30 SECOND, fetch_time) AS window_start,
    count(*) AS flight_count,
    avg(delay_probability) AS avg_delay_prob,
    avg(temperature) AS avg_temp,
    avg(wind_speed) AS avg_wind_speed
FROM published_samples
GROUP BY 1, 2
