-- uses: cell_weather
WITH hours AS (
    SELECT 3600000000 * unnest(generate_series(
        (min(fetch_us) + 3599999999) // 3600000000, max(fetch_us) // 3600000000
    )) AS check_us
    FROM cell_weather
)
SELECT
    airport_id, make_timestamp(check_us) AS check_time, observation_id IS NOT NULL AS weather_found,
    observation_id, temperature, wind_speed, risk_level, delay_probability
FROM (SELECT * FROM airports, hours) a
LEFT JOIN cell_weather w
    ON cell_lat = floor(a.latitude) AND cell_lon = floor(a.longitude)
    AND fetch_us <= check_us AND check_us < until_us
