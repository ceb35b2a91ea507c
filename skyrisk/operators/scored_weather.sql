-- uses: answered_weather
-- Observations and answered requests with their cell, condition group and risk.
SELECT
    * REPLACE (make_timestamp(epoch_us(fetch_time)) AS fetch_time),
    epoch_us(fetch_time) AS fetch_us,
    floor(latitude)::INT AS cell_lat,
    floor(longitude)::INT AS cell_lon,
    CASE
        WHEN weather_code IN (0, 1) THEN 'Clear'
        WHEN weather_code IN (2, 3) THEN 'Clouds'
        WHEN weather_code IN (45, 48) THEN 'Fog'
        WHEN weather_code IN (51, 53, 55) THEN 'Drizzle'
        WHEN weather_code IN (61, 63, 65, 80, 81, 82) THEN 'Rain'
        WHEN weather_code IN (71, 73, 75, 77, 85, 86) THEN 'Snow'
        WHEN weather_code IN (95, 96, 99) THEN 'Thunderstorm'
        ELSE 'Unknown'
    END AS weather_main,
    CASE
        WHEN snowfall > 0 OR weather_main IN ('Fog', 'Snow', 'Thunderstorm') THEN 'HIGH'
        WHEN rain > 5 AND weather_main = 'Rain' THEN 'MEDIUM'
        WHEN wind_gusts > 20 OR wind_speed > 20 THEN 'HIGH'
        WHEN wind_speed > 15 OR clouds > 90 THEN 'MEDIUM'
        ELSE 'LOW'
    END AS risk_level,
    (CASE risk_level WHEN 'HIGH' THEN 0.7 WHEN 'MEDIUM' THEN 0.3 ELSE 0.1 END)::DOUBLE
        AS delay_probability
FROM (SELECT * FROM weather_observations UNION ALL BY NAME SELECT * FROM answered_weather)
