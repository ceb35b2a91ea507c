-- uses: records_with_weather
SELECT
    snapshot_id, pos, icao24, latitude, longitude, snapshot_time, observation_id, temperature,
    wind_speed, clouds, weather_main, risk_level, delay_probability
FROM records_with_weather
WHERE is_candidate AND observation_id IS NOT NULL
