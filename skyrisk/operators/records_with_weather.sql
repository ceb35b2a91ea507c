-- uses: stored_records, cell_weather
SELECT
    f.*, w.observation_id, w.temperature, w.wind_speed, w.clouds, w.weather_main, w.risk_level,
    w.delay_probability
FROM stored_records f
LEFT JOIN cell_weather w
    ON w.cell_lat = floor(f.latitude) AND w.cell_lon = floor(f.longitude)
    AND w.fetch_us <= f.snapshot_time * 1000000 AND f.snapshot_time * 1000000 < w.until_us
