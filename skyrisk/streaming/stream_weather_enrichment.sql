-- uses: raw_records, cell_weather
SELECT
    msg_partition, msg_offset, icao24, observation_id, w.temperature, w.risk_level,
    w.delay_probability
FROM raw_records f
JOIN cell_weather w
    ON cell_lat = floor(f.latitude) AND cell_lon = floor(f.longitude)
    AND "timestamp"::HUGEINT * 1000000 BETWEEN fetch_us AND until_us - 1
WHERE on_ground IS NOT true AND f.latitude <> 0 AND f.longitude <> 0 AND icao24 IS NOT NULL
