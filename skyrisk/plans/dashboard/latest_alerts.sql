-- uses: enriched_records
SELECT
    row_number() OVER (ORDER BY arrival)::INT AS place,
    coalesce(callsign, 'N/A') AS callsign,
    coalesce(origin_country, 'Unknown') AS country,
    coalesce(temperature, 0) AS temp,
    coalesce(wind_speed, 0) AS wind,
    coalesce(weather_main, 'Unknown') AS condition,
    coalesce(delay_probability * 100, 0) AS probability
FROM (SELECT * FROM enriched_records WHERE risk_level = 'HIGH' ORDER BY arrival DESC LIMIT 10)
