-- uses: scored_weather
SELECT
    a.airport_id, a.airport_name, r.request_id, w.request_id IS NOT NULL AS weather_found,
    temperature, wind_speed, wind_gusts, clouds, rain, snowfall, weather_code, weather_main,
    risk_level, delay_probability
FROM airports a
LEFT JOIN weather_payloads r ON r.latitude = a.latitude AND r.longitude = a.longitude
LEFT JOIN scored_weather w ON w.request_id = r.request_id
QUALIFY row_number() OVER (
    PARTITION BY a.airport_id ORDER BY r.fetch_time DESC, r.request_id DESC
) = 1
