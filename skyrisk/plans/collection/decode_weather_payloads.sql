-- uses: scored_weather
SELECT
    request_id, latitude, longitude, temperature, humidity, pressure, surface_pressure, wind_speed,
    wind_direction, wind_gusts, clouds, precipitation, rain, snowfall, weather_code, weather_main,
    fetch_time
FROM scored_weather
WHERE request_id IS NOT NULL
