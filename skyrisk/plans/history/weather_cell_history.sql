-- uses: cell_weather
SELECT
    cell_lat, cell_lon, fetch_time AS valid_from, make_timestamp(until_us) AS valid_to,
    observation_id, temperature, wind_speed, weather_code
FROM cell_weather
