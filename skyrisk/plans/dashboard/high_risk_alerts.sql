-- uses: enriched_records
SELECT
    msg_partition, msg_offset, callsign, origin_country, latitude, longitude, temperature,
    wind_speed, weather_main AS weather_condition, delay_probability
FROM enriched_records
WHERE risk_level = 'HIGH'
