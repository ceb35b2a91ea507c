-- uses: enriched_records
SELECT
    msg_partition, msg_offset, icao24, callsign, origin_country, latitude, longitude, baro_altitude,
    velocity, temperature, wind_speed, clouds, weather_main AS weather_condition, risk_level,
    delay_probability
FROM enriched_records
