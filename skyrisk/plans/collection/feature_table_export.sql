-- uses: enriched_records
SELECT
    nullif(callsign, '') AS callsign, nullif(origin_country, '') AS origin_country, latitude,
    longitude, baro_altitude AS altitude_m, velocity AS velocity_ms,
    vertical_rate AS vertical_rate_ms, true_track AS heading_deg, temperature AS temperature_c,
    humidity AS humidity_pct, pressure AS pressure_hpa, wind_speed AS wind_speed_ms,
    wind_gusts AS wind_gusts_ms, clouds AS cloud_cover_pct, precipitation AS precipitation_mm,
    nullif(weather_main, '') AS weather_condition, nullif(risk_level, '') AS delay_risk,
    delay_probability, "timestamp", nullif(fetch_time, '') AS fetch_time
FROM enriched_records
