-- uses: polled_candidates
SELECT
    poll_id, pos, callsign, origin_country, latitude, longitude, baro_altitude AS altitude_m,
    velocity AS velocity_ms, vertical_rate AS vertical_rate_ms, true_track AS heading_deg,
    temperature AS temperature_c, humidity AS humidity_pct, pressure AS pressure_hpa,
    wind_speed AS wind_speed_ms, wind_gusts AS wind_gusts_ms, clouds AS cloud_cover_pct,
    precipitation AS precipitation_mm, weather_main AS weather_condition, risk_level AS delay_risk,
    delay_probability, snapshot_time AS "timestamp", fetch_time
FROM polled_candidates
WHERE i % greatest(1, n // 30) = 0 AND i < 30 * greatest(1, n // 30)
