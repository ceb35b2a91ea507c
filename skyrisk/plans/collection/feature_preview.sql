-- uses: json_records
SELECT
    file_name, pos, callsign, temperature AS temperature_c, wind_speed AS wind_speed_ms,
    weather_main AS weather_condition, risk_level AS delay_risk
FROM json_records
WHERE topic = 'archive' AND pos < 10
