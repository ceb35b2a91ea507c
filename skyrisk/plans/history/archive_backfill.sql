-- uses: json_records
SELECT
    icao24, callsign, "timestamp", flight_date, file_name, latitude, longitude, temperature,
    wind_speed, risk_level
FROM json_records
WHERE topic = 'archive' AND icao24 IS NOT NULL AND "timestamp" IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY icao24, callsign, "timestamp" ORDER BY file_name DESC, pos
) = 1
