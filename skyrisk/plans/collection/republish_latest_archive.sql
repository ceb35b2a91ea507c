-- uses: json_records
SELECT
    file_name, pos, icao24 AS msg_key, callsign, "timestamp", temperature, wind_speed,
    coalesce(risk_level, 'UNKNOWN') AS risk_level
FROM json_records
WHERE icao24 IS NOT NULL AND file_name = (
    SELECT max(file_name) FROM archive_files
    WHERE starts_with(file_name, 'enriched_flights_') AND ends_with(file_name, '.json')
)
