-- uses: enriched_records
SELECT
    row_number() OVER (ORDER BY arrival)::INT AS place,
    coalesce(callsign, 'N/A') AS callsign,
    coalesce(baro_altitude, 0) AS altitude,
    coalesce(velocity, 0) AS velocity,
    coalesce(risk_level, 'UNKNOWN') AS risk,
    coalesce(temperature, 0) AS temp
FROM (SELECT * FROM enriched_records ORDER BY arrival DESC LIMIT 100)
