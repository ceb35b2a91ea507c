-- uses: enriched_records
SELECT
    row_number() OVER (ORDER BY arrival DESC)::INT AS place,
    coalesce(callsign, 'N/A') AS callsign,
    round(coalesce(baro_altitude, 0) * 3.28084)::BIGINT AS altitude_ft,
    round(coalesce(velocity, 0) * 2.237)::BIGINT AS speed_mph,
    round(coalesce(temperature, 0)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS temp_c,
    coalesce(risk_level, 'UNKNOWN') AS risk,
    CASE risk_level WHEN 'HIGH' THEN 'badge-high' WHEN 'MEDIUM' THEN 'badge-medium' ELSE 'badge-low'
    END AS badge
FROM enriched_records
QUALIFY place <= 20
