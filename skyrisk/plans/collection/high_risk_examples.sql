-- uses: json_records
SELECT
    file_name,
    row_number() OVER (PARTITION BY file_name ORDER BY pos)::INT AS place,
    callsign,
    round(latitude::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS latitude,
    round(longitude::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS longitude,
    baro_altitude AS altitude_m,
    weather_description AS description,
    CASE WHEN json_type(doc, '$.delay_assessment.risk_factors') = 'ARRAY' THEN
        coalesce(array_to_string(doc ->> '$.delay_assessment.risk_factors[*]', ', '), '')
    END AS risk_factors
FROM json_records
WHERE topic = 'archive' AND risk_level = 'HIGH'
QUALIFY place <= 3
