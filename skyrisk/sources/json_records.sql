-- uses: message_documents, archive_documents
-- The typed fields of every message and archived record. A mistyped field is null.
WITH documents AS (
    SELECT * FROM message_documents
    UNION ALL BY NAME
    SELECT 'archive' AS topic, * FROM archive_documents
),
fields AS (
    SELECT
        *,
        [
            CASE WHEN json_type(field) = 'VARCHAR' THEN field ->> '$' END
            FOR field IN json_extract(doc, [
                '$.icao24', '$.callsign', '$.origin_country', '$.fetch_time',
                '$.weather.weather_main', '$.weather.weather_description',
                '$.delay_assessment.risk_level'
            ])
        ] AS texts,
        [
            CASE WHEN json_type(field) IN ('BIGINT', 'UBIGINT') THEN try_cast(field AS BIGINT) END
            FOR field IN json_extract(doc, [
                '$.timestamp', '$.weather.humidity', '$.weather.clouds', '$.weather.weather_code'
            ])
        ] AS wholes,
        [
            CASE WHEN json_type(field) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN field::DOUBLE END
            FOR field IN json_extract(doc, [
                '$.latitude', '$.longitude', '$.baro_altitude', '$.velocity', '$.vertical_rate',
                '$.true_track', '$.weather.temperature', '$.weather.pressure',
                '$.weather.wind_speed', '$.weather.wind_gusts', '$.weather.precipitation',
                '$.weather.rain', '$.weather.snowfall', '$.delay_assessment.delay_probability'
            ])
        ] AS numbers
    FROM documents
)
SELECT
    * EXCLUDE (texts, wholes, numbers),
    doc IS NULL AS malformed,
    texts[1] AS icao24, texts[2] AS callsign, texts[3] AS origin_country, texts[4] AS fetch_time,
    texts[5] AS weather_main, texts[6] AS weather_description, texts[7] AS risk_level,
    wholes[1] AS "timestamp",
    try_cast(wholes[2] AS INT) AS humidity,
    try_cast(wholes[3] AS INT) AS clouds,
    try_cast(wholes[4] AS INT) AS weather_code,
    CASE WHEN wholes[1] BETWEEN -62135596800 AND 253402300799
        THEN DATE '1970-01-01' + floor(wholes[1] / 86400)::INT
    END AS flight_date,
    numbers[1] AS latitude, numbers[2] AS longitude, numbers[3] AS baro_altitude,
    numbers[4] AS velocity, numbers[5] AS vertical_rate, numbers[6] AS true_track,
    numbers[7] AS temperature, numbers[8] AS pressure, numbers[9] AS wind_speed,
    numbers[10] AS wind_gusts, numbers[11] AS precipitation, numbers[12] AS rain,
    numbers[13] AS snowfall, numbers[14] AS delay_probability,
    CASE WHEN json_type(doc, '$.on_ground') = 'BOOLEAN' THEN (doc -> '$.on_ground')::BOOLEAN END
        AS on_ground,
    coalesce(json_type(doc, '$.weather') = 'OBJECT', false) AS has_weather
FROM fields
