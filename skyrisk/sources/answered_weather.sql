-- The typed measures of every successful weather request.
WITH answers AS (
    SELECT *, json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.current') AS current
    FROM weather_payloads
    WHERE http_status = 200
),
fields AS (
    SELECT
        *,
        [
            CASE WHEN json_type(field) IN ('BIGINT', 'UBIGINT') THEN try_cast(field AS INT) END
            FOR field IN json_extract(current, [
                '$.relative_humidity_2m', '$.wind_direction_10m', '$.cloud_cover', '$.weather_code'
            ])
        ] AS whole,
        [
            CASE WHEN json_type(field) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN field::DOUBLE END
            FOR field IN json_extract(current, [
                '$.temperature_2m', '$.pressure_msl', '$.surface_pressure', '$.wind_speed_10m',
                '$.wind_gusts_10m', '$.precipitation', '$.rain', '$.snowfall'
            ])
        ] AS number
    FROM answers
    WHERE json_type(current) = 'OBJECT'
)
SELECT
    request_id, latitude, longitude, number[1] AS temperature, whole[1] AS humidity,
    number[2] AS pressure, number[3] AS surface_pressure, number[4] AS wind_speed,
    whole[2] AS wind_direction, number[5] AS wind_gusts, whole[3] AS clouds,
    number[6] AS precipitation, number[7] AS rain, number[8] AS snowfall, whole[4] AS weather_code,
    fetch_time
FROM fields
