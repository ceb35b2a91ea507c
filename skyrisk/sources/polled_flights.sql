-- The typed state vectors of all successful polls.
WITH polls AS (
    SELECT poll_id, fetch_time, CASE WHEN json_valid(payload) THEN payload END AS doc
    FROM state_payloads
    WHERE http_status = 200
),
vectors AS (
    SELECT
        poll_id,
        make_timestamp(epoch_us(fetch_time)) AS fetch_time,
        CASE
            WHEN json_type(doc, '$.time') IN ('BIGINT', 'UBIGINT') THEN (doc -> '$.time')::BIGINT
            ELSE floor(epoch(fetch_time))::BIGINT
        END AS snapshot_time,
        unnest(json_extract(doc, '$.states[*]')) AS vector,
        generate_subscripts(json_extract(doc, '$.states[*]'), 1) - 1 AS pos
    FROM polls
),
slots AS (
    SELECT
        *,
        json_extract(vector, '$[*]') AS slot,
        [CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' END FOR v IN slot] AS text,
        [CASE WHEN json_type(v) = 'BOOLEAN' THEN v::BOOLEAN END FOR v IN slot] AS flag,
        [CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT') THEN v::BIGINT END FOR v IN slot] AS whole,
        [CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN v::DOUBLE END FOR v IN slot]
            AS number
    FROM vectors
)
SELECT
    poll_id, pos, text[1] AS icao24,
    CASE WHEN text[2] <> '' THEN regexp_replace(text[2], '^[\s\pZ]+|[\s\pZ]+$', '', 'g') ELSE 'N/A'
    END AS callsign,
    text[3] AS origin_country, whole[4] AS time_position, whole[5] AS last_contact,
    number[6] AS longitude, number[7] AS latitude, number[8] AS baro_altitude, flag[9] AS on_ground,
    number[10] AS velocity, number[11] AS true_track, number[12] AS vertical_rate,
    CASE WHEN json_type(slot[13]) = 'ARRAY' THEN trim(slot[13]::VARCHAR, '[]') END AS sensors,
    number[14] AS geo_altitude, text[15] AS squawk, flag[16] AS spi,
    try_cast(whole[17] AS INT) AS position_source, snapshot_time, fetch_time
FROM slots
