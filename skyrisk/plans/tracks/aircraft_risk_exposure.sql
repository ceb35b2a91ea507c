-- uses: records_with_weather
WITH series AS (
    SELECT * FROM records_with_weather
    WHERE icao24 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY icao24, snapshot_time ORDER BY snapshot_id, pos) = 1
),
lasting AS (
    SELECT
        *,
        lead(snapshot_time) OVER (PARTITION BY icao24 ORDER BY snapshot_time) - snapshot_time
            AS gap,
        CASE WHEN gap <= 300 THEN gap ELSE 0 END AS seconds
    FROM series
)
SELECT
    icao24, flight_date,
    sum(if(risk_level = 'HIGH', seconds, 0))::BIGINT AS high_seconds,
    sum(if(risk_level = 'MEDIUM', seconds, 0))::BIGINT AS medium_seconds,
    sum(if(risk_level = 'LOW', seconds, 0))::BIGINT AS low_seconds,
    sum(if(risk_level IS NULL, seconds, 0))::BIGINT AS unknown_seconds
FROM lasting
WHERE is_candidate
GROUP BY ALL
