-- uses: enriched_records
SELECT
    "timestamp" AS batch_time,
    coalesce(risk_level, 'UNKNOWN') AS risk_level,
    count(*) AS messages,
    sum(count(*)) OVER (PARTITION BY "timestamp")::BIGINT AS batch_total
FROM enriched_records
GROUP BY 1, 2
