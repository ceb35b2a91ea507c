-- uses: json_records
SELECT
    batch_time,
    row_number() OVER so_far AS batch_number,
    raw_count,
    enriched_count,
    sum(raw_count) OVER so_far::BIGINT AS raw_total,
    sum(enriched_count) OVER so_far::BIGINT AS enriched_total
FROM (
    SELECT
        "timestamp" AS batch_time,
        count(*) FILTER (topic = 'raw') AS raw_count,
        count(*) FILTER (topic = 'enriched') AS enriched_count
    FROM json_records
    WHERE topic <> 'archive' AND "timestamp" IS NOT NULL
    GROUP BY 1
)
WINDOW so_far AS (ORDER BY batch_time)
