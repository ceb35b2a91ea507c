-- uses: records_with_weather
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY snapshot_id ORDER BY pos) - 1 AS i,
        nullif(count(*) OVER (PARTITION BY snapshot_id) // 10, 0) AS step
    FROM records_with_weather
    WHERE is_candidate
),
counted AS (
    SELECT
        flight_date, risk_level, count(*) AS all_rows,
        count(*) FILTER (i % step = 0 AND i <= 9 * step) AS sampled_rows
    FROM numbered
    WHERE risk_level IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    all_rows / sum(all_rows) OVER (PARTITION BY flight_date) AS all_share,
    sampled_rows / nullif(sum(sampled_rows) OVER (PARTITION BY flight_date), 0) AS sampled_share
FROM counted
