-- uses: enriched_records
WITH dated AS (
    SELECT
        coalesce(origin_country, 'Unknown') AS country, date_trunc('hour', arrived) AS hour_start,
        msg_offset, risk_level
    FROM enriched_records
),
hours AS (
    SELECT
        country,
        unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM dated
    GROUP BY country
),
counted AS (
    SELECT
        country, hour_start, count(msg_offset) AS messages,
        count(*) FILTER (risk_level = 'HIGH') AS high
    FROM hours
    LEFT JOIN dated USING (country, hour_start)
    GROUP BY ALL
)
SELECT
    *,
    sum(high) OVER last_day / nullif(sum(messages) OVER last_day, 0) AS high_share_24h,
    high - lag(high, 24) OVER (PARTITION BY country ORDER BY hour_start) AS high_change_24h
FROM counted
WINDOW last_day AS (PARTITION BY country ORDER BY hour_start ROWS 23 PRECEDING)
