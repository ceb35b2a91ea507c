-- uses: enriched_records
SELECT *, row_number() OVER (ORDER BY point_time DESC) <= 50 AS on_chart
FROM (
    SELECT
        date_trunc('second', arrived) AS point_time,
        strftime(arrived, '%H:%M:%S') AS label,
        count(*) FILTER (risk_level = 'HIGH') OVER so_far AS high,
        count(*) FILTER (risk_level = 'MEDIUM') OVER so_far AS medium,
        count(*) FILTER (risk_level = 'LOW') OVER so_far AS low
    FROM enriched_records
    WINDOW so_far AS (ORDER BY msg_us, msg_partition, msg_offset)
    QUALIFY row_number() OVER (PARTITION BY point_time ORDER BY arrival) = 1
)
