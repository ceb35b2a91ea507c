-- uses: json_records
SELECT
    file_name,
    count(pos) AS total,
    count(*) FILTER (risk_level = 'HIGH') AS high_risk,
    count(*) FILTER (risk_level = 'MEDIUM') AS medium_risk,
    count(*) FILTER (risk_level = 'LOW') AS low_risk,
    ((2000 * high_risk + total) // nullif(2 * total, 0)) / 10 AS high_pct,
    ((2000 * medium_risk + total) // nullif(2 * total, 0)) / 10 AS medium_pct,
    ((2000 * low_risk + total) // nullif(2 * total, 0)) / 10 AS low_pct
FROM json_records
WHERE topic = 'archive'
GROUP BY file_name
