-- uses: raw_records, enriched_records
SELECT
    e.msg_partition, e.msg_offset, e.icao24, e.callsign, e."timestamp",
    count(r.msg_us) AS raw_matches,
    max(e.msg_us - r.msg_us) // 1000 AS latency_ms
FROM enriched_records e
LEFT JOIN raw_records r
    ON r.icao24 = e.icao24 AND r.callsign = e.callsign AND r."timestamp" = e."timestamp"
    AND e.msg_us - r.msg_us BETWEEN 0 AND 600000000
WHERE e.icao24 IS NOT NULL AND e.callsign IS NOT NULL AND e."timestamp" IS NOT NULL
GROUP BY ALL
