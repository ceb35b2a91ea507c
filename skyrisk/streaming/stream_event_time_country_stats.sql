-- uses: raw_records
SELECT
    origin_country,
    make_timestamp("timestamp" // 30 * 30000000) AS window_start,
    count(*) AS flight_count,
    avg(baro_altitude * 3.28084) AS avg_altitude_ft,
    avg(velocity * 2.23694) AS avg_speed_mph
FROM raw_records
WHERE NOT on_ground AND msg_us - "timestamp"::HUGEINT * 1000000 BETWEEN 0 AND 600000000
GROUP BY 1, 2
