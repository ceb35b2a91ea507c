-- uses: raw_records
SELECT
    origin_country,
    time_bucket(INTERVAL 30 SECOND, arrived) AS window_start,
    window_start + INTERVAL 30 SECOND AS window_end,
    count(*) AS flight_count,
    avg(baro_altitude * 3.28084) AS avg_altitude_ft,
    avg(velocity * 2.23694) AS avg_speed_mph,
    max(baro_altitude * 3.28084) AS max_altitude_ft
FROM raw_records
WHERE NOT on_ground
GROUP BY 1, 2
