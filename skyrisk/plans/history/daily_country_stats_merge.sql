-- uses: stored_records
SELECT
    flight_date, origin_country, count(*) AS flight_count, count(DISTINCT icao24) AS aircraft,
    avg(baro_altitude * 3.28084) AS avg_altitude_ft,
    avg(velocity * 2.23694) AS avg_speed_mph,
    max(baro_altitude * 3.28084) AS max_altitude_ft
FROM stored_records
WHERE NOT on_ground
GROUP BY ALL
