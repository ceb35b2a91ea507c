-- uses: storm_systems, stored_records
SELECT
    system_id, system_size, first_hour, last_hour,
    count(*) AS positions,
    count(DISTINCT (icao24, callsign)) FILTER (icao24 IS NOT NULL) AS flights
FROM stored_records f
JOIN storm_systems s
    ON cell_lat = floor(latitude) AND cell_lon = floor(longitude) AND s.hour_start = f.hour_start
WHERE is_candidate
GROUP BY ALL
