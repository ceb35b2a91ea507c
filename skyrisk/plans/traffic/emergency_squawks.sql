-- uses: stored_records
SELECT
    icao24, callsign, squawk, flight_date,
    count(*) AS records,
    min(snapshot_time) AS first_time,
    max(snapshot_time) AS last_time,
    first(latitude ORDER BY snapshot_time, snapshot_id, pos)
        FILTER (latitude + longitude IS NOT NULL) AS latitude,
    first(longitude ORDER BY snapshot_time, snapshot_id, pos)
        FILTER (latitude + longitude IS NOT NULL) AS longitude,
    bool_or(on_ground IS true) AS seen_on_ground
FROM stored_records
WHERE icao24 IS NOT NULL AND squawk IN ('7500', '7600', '7700')
GROUP BY icao24, callsign, squawk, flight_date
