-- uses: aircraft_fixes, nearest_airports
-- Each aircraft's fixes in order, with the airport within 10 km.
SELECT
    icao24, snapshot_time, callsign, on_ground,
    CASE WHEN km <= 10 THEN airport_id END AS airport_id,
    row_number() OVER (PARTITION BY icao24 ORDER BY snapshot_time) AS fix
FROM aircraft_fixes
LEFT JOIN nearest_airports USING (latitude, longitude)
