-- uses: stored_records
WITH flying AS (
    SELECT * FROM stored_records
    WHERE is_candidate AND abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT
    a.snapshot_id, a.pos AS pos_a, b.pos AS pos_b, a.icao24 AS icao24_a, b.icao24 AS icao24_b,
    2 * 6371 * asin(sqrt(least(1,
        sin(radians(b.latitude - a.latitude) / 2) ^ 2 + cos(radians(a.latitude))
        * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2
    ))) AS distance_km,
    abs(a.baro_altitude - b.baro_altitude) AS altitude_gap_m
FROM flying a
JOIN flying b ON a.snapshot_id = b.snapshot_id AND a.pos < b.pos
WHERE altitude_gap_m < 300 AND distance_km < 9.26
