-- uses: stored_records
SELECT
    snapshot_id,
    row_number() OVER (PARTITION BY snapshot_id ORDER BY pos)::INT AS flight_number,
    count(*) OVER (PARTITION BY snapshot_id) AS total_flights,
    callsign, origin_country, latitude, longitude,
    round(baro_altitude * 3.28084)::BIGINT AS altitude_ft,
    round(velocity * 2.23694)::BIGINT AS speed_mph,
    true_track, vertical_rate
FROM stored_records
QUALIFY flight_number <= 10 AND on_ground IS NOT true
