SELECT
    snapshot_id, pos, icao24, origin_country,
    baro_altitude * 3.28084 AS altitude_ft,
    velocity * 2.23694 AS speed_mph,
    CASE WHEN baro_altitude < 3000 THEN 'Low' WHEN baro_altitude < 10000 THEN 'Medium' ELSE 'High'
    END AS altitude_category
FROM flight_states
WHERE NOT on_ground
