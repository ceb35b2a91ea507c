-- Per aircraft and snapshot time, the first record that has a position and a ground flag.
SELECT * FROM flight_states
WHERE icao24 IS NOT NULL AND on_ground IS NOT NULL AND latitude + longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY icao24, snapshot_time ORDER BY snapshot_id, pos) = 1
