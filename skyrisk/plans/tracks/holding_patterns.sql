WITH headings AS (
    SELECT * FROM flight_states
    WHERE icao24 IS NOT NULL AND NOT on_ground AND true_track IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY icao24, snapshot_time ORDER BY snapshot_id, pos) = 1
),
steps AS (
    SELECT
        icao24,
        row_number() OVER track AS step,
        lag(snapshot_time) OVER track AS start_time,
        snapshot_time AS end_time,
        lag(callsign) OVER track AS callsign,
        (round(100 * (true_track - lag(true_track) OVER track))::BIGINT % 36000 + 54000) % 36000
            - 18000 AS turn
    FROM headings
    WINDOW track AS (PARTITION BY icao24 ORDER BY snapshot_time)
),
turning AS (
    SELECT
        *,
        CASE WHEN turn > 0 THEN 'right' ELSE 'left' END AS direction,
        step - row_number() OVER (PARTITION BY icao24, turn > 0 ORDER BY step) AS run
    FROM steps
    WHERE end_time - start_time <= 120 AND abs(turn) >= 2000
)
SELECT
    icao24, min(start_time) AS start_time, max(end_time) AS end_time,
    first(callsign ORDER BY step) AS callsign, direction, abs(sum(turn)) / 100 AS turned_degrees
FROM turning
GROUP BY icao24, direction, run
HAVING turned_degrees >= 360
