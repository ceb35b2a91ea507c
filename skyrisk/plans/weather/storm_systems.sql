-- uses: scored_observations
WITH RECURSIVE stormy AS (
    SELECT cell_lat, cell_lon, date_trunc('hour', fetch_time) AS hour_start, observation_id AS id
    FROM scored_observations
    QUALIFY risk_level = 'HIGH' AND row_number() OVER (
        PARTITION BY cell_lat, cell_lon, hour_start ORDER BY fetch_us DESC, observation_id DESC
    ) = 1
),
touching AS (
    SELECT a.id AS here, b.id AS there
    FROM stormy a
    JOIN stormy b
        ON abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) <= 1
        AND b.hour_start BETWEEN a.hour_start - INTERVAL 1 HOUR AND a.hour_start + INTERVAL 1 HOUR
),
reached(id, origin) AS (
    SELECT id, id FROM stormy
    UNION
    SELECT there, origin FROM reached JOIN touching ON here = id WHERE origin < there
)
SELECT
    cell_lat, cell_lon, hour_start, system_id,
    count(*) OVER storm AS system_size,
    min(hour_start) OVER storm AS first_hour,
    max(hour_start) OVER storm AS last_hour
FROM stormy
JOIN (SELECT id, min(origin) AS system_id FROM reached GROUP BY id) USING (id)
WINDOW storm AS (PARTITION BY system_id)
