-- uses: latest_plans, cell_weather
WITH routes AS (
    SELECT
        plan_id, departure * 1000000 AS departure_us,
        o.latitude AS lat_a, o.longitude AS lon_a, d.latitude AS lat_b, d.longitude AS lon_b,
        greatest(1, ceil(2 * 6371 / 50 * asin(sqrt(least(1,
            sin(radians(lat_b - lat_a) / 2) ^ 2
            + cos(radians(lat_a)) * cos(radians(lat_b)) * sin(radians(lon_b - lon_a) / 2) ^ 2
        )))))::INT AS n
    FROM latest_plans
    JOIN airports o ON o.airport_id = origin_id
    JOIN airports d ON d.airport_id = destination_id
    WHERE departure IS NOT NULL
), route_points AS (
    SELECT
        *,
        floor(round(lat_a + (lat_b - lat_a) * i / n, 8)) AS north,
        floor(round(lon_a + (lon_b - lon_a) * i / n, 8)) AS east
    FROM routes, unnest(range(n + 1)) AS t(i)
)
SELECT
    plan_id,
    count(*)::INT AS points,
    count(risk_level)::INT AS known_points,
    (count(*) FILTER (risk_level = 'HIGH'))::INT AS high_points,
    max(risk_level) FILTER (i = 0) AS origin_level,
    max(risk_level) FILTER (i = n) AS destination_level,
    arg_max(risk_level, list_position(['LOW', 'MEDIUM', 'HIGH'], risk_level)) AS route_level,
    CASE route_level WHEN 'HIGH' THEN 0.7 WHEN 'MEDIUM' THEN 0.3 WHEN 'LOW' THEN 0.1 END::DOUBLE
        AS delay_probability
FROM route_points LEFT JOIN cell_weather
    ON cell_lat = north AND cell_lon = east AND departure_us >= fetch_us AND departure_us < until_us
GROUP BY plan_id
