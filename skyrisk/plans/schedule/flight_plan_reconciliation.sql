-- uses: latest_plans
WITH tracks AS (
    SELECT
        plan_id, on_ground, snapshot_time, latitude, longitude,
        dense_rank() OVER (PARTITION BY plan_id ORDER BY snapshot_time, snapshot_id, pos) AS place
    FROM latest_plans
    JOIN (FROM flight_states UNION ALL FROM tracked_states) USING (icao24, callsign)
    WHERE on_ground IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
        AND snapshot_time BETWEEN departure - 7200 AND departure + 36000
), airborne AS (
    SELECT plan_id, min(place) AS first_place, min(snapshot_time) AS first_time
    FROM tracks WHERE NOT on_ground
    GROUP BY plan_id
), landings AS (
    SELECT plan_id, snapshot_time AS landing_time, latitude, longitude
    FROM tracks JOIN airborne USING (plan_id)
    WHERE on_ground AND place > first_place
    QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY place) = 1
), landed AS (
    SELECT
        plan_id, airport_id AS landed_id,
        2 * 6371 * asin(sqrt(least(1, abs(
            sin(radians(a.latitude - l.latitude) / 2) ^ 2 + cos(radians(l.latitude))
            * cos(radians(a.latitude)) * sin(radians(a.longitude - l.longitude) / 2) ^ 2
        )))) AS km
    FROM landings l, airports a
    WHERE km <= 10
    QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY km, airport_id) = 1
)
SELECT
    plan_id,
    CASE
        WHEN first_place IS NULL THEN 'unseen'
        WHEN landed_id IS NULL OR airport_id IS NULL THEN 'unresolved'
        WHEN landed_id = destination_id THEN 'arrived'
        ELSE 'diverted'
    END AS status,
    CASE WHEN first_place > 1 THEN first_time END AS takeoff_time,
    landing_time,
    landed_id,
    takeoff_time - departure AS departure_delay_seconds,
    landing_time - planned_arrival AS arrival_delay_seconds
FROM latest_plans
LEFT JOIN airborne USING (plan_id)
LEFT JOIN landings USING (plan_id)
LEFT JOIN landed USING (plan_id)
LEFT JOIN airports ON airport_id = destination_id
