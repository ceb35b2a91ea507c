-- uses: latest_plans, raw_records
WITH estimates AS (
    SELECT
        plan_id, msg_partition, msg_offset,
        "timestamp" AS position_time,
        2 * 6371 * asin(sqrt(least(1, abs(
            sin(radians(a.latitude - r.latitude) / 2) ^ 2 + cos(radians(r.latitude))
            * cos(radians(a.latitude)) * sin(radians(a.longitude - r.longitude) / 2) ^ 2
        )))) AS remaining_km,
        position_time + round(1000 * remaining_km / velocity)::BIGINT AS estimated_arrival,
        estimated_arrival - planned_arrival AS delay_seconds
    FROM latest_plans
    JOIN raw_records r USING (icao24, callsign)
    JOIN airports a ON airport_id = destination_id
    WHERE NOT on_ground AND velocity > 0 AND r.latitude <> 0 AND r.longitude <> 0
        AND "timestamp" BETWEEN departure - 7200 AND departure + 36000
        AND planned_arrival IS NOT NULL
)
SELECT
    * EXCLUDE (msg_partition, msg_offset),
    min(position_time) FILTER (delay_seconds >= 900) OVER (PARTITION BY plan_id) AS first_late_time
FROM estimates
QUALIFY row_number() OVER (
    PARTITION BY plan_id ORDER BY position_time DESC, msg_partition DESC, msg_offset DESC
) = 1
