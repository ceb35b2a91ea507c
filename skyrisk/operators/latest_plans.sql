-- The version of each flight's plan that counts, with its times in epoch seconds.
SELECT
    *,
    epoch_us(scheduled_departure) // 1000000 AS departure,
    epoch_us(scheduled_arrival) // 1000000 AS planned_arrival
FROM flight_plans
WHERE icao24 IS NOT NULL AND callsign IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY icao24, callsign, flight_date ORDER BY filed_at DESC, plan_id DESC
) = 1
