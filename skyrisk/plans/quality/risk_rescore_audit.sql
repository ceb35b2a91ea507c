-- uses: enriched_records
SELECT
    msg_partition, msg_offset, icao24, risk_level AS stated_level,
    CASE
        WHEN snowfall > 0 THEN 'HIGH'
        WHEN weather_code IN (45, 48, 71, 73, 75, 77, 85, 86, 95, 96, 99) THEN 'HIGH'
        WHEN rain > 5 AND weather_code IN (61, 63, 65, 80, 81, 82) THEN 'MEDIUM'
        WHEN wind_gusts > 20 OR wind_speed > 20 THEN 'HIGH'
        WHEN wind_speed > 15 OR clouds > 90 THEN 'MEDIUM'
        ELSE 'LOW'
    END AS rescored_level,
    CASE
        WHEN stated_level IN ('LOW', 'MEDIUM', 'HIGH') IS NOT true THEN 'invalid'
        WHEN stated_level = 'LOW' OR rescored_level = 'HIGH' THEN 'understated'
        ELSE 'overstated'
    END AS direction
FROM enriched_records
WHERE has_weather AND stated_level IS DISTINCT FROM rescored_level
