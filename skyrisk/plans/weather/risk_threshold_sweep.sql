-- uses: scored_observations
WITH graded AS (
    SELECT
        cloud_limit, wind_limit, gale_limit, rain_limit, risk_level,
        CASE
            WHEN observation_id IS NULL THEN NULL
            WHEN snowfall > 0 OR weather_main IN ('Fog', 'Snow', 'Thunderstorm') THEN 'HIGH'
            WHEN rain > rain_limit AND weather_main = 'Rain' THEN 'MEDIUM'
            WHEN wind_gusts > gale_limit OR wind_speed > gale_limit THEN 'HIGH'
            WHEN wind_speed > wind_limit OR clouds > cloud_limit THEN 'MEDIUM'
            ELSE 'LOW'
        END AS level
    FROM (
        SELECT *
        FROM (SELECT unnest([80, 90, 95]) AS cloud_limit),
            (SELECT unnest([10, 12, 15]) AS wind_limit),
            (SELECT unnest([17, 20, 25]) AS gale_limit),
            (SELECT unnest([2, 5]) AS rain_limit)
    )
    LEFT JOIN scored_observations ON true
)
SELECT
    cloud_limit, wind_limit, gale_limit, rain_limit,
    count(*) FILTER (level = 'HIGH') AS high,
    count(*) FILTER (level = 'MEDIUM') AS medium,
    count(*) FILTER (level = 'LOW') AS low,
    count(*) FILTER (level <> risk_level) AS changed
FROM graded
GROUP BY ALL
