-- uses: scored_observations
WITH fired AS (
    SELECT risk_level, [
        CASE WHEN clouds > 90 THEN 'MEDIUM' END,
        CASE WHEN wind_speed > 20 THEN 'HIGH' WHEN wind_speed > 15 THEN 'MEDIUM' END,
        CASE WHEN wind_gusts > 20 THEN 'HIGH' END,
        CASE WHEN weather_main IN ('Snow', 'Thunderstorm') THEN 'HIGH' END,
        CASE WHEN weather_main = 'Rain' AND rain > 5 THEN 'MEDIUM' END,
        CASE WHEN weather_main = 'Fog' THEN 'HIGH' END,
        CASE WHEN snowfall > 0 THEN 'HIGH' END
    ] AS levels
    FROM scored_observations
),
combined AS (
    SELECT
        coalesce(array_to_string([n FOR n IN range(1, 8) IF levels[n] IS NOT NULL], ','), '')
            AS rules,
        risk_level,
        CASE
            WHEN list_contains(levels, 'HIGH') THEN 'HIGH'
            WHEN list_contains(levels, 'MEDIUM') THEN 'MEDIUM'
            ELSE 'LOW'
        END AS highest_level
    FROM fired
)
SELECT
    *,
    count(*) AS observations,
    count(*) / (SELECT count(*) FROM weather_observations) AS share,
    risk_level <> highest_level AS lowered
FROM combined
GROUP BY rules, risk_level, highest_level
