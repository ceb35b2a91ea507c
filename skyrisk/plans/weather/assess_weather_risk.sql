-- uses: scored_observations, wind_texts
SELECT
    observation_id, weather_main, risk_level,
    concat_ws(
        ', ',
        CASE WHEN clouds > 90 THEN 'Heavy cloud cover: ' || clouds || '%' END,
        CASE WHEN wind_speed > 15 THEN 'High winds: ' || wind END,
        CASE WHEN wind_gusts > 20 THEN 'Wind gusts: ' || gusts END,
        CASE WHEN weather_main IN ('Thunderstorm', 'Snow') THEN 'Severe weather: ' || weather_main
        END,
        CASE WHEN weather_main = 'Rain' AND rain > 5 THEN 'Heavy rain: ' || rain || 'mm/h' END,
        CASE WHEN weather_main = 'Fog' THEN 'Low visibility: Fog' END,
        CASE WHEN snowfall > 0 THEN 'Snowfall: ' || snowfall || 'mm' END
    ) AS risk_factors,
    delay_probability
FROM scored_observations
JOIN wind_texts USING (observation_id)
