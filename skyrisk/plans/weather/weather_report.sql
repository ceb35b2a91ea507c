-- uses: assess_weather_risk, describe_weather_codes, wind_texts
SELECT
    observation_id,
    '(' || round(latitude::VARCHAR::DECIMAL(38, 20), 2)
        || ', ' || round(longitude::VARCHAR::DECIMAL(38, 20), 2) || ')' AS location,
    weather_main || ' - ' || weather_description AS conditions,
    wind,
    CASE WHEN wind_gusts > 0 THEN gusts END AS gusts,
    wind_direction,
    CASE WHEN precipitation > 0 THEN precipitation END AS precipitation_mm,
    CASE WHEN rain > 0 THEN rain END AS rain_mm,
    CASE WHEN snowfall > 0 THEN snowfall END AS snowfall_mm,
    risk_level,
    CASE risk_level WHEN 'HIGH' THEN 70 WHEN 'MEDIUM' THEN 30 ELSE 10 END AS delay_percent,
    CASE risk_level WHEN 'LOW' THEN 'Good flying conditions' ELSE risk_factors END AS remarks
FROM weather_observations
JOIN assess_weather_risk USING (observation_id)
JOIN describe_weather_codes USING (observation_id, weather_main)
JOIN wind_texts USING (observation_id)
