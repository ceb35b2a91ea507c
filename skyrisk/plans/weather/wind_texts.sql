-- Each observation's wind and gusts as people read them.
SELECT
    observation_id,
    round(wind_speed::VARCHAR::DECIMAL(38, 20), 1)
        || 'm/s (' || round(wind_speed * 2.237)::BIGINT || 'mph)' AS wind,
    round(wind_gusts::VARCHAR::DECIMAL(38, 20), 1)
        || 'm/s (' || round(wind_gusts * 2.237)::BIGINT || 'mph)' AS gusts
FROM weather_observations
