-- uses: scored_observations
SELECT
    observation_id, weather_code, weather_main,
    CASE weather_code
        WHEN 0 THEN 'Clear sky' WHEN 1 THEN 'Mainly clear'
        WHEN 2 THEN 'Partly cloudy' WHEN 3 THEN 'Overcast'
        WHEN 45 THEN 'Foggy' WHEN 48 THEN 'Depositing rime fog'
        WHEN 51 THEN 'Light drizzle' WHEN 53 THEN 'Moderate drizzle' WHEN 55 THEN 'Dense drizzle'
        WHEN 61 THEN 'Slight rain' WHEN 63 THEN 'Moderate rain' WHEN 65 THEN 'Heavy rain'
        WHEN 71 THEN 'Slight snow' WHEN 73 THEN 'Moderate snow' WHEN 75 THEN 'Heavy snow'
        WHEN 77 THEN 'Snow grains'
        WHEN 80 THEN 'Slight rain showers' WHEN 81 THEN 'Moderate rain showers'
        WHEN 82 THEN 'Violent rain showers'
        WHEN 85 THEN 'Slight snow showers' WHEN 86 THEN 'Heavy snow showers'
        WHEN 95 THEN 'Thunderstorm' WHEN 96 THEN 'Thunderstorm with slight hail'
        WHEN 99 THEN 'Thunderstorm with heavy hail'
        ELSE 'Unknown'
    END AS weather_description
FROM scored_observations
