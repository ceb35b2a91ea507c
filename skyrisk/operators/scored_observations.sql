-- uses: scored_weather
SELECT * FROM scored_weather WHERE observation_id IS NOT NULL
