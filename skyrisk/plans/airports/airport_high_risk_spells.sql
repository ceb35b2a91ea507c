-- uses: cell_weather
WITH marked AS (
    SELECT
        *,
        lag(risk_level) OVER series = 'HIGH' AND fetch_us - lag(fetch_us) OVER series <= 3600000000
            AS continues
    FROM airports a
    JOIN cell_weather ON cell_lat = floor(a.latitude) AND cell_lon = floor(a.longitude)
    WINDOW series AS (PARTITION BY airport_id ORDER BY fetch_us)
),
numbered AS (
    SELECT
        *,
        sum((continues IS NOT true)::INT) OVER (PARTITION BY airport_id ORDER BY fetch_us) AS spell
    FROM marked
    WHERE risk_level = 'HIGH'
)
SELECT
    airport_id, min(fetch_time) AS spell_start, make_timestamp(max(until_us)) AS spell_end,
    count(*) AS observations, max(wind_gusts) AS max_wind_gusts
FROM numbered
GROUP BY airport_id, spell
