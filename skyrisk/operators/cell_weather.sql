-- uses: scored_observations
-- The observation that counts for each cell and instant, and when it stops counting.
SELECT *, least(lead(fetch_us) OVER in_cell, fetch_us + 3600000000) AS until_us
FROM (
    SELECT * FROM scored_observations
    QUALIFY observation_id = max(observation_id) OVER (PARTITION BY cell_lat, cell_lon, fetch_us)
)
WINDOW in_cell AS (PARTITION BY cell_lat, cell_lon ORDER BY fetch_us)
