-- uses: enriched_records
WITH placed AS (
    SELECT
        *,
        (floor(latitude / cell_degrees) * cell_degrees)::INT AS south,
        (floor(longitude / cell_degrees) * cell_degrees)::INT AS west,
        count(weather_main) OVER (PARTITION BY cell_degrees, south, west, weather_main) AS votes
    FROM enriched_records, (SELECT unnest([1, 5, 10]) AS cell_degrees)
    WHERE latitude + longitude IS NOT NULL
)
SELECT
    cell_degrees, south, west, count(*) AS messages,
    count(*) FILTER (risk_level = 'HIGH') AS high,
    count(*) FILTER (risk_level = 'MEDIUM') AS medium,
    count(*) FILTER (risk_level = 'LOW') AS low,
    avg(delay_probability) AS avg_delay_prob,
    first(weather_main ORDER BY votes DESC, weather_main) AS main_condition
FROM placed
GROUP BY cell_degrees, south, west
