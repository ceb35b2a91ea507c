-- uses: enriched_records
SELECT *, place <= 5 AS on_chart
FROM (
    SELECT
        coalesce(origin_country, 'Unknown') AS country,
        count(*) AS messages,
        row_number() OVER (ORDER BY count(*) DESC, min(arrival))::INT AS place
    FROM enriched_records
    GROUP BY country
)
