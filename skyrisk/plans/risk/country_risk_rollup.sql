-- uses: enriched_records
SELECT
    (3 - grouping(flight_date) - grouping(origin_country) - grouping(risk_level))::INT AS depth,
    flight_date, origin_country, risk_level,
    count(*) AS messages,
    count(DISTINCT icao24) AS aircraft,
    avg(delay_probability) AS avg_delay_prob
FROM enriched_records
GROUP BY ROLLUP (flight_date, origin_country, risk_level)
HAVING messages > 0
