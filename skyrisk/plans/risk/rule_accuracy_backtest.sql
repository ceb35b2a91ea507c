-- uses: reported_flights
SELECT
    risk_level, stated::DOUBLE AS stated_probability, count(*) AS flights,
    count(*) FILTER (is_delayed) AS delayed,
    avg(is_delayed::INT) AS delayed_share,
    count(*) FILTER (is_delayed = (risk_level = 'HIGH')) AS correct,
    avg((stated - is_delayed::INT) ^ 2) AS brier_score,
    avg(delay_minutes) AS avg_delay_minutes
FROM reported_flights
JOIN (VALUES ('HIGH', 0.7), ('MEDIUM', 0.3), ('LOW', 0.1)) levels(risk_level, stated)
    USING (risk_level)
GROUP BY risk_level, stated
