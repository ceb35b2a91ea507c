-- uses: enriched_records
SELECT
    count(*) AS total_flights,
    count(*) FILTER (risk_level = 'HIGH') AS high_risk,
    count(*) FILTER (risk_level = 'MEDIUM') AS medium_risk,
    count(*) FILTER (risk_level = 'LOW') AS low_risk
FROM enriched_records
