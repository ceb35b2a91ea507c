-- uses: risk_totals, country_counts, latest_alerts, recent_flights, risk_trend
SELECT
    'totals' AS section, 1 AS place, NULL::VARCHAR AS label, total_flights AS total,
    high_risk AS high, medium_risk AS medium, low_risk AS low
FROM risk_totals
UNION ALL
SELECT 'countries', place, country, messages, NULL, NULL, NULL FROM country_counts WHERE on_chart
UNION ALL
SELECT 'alerts', place, callsign, NULL, NULL, NULL, NULL FROM latest_alerts
UNION ALL
SELECT 'recent', place, callsign, NULL, NULL, NULL, NULL FROM recent_flights
UNION ALL
SELECT 'trend', row_number() OVER (ORDER BY point_time)::INT, label, NULL, high, medium, low
FROM risk_trend
WHERE on_chart
