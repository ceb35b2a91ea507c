-- uses: stream_country_stats, stream_risk_stats, stream_high_risk_alerts
SELECT output, label, count(*) AS result_rows, sum(flight_count)::BIGINT AS messages
FROM (
    SELECT 'country_stats' AS output, origin_country AS label, flight_count
    FROM stream_country_stats
    UNION ALL
    SELECT 'risk_stats', risk_level, flight_count FROM stream_risk_stats
    UNION ALL
    SELECT 'alerts', weather_condition, 1 FROM stream_high_risk_alerts
)
GROUP BY ALL
