-- uses: high_risk_alerts
SELECT * FROM high_risk_alerts
