-- uses: risk_window_stats
SELECT * FROM risk_window_stats
