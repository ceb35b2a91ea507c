-- uses: country_window_stats
SELECT * FROM country_window_stats
