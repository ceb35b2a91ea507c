-- uses: polled_candidates
SELECT * FROM polled_candidates
WHERE n >= 10 AND i % (n // 10) = 0 AND i <= 9 * (n // 10) AND icao24 IS NOT NULL
