SELECT
    flight_date, left(callsign, 3) AS "operator", count(*) AS flights,
    avg((delay_minutes >= 15)::INT) AS delayed_share,
    median(delay_minutes) AS median_delay_minutes,
    max(delay_minutes) AS max_delay_minutes
FROM (
    SELECT * FROM delay_reports
    WHERE icao24 IS NOT NULL AND regexp_matches(callsign, '^[A-Z]{3}[0-9]')
    QUALIFY row_number() OVER (
        PARTITION BY icao24, callsign, flight_date ORDER BY reported_at DESC, report_id DESC
    ) = 1
)
WHERE delay_minutes IS NOT NULL
GROUP BY 1, 2
