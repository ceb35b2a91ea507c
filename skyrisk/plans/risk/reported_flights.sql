-- uses: enriched_records
-- Each flight's first message with weather, and its latest report if that states a delay.
SELECT *, delay_minutes >= 15 AS is_delayed
FROM (
    SELECT * FROM enriched_records
    WHERE has_weather
    QUALIFY row_number() OVER (PARTITION BY icao24, callsign, flight_date ORDER BY arrival) = 1
)
JOIN (
    SELECT * FROM delay_reports
    QUALIFY row_number() OVER (
        PARTITION BY icao24, callsign, flight_date ORDER BY reported_at DESC, report_id DESC
    ) = 1
) USING (icao24, callsign, flight_date)
WHERE delay_minutes IS NOT NULL
