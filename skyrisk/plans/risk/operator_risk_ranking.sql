-- uses: enriched_records
SELECT
    *,
    row_number() OVER (
        PARTITION BY flight_date ORDER BY high_share DESC, flights DESC, "operator"
    )::INT AS place
FROM (
    SELECT
        flight_date, left(callsign, 3) AS "operator",
        count(DISTINCT (icao24, callsign)) AS flights,
        count(DISTINCT (icao24, callsign)) FILTER (risk_level = 'HIGH') AS high_flights,
        high_flights / flights AS high_share
    FROM enriched_records
    WHERE icao24 IS NOT NULL AND "timestamp" IS NOT NULL
        AND regexp_matches(callsign, '^[A-Z]{3}[0-9]')
    GROUP BY 1, 2
)
