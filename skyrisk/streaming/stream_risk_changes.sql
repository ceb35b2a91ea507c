-- uses: enriched_records
WITH accepted AS (
    SELECT * FROM enriched_records
    WHERE icao24 IS NOT NULL AND "timestamp" IS NOT NULL AND risk_level IN ('LOW', 'MEDIUM', 'HIGH')
    QUALIFY ("timestamp" <= max("timestamp") OVER (
        PARTITION BY icao24 ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT true
)
SELECT
    icao24, "timestamp" AS change_time, callsign,
    lag(risk_level) OVER history AS from_level,
    risk_level AS to_level,
    "timestamp" - lag("timestamp") OVER history AS gap_seconds,
    from_level = 'LOW' OR to_level = 'HIGH' AS worsened
FROM accepted
WINDOW history AS (PARTITION BY icao24 ORDER BY arrival)
QUALIFY from_level <> to_level
