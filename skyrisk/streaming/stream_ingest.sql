-- uses: flight_snapshot_collection, published_samples
SELECT
    topic, poll_id, pos, icao24 AS msg_key, callsign, latitude, longitude, snapshot_time,
    temperature, risk_level
FROM (
    SELECT 'raw' AS topic, * FROM flight_snapshot_collection WHERE icao24 IS NOT NULL
    UNION ALL BY NAME
    SELECT 'enriched' AS topic, * FROM published_samples
)
