-- uses: stored_records
WITH records AS (
    SELECT *, count(icao24) OVER (PARTITION BY snapshot_id, icao24) AS senders
    FROM stored_records
    JOIN (SELECT snapshot_id, pos, count(*) AS copies FROM flight_states GROUP BY ALL)
        USING (snapshot_id, pos)
)
SELECT
    flight_date,
    count(*) AS records,
    sum(copies - 1)::BIGINT AS extra_copies,
    count(*) FILTER (regexp_full_match(icao24, '[0-9a-f]{6}') IS NOT true) AS bad_address,
    count(*) FILTER (senders > 1) AS shared_address,
    count(*) FILTER (callsign IN ('', 'N/A')) AS no_callsign,
    count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS no_position,
    count(*) FILTER (latitude = 0 OR longitude = 0) AS zero_position,
    count(*) FILTER (abs(latitude) > 90 OR abs(longitude) > 180) AS out_of_range,
    count(*) FILTER (NOT on_ground AND baro_altitude IS NULL) AS no_altitude,
    count(*) FILTER (snapshot_time - time_position > 30) AS stale,
    count(*) FILTER (epoch_us(fetch_time) > (snapshot_time + 600) * 1000000) AS late
FROM records
GROUP BY flight_date
