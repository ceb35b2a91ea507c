-- Each stored flight record once.
SELECT DISTINCT
    *,
    DATE '1970-01-01' + floor(snapshot_time / 86400)::INT AS flight_date,
    make_timestamp(floor(snapshot_time / 3600)::BIGINT * 3600000000) AS hour_start,
    on_ground IS NOT true AND coalesce(latitude <> 0 AND longitude <> 0, false) AS is_candidate
FROM flight_states
