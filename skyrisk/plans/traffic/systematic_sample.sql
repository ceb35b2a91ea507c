-- uses: stored_records
SELECT
    snapshot_id, pos,
    row_number() OVER (PARTITION BY snapshot_id ORDER BY pos) - 1 AS candidate_index,
    count(*) OVER (PARTITION BY snapshot_id) AS candidates,
    icao24, callsign, latitude, longitude
FROM stored_records
WHERE is_candidate
QUALIFY candidate_index % greatest(1, candidates // 20) = 0
    AND candidate_index < 20 * greatest(1, candidates // 20)
