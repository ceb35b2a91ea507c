WITH checked AS (
    SELECT
        poll_id,
        CASE WHEN json_valid(payload) THEN payload END AS doc,
        CASE
            WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status = 429 THEN 'rate_limited'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN json_array_length(doc, '$.states') > 0 THEN 'ok'
            ELSE 'no_states'
        END AS outcome,
        CASE WHEN outcome = 'ok' THEN json_extract(doc, '$.states[*]') ELSE [] END AS states,
        ['BIGINT', 'UBIGINT', 'DOUBLE'] AS numeric_types
    FROM state_payloads
)
SELECT
    poll_id, outcome,
    len(states) AS vectors,
    len([v FOR v IN states IF coalesce(json_array_length(v), 0) < 17]) AS short_vectors,
    len([v FOR v IN states IF coalesce(json_type(v, '$[0]'), 'NULL') = 'NULL']) AS no_address,
    len([
        v FOR v IN states
        IF (json_type(v, '$[5]') IN numeric_types AND json_type(v, '$[6]') IN numeric_types)
            IS NOT true
    ]) AS no_position,
    CASE WHEN outcome = 'ok' THEN json_type(doc, '$.time') IN ('BIGINT', 'UBIGINT') IS true END
        AS has_time
FROM checked
