-- uses: message_documents
SELECT
    topic, msg_partition, count(*) AS messages,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    last_offset - first_offset + 1 - messages AS missing_offsets,
    coalesce(max(gap), 0) AS largest_gap,
    count(*) FILTER (msg_key IS NULL) AS keyless,
    count(*) FILTER (doc IS NULL) AS malformed,
    count(msg_value) - count(DISTINCT msg_value) AS resent
FROM (
    SELECT *, msg_offset - lag(msg_offset) OVER log - 1 AS gap
    FROM message_documents
    WINDOW log AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
)
GROUP BY topic, msg_partition
