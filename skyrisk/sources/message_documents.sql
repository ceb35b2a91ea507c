-- Both topics, with each value as `doc` if it is one complete UTF-8 JSON object.
SELECT
    topic, msg_partition, msg_offset, msg_key, msg_value,
    epoch_us(msg_time) AS msg_us,
    make_timestamp(epoch_us(msg_time)) AS arrived,
    (epoch_us(msg_time), msg_partition, msg_offset) AS arrival,
    CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS doc
FROM (
    SELECT 'raw' AS topic, *, try(decode(msg_value)) AS text FROM flight_messages
    UNION ALL
    SELECT 'enriched', *, try(decode(msg_value)) FROM enriched_messages
)
