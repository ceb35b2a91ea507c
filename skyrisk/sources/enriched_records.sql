-- uses: json_records
SELECT * FROM json_records WHERE topic = 'enriched' AND NOT malformed
