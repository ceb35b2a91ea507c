-- uses: json_records
SELECT * FROM json_records WHERE topic = 'raw' AND NOT malformed
