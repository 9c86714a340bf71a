SELECT topic, partition_id, record_offset, key_text, value_text
FROM records
JOIN (
    SELECT * FROM seek_requests WHERE start_offset IS NOT NULL
    QUALIFY request_id = max(request_id) OVER (PARTITION BY topic, partition_id)
) USING (topic, partition_id)
WHERE record_offset >= start_offset
