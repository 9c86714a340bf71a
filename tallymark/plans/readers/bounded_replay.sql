SELECT request_id, count(record_offset) AS n_records,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset
FROM seek_requests q
LEFT JOIN topic_records r ON r.topic = q.topic AND r.partition_id = q.partition_id
    AND record_offset >= start_offset
    AND record_offset < coalesce(until_offset, 9223372036854775807)
WHERE start_offset IS NOT NULL
GROUP BY ALL
