SELECT request_id, min(record_offset) AS found_offset, arg_min(record_ts, record_offset) AS found_ts
FROM seek_requests q
LEFT JOIN topic_records r
    ON r.topic = q.topic AND r.partition_id = q.partition_id AND record_ts >= start_time
WHERE start_time IS NOT NULL
GROUP BY ALL
