SELECT request_id,
       CASE WHEN topic IS NULL OR partition_id IS NULL
                 OR (start_offset IS NULL AND start_time IS NULL) THEN 'incomplete'
            WHEN log_end IS NULL THEN 'unknown_partition'
            WHEN start_offset IS NULL THEN 'by_time'
            WHEN until_offset <= start_offset THEN 'empty_range'
            WHEN start_offset < log_start THEN 'too_old'
            WHEN start_offset > log_end THEN 'too_new'
            ELSE 'ok' END AS status,
       (SELECT min(record_offset) FROM topic_records r
        WHERE r.topic = q.topic AND r.partition_id = q.partition_id
            AND record_offset >= start_offset) AS next_offset
FROM seek_requests q LEFT JOIN bounds USING (topic, partition_id)
