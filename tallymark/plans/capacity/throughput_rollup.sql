SELECT CASE WHEN topic IS NULL AND minute_start IS NULL THEN 'total'
            WHEN topic IS NULL THEN 'minute'
            WHEN minute_start IS NULL THEN 'topic'
            ELSE 'topic_minute' END AS grain,
       topic, minute_start, count(*) AS n_records, sum(payload_size)::BIGINT AS n_bytes,
       count(DISTINCT record_key) AS n_keys
FROM records GROUP BY CUBE (topic, minute_start) HAVING count(*) > 0
